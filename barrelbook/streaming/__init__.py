"""Structured Streaming jobs that incrementally update tables from incoming feeds.

Each ``follow_*`` function starts a query on streaming DataFrames. Each ``stream_*`` job replays an input folder's
feed through one of these queries and returns the resulting table. Any month can be revised at any time, so there
are no watermarks, and results are independent of batch boundaries, arrival order and restarts.
``sql`` contains an independent DuckDB reference query for each result.
"""
