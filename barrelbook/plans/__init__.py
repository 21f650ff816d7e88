"""Batch jobs. Each takes a session and an input folder, and returns its result as a DataFrame.

Jobs that write also take an ``output_dir``, which defaults to a new folder in the cluster's shared
workspace. No job writes to its input. ``sql`` holds an independent DuckDB reference query for each result.
"""
