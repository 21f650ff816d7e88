"""Data sources and sinks: feeds, JSON responses, CSV files and stored tables."""
