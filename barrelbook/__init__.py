"""Crude production, quota and price analytics on PySpark."""

__version__ = "0.1.0"
