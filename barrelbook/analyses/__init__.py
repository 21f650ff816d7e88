"""Analyses of the feeds and tables, implemented as DataFrame transformations."""
