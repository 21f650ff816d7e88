"""Corpus preparation for language-model training: filtering, near-duplicate removal, tokenisation and sharding.

Operators take and return DataFrames. Unless documented otherwise, they return one row per input row (including
duplicates), treat null text as empty, overwrite columns with the same names as their outputs, and preserve all other
columns. ``jobs`` applies them to the tables in a directory. Nothing else in the library depends on this package.
"""

from barrelbook.shipping import register_module_by_value

register_module_by_value(__name__)
