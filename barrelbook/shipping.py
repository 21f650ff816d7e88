"""Serialization support for the few Python functions that run on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module's functions to be pickled by value, so executors don't need this package installed.

    These functions may depend on NumPy, pandas and each other, but on nothing else in this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
