"""Helpers for validating and transforming DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, xxhash64

from barrelbook.errors import MissingColumnsError


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing each space with an underscore."""
    names = ["_".join(name.strip().lower().split(" ")) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingColumnsError`` while building the plan, listing all columns missing from ``dataset_name``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(dataset_name, missing)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and block predicate pushdown for filters on it.

    Spark pushes a filter through a projection by inlining the projected expressions, which duplicates
    expensive work such as parsing. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, explode(array(value)))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Spark's hash skips nulls, so a null indicator is included for each column."""
    return xxhash64(
        *[
            expr
            for name in df.columns
            for expr in (col(f"`{name}`"), isnull(f"`{name}`"))
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
