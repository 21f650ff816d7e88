"""Read price and production series from CSV files, either raw or processed by an earlier run."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from barrelbook.functions.months import ISO_DATE, parse_period
from barrelbook.operators.cleaning import screen_series_lines
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.constraints import round_series_values
from barrelbook.operators.keyed import first_per_key
from barrelbook.sources.catalog import SERIES_FEEDS
from barrelbook.sources.csv_files import (
    SERIES_TEMPLATE,
    FileTemplate,
    read_records,
    find_files_missing_columns,
)


def choose_series_files(files_df: DataFrame) -> DataFrame:
    """Return the latest processed file for each series, falling back to the latest raw file."""
    candidates_df = files_df.filter(
        col("feed").isin([feed.name for feed in SERIES_FEEDS])
        & col("layer").isin("processed", "raw")
    ).select("feed", "series_key", "file_id", "layer", "content")
    return first_per_key(
        candidates_df, ["feed", "series_key"], col("layer") == "raw", desc("file_id")
    )


def validate_series_files(files_df: DataFrame) -> DataFrame:
    """Parse files into validated, rounded series lines. Processed files get the same validation as raw files."""
    records_df = union_by_name(
        read_records(subset_df, template).withColumnRenamed(
            template.required[-1], "value"
        )
        for subset_df, template in _split_by_template(files_df)
    )
    return round_series_values(
        screen_series_lines(records_df, read_period=_read_period)
    )


def find_skipped_series(files_df: DataFrame) -> DataFrame:
    """Return the series whose file lacks required columns, listing those columns in ``missing_columns``."""
    return union_by_name(
        find_files_missing_columns(subset_df, template)
        for subset_df, template in _split_by_template(files_df)
    ).drop("content")


def _split_by_template(files_df: DataFrame) -> Iterator[tuple[DataFrame, FileTemplate]]:
    yield files_df.filter("layer = 'raw'"), SERIES_TEMPLATE
    for feed in SERIES_FEEDS:
        yield files_df.filter(
            f"layer = 'processed' AND feed = '{feed.name}'"
        ), FileTemplate(("period", feed.table.measure))


def _read_period(text: Column) -> Column:
    return when(col("layer") == "raw", parse_period(text)).otherwise(
        parse_period(text, ISO_DATE)
    )
