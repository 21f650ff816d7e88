"""Prepare valid lines for merging into a table: deduplicate by key and add audit columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from barrelbook import clock
from barrelbook.operators.cleaning import SERIES_KEY
from barrelbook.operators.keyed import first_per_key
from barrelbook.sources.catalog import SeriesFeed, Table


def deduplicate_series_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the first line for each series and month."""
    return first_per_key(lines_df, SERIES_KEY, "line_id")


def get_latest_fetches(records_df: DataFrame) -> DataFrame:
    """Return the first record of the latest response for each series and month."""
    return first_per_key(records_df, SERIES_KEY, desc("response_id"), "record_no")


def get_latest_reports(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest line for each table key."""
    return first_per_key(lines_df, table.key, desc("line_id"))


def to_table_rows(series_df: DataFrame, feed: SeriesFeed) -> DataFrame:
    """Filter to one feed and rename the columns to match its target table."""
    column_mapping = {
        "series_key": feed.table.series,
        "period": feed.table.month,
        "value": feed.table.measure,
    }
    return series_df.filter(col("feed") == feed.name).withColumnsRenamed(column_mapping)


def with_audit_columns(
    df: DataFrame, table: Table, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the table's ``source`` and a ``created_at`` load timestamp, which defaults to the current time."""
    created_at = lit((loaded_at or clock.now()).isoformat()).cast("timestamp_ntz")
    return df.withColumns({"source": lit(table.source), "created_at": created_at})
