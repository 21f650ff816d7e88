"""Validation reports for incoming API responses and raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, transform, when

from barrelbook.operators.batches import get_latest_fetches
from barrelbook.operators.cleaning import kept, screen_series_lines
from barrelbook.operators.columns import union_by_name
from barrelbook.sources.csv_files import RAW_TEMPLATES, with_header_cells
from barrelbook.sources.responses import (
    SeriesSelection,
    parse_record,
    extract_series_records,
)
from barrelbook.sources.workspace import materialize


def build_envelope_report(envelopes_df: DataFrame) -> DataFrame:
    """Return each response's status, record count and range of unparsed period values."""
    periods = transform(
        "records", lambda record: parse_record(record, ["period"])["period"]
    )
    return envelopes_df.withColumn("periods", periods).selectExpr(
        "response_id",
        "endpoint",
        "status",
        "array_size(records) AS record_count",
        "array_min(periods) AS first_period",
        "array_max(periods) AS last_period",
    )


def find_mixed_units(envelopes_df: DataFrame, selection: SeriesSelection) -> DataFrame:
    """For each series with multiple units, count the valid records per unit and how many of them would be loaded."""
    records_df = extract_series_records(envelopes_df, [selection], ["unit"])
    valid_df = materialize(kept(screen_series_lines(records_df)).drop("value"))
    received_df = valid_df.selectExpr("series_key", "unit", "1 AS received")
    loaded_df = get_latest_fetches(valid_df).selectExpr(
        "series_key", "unit", "1 AS loaded"
    )
    grouped_by_unit = union_by_name([received_df, loaded_df]).groupBy(
        "series_key", "unit"
    )
    counts_df = grouped_by_unit.agg(
        count("received").alias("valid_records"), count("loaded").alias("loaded_months")
    )
    mixed_series_df = (
        valid_df.select("series_key", "unit")
        .distinct()
        .groupBy("series_key")
        .count()
        .filter("count > 1")
    )
    return counts_df.join(mixed_series_df, "series_key", "semi")


def build_header_report(files_df: DataFrame) -> DataFrame:
    """Report each raw file's missing and extra columns. A file is accepted if no columns are missing."""
    feed = col("feed")
    header_checks = [
        when(
            feed == name,
            array(
                template.missing_from("header_cells"), template.extra_in("header_cells")
            ),
        )
        for name, template in RAW_TEMPLATES.items()
    ]
    headers_df = with_header_cells(
        files_df.filter(feed.isin(*RAW_TEMPLATES) & (col("layer") == "raw"))
    )
    return headers_df.withColumn("findings", coalesce(*header_checks)).selectExpr(
        "file_id",
        "feed",
        "findings[0] = '' AS accepted",
        "findings[0] AS missing_columns",
        "findings[1] AS extra_columns",
    )
