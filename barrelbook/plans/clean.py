"""Jobs that clean raw lines and save them ready for loading."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barrelbook.analyses.feeds import (
    audit_dropped_records,
    compute_field_statistics,
    extract_invalid_cells,
    compute_quota_statistics,
)
from barrelbook.concurrency import run_concurrently
from barrelbook.operators.batches import deduplicate_series_lines
from barrelbook.operators.cleaning import (
    FIELD_INPUT_COLUMNS,
    OPTIONAL_FIELD_INPUT_COLUMNS,
    QUOTA_INPUT_COLUMNS,
    SERIES_KEY,
    clear_valid_raw_text,
    kept,
    get_rejected_lines,
    screen_field_lines,
    screen_quota_lines,
    screen_series_lines,
)
from barrelbook.sources.catalog import (
    FIELD_LINES,
    PRODUCTION_BY_FIELD,
    PRODUCTION_QUOTAS,
    QUOTA_LINES,
    SERIES_FEEDS,
    SERIES_LINES,
    SeriesFeed,
)
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.inputs import read_feed
from barrelbook.sources.outputs import OutputFolder
from barrelbook.sources.workspace import TEXT_COMPRESSION, materialize

CLEAN_FIELD_COLUMNS = (
    "territory",
    *FIELD_INPUT_COLUMNS,
    *OPTIONAL_FIELD_INPUT_COLUMNS,
    "shut_in_kbd",
)
CLEAN_QUOTA_COLUMNS = ("territory", *QUOTA_INPUT_COLUMNS)


def clean_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw price and production series, keep each month's first valid line, and save them as CSV.

    All other lines are quarantined with the first rule they fail, and an audit of dropped lines is saved as a report.
    """
    output = OutputFolder(spark, output_dir)
    screened_df = materialize(
        screen_series_lines(read_feed(spark, data_dir, SERIES_LINES))
    )
    deduplicated_df = materialize(
        deduplicate_series_lines(screened_df.filter("reject_reason IS NULL"))
    )
    cleaned_df = deduplicated_df.select(*SERIES_KEY, "value", "line_id")
    run_concurrently(
        spark,
        *[
            partial(save_clean_series, output, cleaned_df, feed)
            for feed in SERIES_FEEDS
        ],
        lambda: output.quarantine(
            "series_lines", _dropped_series_lines(screened_df, deduplicated_df)
        ),
        lambda: output.report("series_lines", audit_dropped_records(screened_df)),
    )
    return cleaned_df


def clean_field_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the months, names and numbers in manually entered field reports, derive shut-in, and save them as CSV.

    A line needs a parseable month, a field name and plausible production. Nothing is deduplicated or rounded.
    """
    output = OutputFolder(spark, output_dir)
    screened_df = materialize_screened(
        screen_field_lines(read_feed(spark, data_dir, FIELD_LINES))
    )
    cleaned_df = kept(screened_df).select("line_id", *CLEAN_FIELD_COLUMNS)
    run_concurrently(
        spark,
        lambda: save_screened(
            output,
            "field_lines",
            screened_df,
            cleaned_df,
            [*PRODUCTION_BY_FIELD.key, "line_id"],
        ),
        lambda: output.report("field_lines", compute_field_statistics(screened_df)),
    )
    return cleaned_df


def clean_quota_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean manually entered quota report lines and save them as CSV.

    A line needs only a parseable month; unparseable numbers become null.
    """
    output = OutputFolder(spark, output_dir)
    screened_df = materialize_screened(
        screen_quota_lines(read_feed(spark, data_dir, QUOTA_LINES))
    )
    cleaned_df = kept(screened_df).select("line_id", *CLEAN_QUOTA_COLUMNS)
    run_concurrently(
        spark,
        lambda: save_screened(
            output,
            "quota_lines",
            screened_df,
            cleaned_df,
            [*PRODUCTION_QUOTAS.key, "line_id"],
        ),
        lambda: output.report("quota_lines", compute_quota_statistics(cleaned_df)),
    )
    return cleaned_df


def rejected_field_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine field lines that fail validation, and return each with its reject reason and invalid cell."""
    output = OutputFolder(spark, output_dir)
    output.quarantine(
        "field_lines",
        get_rejected_lines(screen_field_lines(read_feed(spark, data_dir, FIELD_LINES))),
    )
    return extract_invalid_cells(output.quarantined("field_lines"))


def materialize_screened(
    screened_df: DataFrame, scratch_dir: Folder | None = None
) -> DataFrame:
    """Materialize screened lines so that downstream outputs don't recompute them."""
    return materialize(clear_valid_raw_text(screened_df), scratch_dir, TEXT_COMPRESSION)


def save_screened(
    output: OutputFolder,
    name: str,
    screened_df: DataFrame,
    cleaned: DataFrame,
    order: Sequence[str],
) -> None:
    """Save the cleaned lines as processed CSV and quarantine the rejected ones, both under ``name``."""
    run_concurrently(
        output.spark,
        lambda: output.save_csv(f"processed/{name}", cleaned, order),
        lambda: output.quarantine(name, get_rejected_lines(screened_df)),
    )


def save_clean_series(
    output: OutputFolder, cleaned: DataFrame, feed: SeriesFeed
) -> None:
    """Overwrite a feed's processed CSV, renaming ``value`` to the target table's measure column."""
    series_df = cleaned.filter(col("feed") == feed.name).selectExpr(
        "series_key", "period", f"value {feed.table.measure}"
    )
    output.save_csv(f"processed/{feed.name}", series_df, ["series_key", "period"])


def _dropped_series_lines(
    screened_df: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Return each distinct dropped line with its count in ``copies``, including exact duplicates of retained lines."""
    signed_counts_df = screened_df.withColumn("copies", lit(1)).unionByName(
        deduplicated_df.withColumn("copies", lit(-1))
    )
    dropped_df = (
        signed_counts_df.groupBy(*screened_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return get_rejected_lines(dropped_df.fillna({"reject_reason": "duplicate"}))
