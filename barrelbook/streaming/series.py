"""Streaming jobs for monthly series: API response ingestion, series line cleaning and quota compliance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from barrelbook.analyses.core import with_quota_deviation
from barrelbook.concurrency import run_concurrently
from barrelbook.operators.cleaning import SERIES_KEY, kept, screen_series_lines
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.constraints import loadable_quota_lines, loadable_series_lines
from barrelbook.sources.catalog import (
    API_RESPONSES,
    PRODUCTION_FEED,
    QUOTA_LINES,
    SERIES_LINES,
    Table,
)
from barrelbook.sources.outputs import OutputFolder
from barrelbook.sources.responses import (
    parse_envelopes,
    extract_series_records,
    get_invalid_responses,
)
from barrelbook.sources.workspace import cached
from barrelbook.streaming.revisions import (
    deduplicate_within_responses,
    deduplicate_stream,
)
from barrelbook.streaming.runtime import (
    Trigger,
    start_upsert_stream,
    replay,
    start_query,
)

_SERIES_MONTH = {"feed": "string", "series_key": "string", "period": "date"}

FETCHED_SERIES = Table(
    "fetched_series",
    {
        **_SERIES_MONTH,
        "value": "decimal(10,2)",
        "response_id": "bigint",
        "fetch_count": "bigint",
    },
    key=SERIES_KEY,
    month="period",
)

CLEANED_SERIES = Table(
    "cleaned_series",
    {
        **_SERIES_MONTH,
        "line_id": "bigint",
        "value": "double",
        "line_count": "bigint",
        "min_value": "double",
        "max_value": "double",
    },
    key=SERIES_KEY,
    month="period",
)

LIVE_COMPLIANCE = Table(
    "quota_compliance",
    {
        "territory": "string",
        "quota_month": "date",
        "quota_kbd": "decimal(10,2)",
        "actual_kbd": "decimal(10,2)",
        "eia_production_kbd": "decimal(10,2)",
        "vs_quota_kbd": "decimal(12,2)",
        "compliance_pct": "decimal(20,2)",
    },
    key=("territory", "quota_month"),
    month="quota_month",
)


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest API responses as they arrive and maintain the latest monthly price and production values."""
    output = OutputFolder(spark, output_dir)
    replay(data_dir, [API_RESPONSES], output, follow_responses)
    return output.table(FETCHED_SERIES).read()


def stream_series_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate series lines as they arrive, and track each month's range of reported values."""
    output = OutputFolder(spark, output_dir)
    replay(data_dir, [SERIES_LINES], output, follow_series_lines)
    return output.table(CLEANED_SERIES).read()


def stream_quota_compliance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming quota reports with independent production figures, regardless of arrival order."""
    output = OutputFolder(spark, output_dir)
    replay(data_dir, [QUOTA_LINES, SERIES_LINES], output, follow_quota_compliance)
    return output.table(LIVE_COMPLIANCE).read()


def follow_responses(
    responses: DataFrame, output: OutputFolder, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that upserts each month's value from its latest response and quarantines invalid responses.

    State holds the response IDs and one row per series and month.
    """
    envelopes_df = parse_envelopes(deduplicate_stream(responses, "response_id"))
    valid_df = kept(loadable_series_lines(extract_series_records(envelopes_df)))
    deduplicated_df = deduplicate_within_responses(
        valid_df.select("response_id", *SERIES_KEY, "value"), SERIES_KEY
    )
    monthly_df = deduplicated_df.groupBy(*SERIES_KEY).agg(
        max_by("value", "response_id").alias("value"),
        F.max("response_id").alias("response_id"),
        count("*").alias("fetch_count"),
    )
    invalid_df = deduplicate_stream(
        get_invalid_responses(parse_envelopes(responses)), "response_id"
    )
    quarantine_df = invalid_df.select(struct("*").alias("unusable"))
    apply_batch = partial(apply_responses, output)
    return start_query(
        union_by_name([monthly_df, quarantine_df]),
        output,
        FETCHED_SERIES.name,
        apply_batch,
        trigger,
        "update",
    )


def follow_series_lines(
    lines: DataFrame, output: OutputFolder, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that keeps the first valid line per series and month.

    Each row also has the count and value range of that month's distinct valid lines.
    """
    valid_df = kept(screen_series_lines(lines)).select(*SERIES_KEY, "line_id", "value")
    deduplicated_df = deduplicate_stream(valid_df, "line_id")
    monthly_df = deduplicated_df.groupBy(*SERIES_KEY).agg(
        F.min("line_id").alias("line_id"),
        min_by("value", "line_id").alias("value"),
        count("*").alias("line_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return start_upsert_stream(monthly_df, output, CLEANED_SERIES, trigger)


def follow_quota_compliance(
    quota_lines: DataFrame,
    series_lines: DataFrame,
    output: OutputFolder,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that matches each month's latest quota report with its first valid production figure.

    A stream-stream join would retain every line in state and emit every matching pair. Aggregating the union
    needs only one state row per territory and month.
    """
    quotas_df = kept(loadable_quota_lines(quota_lines)).withColumnRenamed(
        "line_id", "quota_line"
    )
    production_df = kept(
        loadable_series_lines(series_lines, [PRODUCTION_FEED])
    ).selectExpr(
        "series_key AS territory",
        "period AS quota_month",
        "value",
        "line_id AS production_line",
    )
    matched_df = (
        union_by_name([quotas_df, production_df])
        .groupBy(*LIVE_COMPLIANCE.key)
        .agg(
            count("quota_line").alias("quota_reports"),
            max_by("quota_kbd", "quota_line").alias("quota_kbd"),
            max_by("actual_kbd", "quota_line").alias("actual_kbd"),
            min_by("value", "production_line").alias("eia_production_kbd"),
        )
    )
    return start_upsert_stream(
        with_quota_deviation(matched_df.filter("quota_reports > 0")),
        output,
        LIVE_COMPLIANCE,
        trigger,
    )


def apply_responses(output: OutputFolder, batch: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch's updated months and quarantine its invalid responses. Both writes are idempotent."""
    with cached(batch):
        quarantine_df = batch.filter("unusable IS NOT NULL").select("unusable.*")
        run_concurrently(
            output.spark,
            lambda: output.table(FETCHED_SERIES).upsert_small(
                batch.filter("unusable IS NULL")
            ),
            lambda: output.quarantine(
                f"streamed_responses/batch={batch_id}", quarantine_df
            ),
        )
