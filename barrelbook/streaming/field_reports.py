"""Streaming jobs for field report lines: the field table, monthly totals, severity alerts and feed health."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from barrelbook.analyses.alerts import (
    diff_alerts,
    find_severity_escalations,
    with_shut_in_pct,
)
from barrelbook.analyses.core import aggregate_monthly_shut_in
from barrelbook.analyses.feeds import compute_weekly_feed_health
from barrelbook.concurrency import run_concurrently
from barrelbook.operators.batches import with_audit_columns
from barrelbook.operators.cleaning import (
    clear_valid_raw_text,
    kept,
    get_rejected_lines,
    screen_field_lines,
)
from barrelbook.operators.constraints import loadable_field_lines
from barrelbook.sources.catalog import (
    FIELD_LINES,
    PRODUCTION_BY_FIELD,
    SHUT_IN_TOTALS,
    Table,
)
from barrelbook.sources.inputs import read_feed
from barrelbook.sources.outputs import OutputFolder
from barrelbook.sources.store import StoredTable
from barrelbook.sources.workspace import cached
from barrelbook.streaming.revisions import STATE_GROUPS, build_report_changelog
from barrelbook.streaming.runtime import (
    Trigger,
    pin_state_parameter,
    start_upsert_stream,
    replay,
    start_query,
)

# Replays scale the number of state groups with the archive size. The minimum gives small archives room to grow.
LINES_PER_STATE_GROUP = 5_000
MIN_STATE_GROUPS = 2**10

# Rows store their line_id so that late-arriving data can't overwrite a newer row.
LIVE_FIELDS = PRODUCTION_BY_FIELD.ranked_by("line_id")

LIVE_ALERTS = Table(
    "severity_alerts",
    {
        "territory": "string",
        "field_name": "string",
        "production_month": "date",
        "shut_in_pct": "decimal(20,1)",
        "severity": "string",
        "previous_month": "date",
        "previous_severity": "string",
    },
    key=PRODUCTION_BY_FIELD.key,
    month="production_month",
    withdrawn="severity IS NULL",
)

FEED_HEALTH = Table(
    "field_feed_health",
    {
        "territory": "string",
        "week_start": "date",
        "line_count": "bigint",
        "rejected_count": "bigint",
        "restated_count": "bigint",
        "newest_month": "date",
    },
    key=("territory", "week_start"),
    month="week_start",
)


def stream_field_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Clean incoming field reports and upsert them into the field table. The result matches a batch load."""
    output = OutputFolder(spark, output_dir)
    replay(
        data_dir,
        [FIELD_LINES],
        output,
        partial(follow_field_load, history_dir=data_dir, loaded_at=loaded_at),
    )
    return output.table(LIVE_FIELDS, data_dir).read()


def stream_shut_in_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly production and shut-in totals from the latest revision of each field report."""
    output = OutputFolder(spark, output_dir)
    replay(
        data_dir,
        [FIELD_LINES],
        output,
        partial(follow_shut_in_totals, groups=_estimate_state_groups(spark, data_dir)),
    )
    return output.table(SHUT_IN_TOTALS).read()


def stream_severity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for fields whose shut-in severity escalated in their latest reported month."""
    output = OutputFolder(spark, output_dir)
    replay(
        data_dir,
        [FIELD_LINES],
        output,
        partial(follow_severity_alerts, groups=_estimate_state_groups(spark, data_dir)),
    )
    return output.table(LIVE_ALERTS).read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track weekly field feed health per sender: lines received, lines rejected and restatements of past months."""
    output = OutputFolder(spark, output_dir)
    replay(data_dir, [FIELD_LINES], output, follow_feed_health)
    return output.table(FEED_HEALTH).read()


def follow_field_load(
    lines: DataFrame,
    output: OutputFolder,
    trigger: Trigger = None,
    *,
    history_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Start a query that upserts into the field table, seeded from ``history_dir``, and quarantines rejected lines.

    New rows use their batch's processing time as the load timestamp, unless ``loaded_at`` is given.
    """
    apply_batch = partial(
        load_field_batch, output, output.table(LIVE_FIELDS, history_dir), loaded_at
    )
    return start_query(
        clear_valid_raw_text(loadable_field_lines(lines)),
        output,
        LIVE_FIELDS.name,
        apply_batch,
        trigger,
    )


def follow_shut_in_totals(
    lines: DataFrame,
    output: OutputFolder,
    trigger: Trigger = None,
    *,
    groups: int = STATE_GROUPS,
) -> StreamingQuery:
    """Start a query that maintains monthly totals by retracting superseded reports and adding their revisions.

    Fields are hashed into ``groups`` state groups. That number is fixed when the query first starts.
    """
    groups = pin_state_parameter(output, f"{SHUT_IN_TOTALS.name}.groups", groups)
    reports_df = kept(loadable_field_lines(lines)).select(
        *LIVE_FIELDS.key, "line_id", "production_kbd", "nameplate_kbd"
    )
    totals_df = aggregate_monthly_shut_in(
        LIVE_FIELDS.derive(build_report_changelog(reports_df, groups=groups)),
        sign="sign",
    )
    return start_upsert_stream(totals_df, output, SHUT_IN_TOTALS, trigger)


def follow_severity_alerts(
    lines: DataFrame,
    output: OutputFolder,
    trigger: Trigger = None,
    *,
    groups: int = STATE_GROUPS,
) -> StreamingQuery:
    """Start a query that maintains the alerts table and writes each batch's raised and withdrawn alerts.

    State holds two months per field, in ``groups`` state groups. That number is fixed when the query first starts.
    """
    groups = pin_state_parameter(output, f"{LIVE_ALERTS.name}.groups", groups)
    reports_df = with_shut_in_pct(kept(loadable_field_lines(lines))).select(
        *LIVE_ALERTS.key, "line_id", "shut_in_pct"
    )
    changelog_df = build_report_changelog(reports_df, newest_months=2, groups=groups)
    return start_query(
        changelog_df, output, LIVE_ALERTS.name, partial(update_alerts, output), trigger
    )


def follow_feed_health(
    lines: DataFrame, output: OutputFolder, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that counts each sender's lines by week received, regardless of when they are processed."""
    return start_upsert_stream(
        compute_weekly_feed_health(screen_field_lines(lines)),
        output,
        FEED_HEALTH,
        trigger,
    )


def load_field_batch(
    output: OutputFolder,
    target: StoredTable,
    loaded_at: datetime | None,
    screened: DataFrame,
    batch_id: int,
) -> None:
    """Upsert a micro-batch's valid lines and quarantine its rejected lines. Both writes are idempotent."""
    with cached(screened):
        valid_df = with_audit_columns(kept(screened), LIVE_FIELDS, loaded_at)
        run_concurrently(
            output.spark,
            lambda: target.upsert_small(valid_df, [desc("line_id")]),
            lambda: output.quarantine(
                f"streamed_field_lines/batch={batch_id}", get_rejected_lines(screened)
            ),
        )


def update_alerts(output: OutputFolder, reports: DataFrame, batch_id: int) -> None:
    """Write raised and withdrawn alerts to ``alerts/batch=<id>`` and upsert them into the alerts table.

    ``reports`` is a micro-batch from ``build_report_changelog``. Both writes are idempotent.
    """
    path = f"{output.path}/alerts/batch={batch_id}"
    with cached(reports):
        changes_df = diff_alerts(
            find_severity_escalations(reports.filter("sign < 0")),
            find_severity_escalations(reports.filter("sign > 0")),
        )
        changes_df.write.mode("overwrite").parquet(path)
    written_df = output.spark.read.schema(changes_df.schema).parquet(path)
    updates_df = written_df.withColumn(
        "severity", expr("IF(change = 'raised', severity, NULL)")
    )
    output.table(LIVE_ALERTS).upsert_small(updates_df, prefer=[isnull("severity")])


def _estimate_state_groups(spark: SparkSession, data_dir: str) -> int:
    return max(
        MIN_STATE_GROUPS,
        read_feed(spark, data_dir, FIELD_LINES).count() // LINES_PER_STATE_GROUP,
    )
