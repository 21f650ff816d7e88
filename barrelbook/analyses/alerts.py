"""Alerts for fields whose shut-in severity has increased."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit

from barrelbook.functions.capacity import severity, severity_rank, shut_in
from barrelbook.functions.numbers import percent_of
from barrelbook.operators.series import month_order_window
from barrelbook.sources.catalog import FIELD_KEY


def with_shut_in_pct(reports_df: DataFrame) -> DataFrame:
    """Add ``shut_in_pct``, the rounded percentage of capacity offline, defaulting to 0 when it is undefined."""
    nameplate = col("nameplate_kbd")
    shut_in_pct = percent_of(shut_in(nameplate, col("production_kbd")), nameplate, 1)
    return reports_df.withColumn("shut_in_pct", coalesce(shut_in_pct, lit(0)))


def find_severity_escalations(reports_df: DataFrame) -> DataFrame:
    """Return fields whose severity increased between their last two reported months, which need not be consecutive."""
    field_window = month_order_window(FIELD_KEY)
    severity_df = reports_df.select(
        *FIELD_KEY,
        "production_month",
        "shut_in_pct",
        severity(col("shut_in_pct")).alias("severity"),
    )
    comparison_df = severity_df.withColumns(
        {
            "previous_month": lag("production_month").over(field_window),
            "previous_severity": lag("severity").over(field_window),
            "next_month": lead("production_month").over(field_window),
        }
    )
    is_escalation = severity_rank("severity") > severity_rank("previous_severity")
    return comparison_df.filter(isnull("next_month") & is_escalation).drop("next_month")


def diff_alerts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two alert snapshots, with ``change`` set to ``raised`` or ``withdrawn``."""
    combined_df = before_df.selectExpr("*", "-1 AS side").union(
        after_df.selectExpr("*", "1 AS side")
    )
    diff_df = (
        combined_df.groupBy(*before_df.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side <> 0")
    )
    return diff_df.selectExpr(
        "IF(side > 0, 'raised', 'withdrawn') AS change", *before_df.columns
    )
