"""Quota analyses: breach streaks, shortfall coverage and field-level allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from barrelbook.analyses.losses import compute_lost_barrels
from barrelbook.functions.capacity import monthly_volume
from barrelbook.functions.numbers import percent_change
from barrelbook.operators.keyed import join_aggregates
from barrelbook.operators.ordered import with_running_totals
from barrelbook.operators.series import group_consecutive_months, month_run_aggregates

_MONTH_KEY = ["territory", "production_month"]
_YEAR_KEY = ["territory", "year"]


def find_breach_streaks(quotas: DataFrame) -> DataFrame:
    """Find runs of consecutive months in which a territory exceeded a positive quota, with the excess volume."""
    actual = col("actual_kbd")
    quota = col("quota_kbd")
    with_latest_month = quotas.withColumn(
        "newest_month", F.max("quota_month").over(Window.partitionBy("territory"))
    )
    streaks = group_consecutive_months(
        with_latest_month.filter("quota_kbd > 0 AND actual_kbd > quota_kbd"),
        ["territory"],
        "quota_month",
    )
    return streaks.agg(
        *month_run_aggregates("quota_month"),
        F.sum(monthly_volume(actual - quota, "quota_month"))
        .cast("decimal(24,2)")
        .alias("excess_kbbl"),
        F.max(percent_change(actual, quota)).alias("peak_compliance_pct"),
        expr("bool_or(quota_month = newest_month) AS ongoing"),
    ).drop("run")


def compute_shortfall_coverage(quotas: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute how much of the monthly quota shortfalls shut-in capacity could cover, by territory and year."""
    shortfalls = quotas.filter("actual_kbd < quota_kbd").select(
        "territory",
        col("quota_month").alias("production_month"),
        year("quota_month").alias("year"),
        monthly_volume(expr("quota_kbd - actual_kbd"), "quota_month").alias(
            "shortfall"
        ),
    )
    losses = compute_lost_barrels(fields).select(*_MONTH_KEY, "field_name", "lost_kbbl")
    yearly_totals = (
        shortfalls.join(
            losses.groupBy(*_MONTH_KEY).agg(F.sum("lost_kbbl").alias("lost")),
            _MONTH_KEY,
            "left",
        )
        .groupBy(*_YEAR_KEY)
        .agg(
            count("*").alias("short_months"),
            expr("count_if(lost >= shortfall) AS covered_months"),
            expr("CAST(sum(shortfall) AS decimal(24,3)) AS shortfall_kbbl"),
            expr(
                "CAST(sum(least(shortfall, coalesce(lost, 0))) AS decimal(24,3)) AS recoverable_kbbl"
            ),
        )
    )
    top_fields = (
        losses.join(shortfalls, _MONTH_KEY)
        .groupBy(*_YEAR_KEY, "field_name")
        .agg(F.sum("lost_kbbl").alias("lost"))
        .groupBy(*_YEAR_KEY)
        .agg(expr("min_by(field_name, struct(-lost, field_name)) AS top_field"))
    )
    return yearly_totals.join(top_fields, _YEAR_KEY, "left")


def field_allocations(quotas: DataFrame, fields: DataFrame) -> DataFrame:
    """Allocate each month's quota pro rata by production, capping at nameplate and redistributing the excess.

    Each field gets ``min(nameplate, factor * production)``, so fields reach their cap in ascending order of
    headroom (nameplate / production). Each field yields a candidate factor by assuming that all fields with less
    headroom are capped: the remaining quota divided by the uncapped fields' production. No candidate exceeds the
    true factor and one equals it, so taking the maximum avoids iteration.
    """
    producing_fields = fields.filter("production_kbd > 0 AND nameplate_kbd > 0").select(
        *_MONTH_KEY, "field_name", "production_kbd", "nameplate_kbd"
    )
    positive_quotas = quotas.filter("quota_kbd > 0").selectExpr(
        "territory", "quota_month AS production_month", "quota_kbd"
    )
    headroom_desc_order = [
        expr("double(production_kbd) / double(nameplate_kbd)"),
        "field_name",
    ]
    candidates = with_running_totals(
        producing_fields.join(positive_quotas, _MONTH_KEY),
        _MONTH_KEY,
        headroom_desc_order,
        ["production_kbd", "nameplate_kbd"],
    )
    remaining_quota_sql = "quota_kbd - (total_nameplate_kbd - running_nameplate_kbd)"
    factors = candidates.groupBy(*_MONTH_KEY).agg(
        expr(
            f"max(double({remaining_quota_sql}) / double(running_production_kbd)) AS factor"
        )
    )
    return join_aggregates(
        candidates.select(*producing_fields.columns), factors, _MONTH_KEY
    ).selectExpr(
        *producing_fields.columns,
        "least(double(nameplate_kbd), factor * double(production_kbd)) AS allocated_kbd",
    )
