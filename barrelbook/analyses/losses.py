"""Shut-in analyses: lost production, deferred revenue and root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lead,
    lit,
    product,
    year,
)

from barrelbook.analyses.core import BENCHMARK, with_benchmark_price
from barrelbook.functions.capacity import is_high_shut_in, monthly_volume, stated_cause
from barrelbook.functions.numbers import percent_of
from barrelbook.operators.keyed import join_aggregates
from barrelbook.operators.series import (
    group_consecutive_months,
    month_order_window,
    month_run_aggregates,
    with_month_no,
)
from barrelbook.operators.tasks import spread
from barrelbook.sources.catalog import FIELD_KEY

_FIRST_REASON = "min_by(shut_in_reason, production_month) FILTER (WHERE shut_in_reason IS NOT NULL) AS first_reason"


def get_rated_months(fields: DataFrame) -> DataFrame:
    """Filter to rows with a positive nameplate and non-null production, adding shut-in ``share`` and ``is_high``."""
    return fields.filter(
        "nameplate_kbd > 0 AND production_kbd IS NOT NULL"
    ).withColumns(
        {
            "share": expr("double(shut_in_kbd) / double(nameplate_kbd)"),
            "is_high": is_high_shut_in(col("shut_in_kbd"), col("nameplate_kbd")),
        }
    )


def compute_lost_barrels(fields: DataFrame) -> DataFrame:
    """Filter to rows with shut-in capacity, adding ``year`` and ``lost_kbbl``."""
    return fields.filter("shut_in_kbd > 0").withColumns(
        {
            "year": year("production_month"),
            "lost_kbbl": monthly_volume(col("shut_in_kbd"), "production_month"),
        }
    )


def aggregate_losses_by_cause(fields: DataFrame) -> DataFrame:
    """Aggregate lost barrels by territory, year and stated cause, with each cause's share of the yearly total."""
    losses = compute_lost_barrels(fields).withColumn(
        "cause", coalesce(stated_cause("shut_in_reason"), lit("unstated"))
    )
    cause_totals = losses.groupBy("territory", "year", "cause").agg(
        count("*").alias("field_months"),
        count_distinct("field_name").alias("field_count"),
        expr("CAST(sum(lost_kbbl) AS decimal(24,3)) AS lost_kbbl"),
    )
    yearly_totals = losses.groupBy("territory", "year").agg(
        F.sum("lost_kbbl").alias("all_causes")
    )
    share = percent_of(col("lost_kbbl"), col("all_causes"), 1, precision=4)
    return join_aggregates(cause_totals, yearly_totals, ["territory", "year"]).select(
        *cause_totals.columns, share.alias("share_pct")
    )


def find_shut_in_episodes(fields: DataFrame) -> DataFrame:
    """Find runs of consecutive high shut-in months per field. A missing month ends a run; an operator change does not."""
    episodes = group_consecutive_months(
        compute_lost_barrels(get_rated_months(fields).filter("is_high")), FIELD_KEY
    )
    return episodes.agg(
        *month_run_aggregates(),
        expr("CAST(max(shut_in_kbd) AS decimal(12,3)) AS peak_shut_in_kbd"),
        expr("CAST(sum(lost_kbbl) AS decimal(24,3)) AS lost_kbbl"),
        expr(_FIRST_REASON),
    ).drop("run")


def compute_recovery_curves(fields: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves for high shut-in episodes, grouped by their first stated cause.

    An episode counts as recovered if the field is rated in the following month. Otherwise it is right-censored and
    stays in the risk set only for the months before its last.
    """
    next_rated_month = lead("production_month").over(month_order_window(FIELD_KEY))
    rated = get_rated_months(fields).withColumn(
        "followed", next_rated_month.eqNullSafe(add_months("production_month", 1))
    )
    episodes = group_consecutive_months(rated.filter("is_high"), FIELD_KEY).agg(
        *month_run_aggregates(),
        bool_and("followed").alias("recovered"),
        expr(_FIRST_REASON),
    )
    cause = coalesce(stated_cause("first_reason"), lit("unstated")).alias("cause")
    duration_counts = episodes.groupBy(cause, "months").agg(
        expr("count_if(recovered) AS recovered"),
        expr("count_if(NOT recovered) AS unresolved"),
    )
    # There is one row per cause and duration, so window partition size is bounded by the number of months.
    duration_window = Window.partitionBy("cause").orderBy("months")
    longer_count = expr("sum(recovered + unresolved)").over(
        duration_window.rowsBetween(1, Window.unboundedFollowing)
    )
    risk_table = duration_counts.withColumn(
        "at_risk", col("recovered") + coalesce(longer_count, lit(0))
    )
    conditional_survival = expr("1 - coalesce(try_divide(recovered, at_risk), 0)")
    return risk_table.withColumn(
        "still_offline", product(conditional_survival).over(duration_window)
    )


def summarize_unrated_output(fields: DataFrame) -> DataFrame:
    """Summarize production and implied shut-in for fields without a nameplate, by territory and month.

    An unrated field's capacity is estimated as its peak production over the trailing twelve calendar months.
    """
    trailing_window = month_order_window(FIELD_KEY, "month_no").rangeBetween(
        -11, Window.currentRow
    )
    reported = with_month_no(
        spread(fields, FIELD_KEY).filter("production_kbd IS NOT NULL")
    )
    with_peak = reported.withColumn(
        "shown_kbd", F.max("production_kbd").over(trailing_window)
    )
    unrated_filter = "FILTER (WHERE nameplate_kbd IS NULL)"
    rated_kbd = expr("sum(IF(nameplate_kbd IS NULL, 0, production_kbd))")
    monthly_totals = with_peak.groupBy("territory", "production_month").agg(
        expr(f"count(*) {unrated_filter} AS unrated_fields"),
        expr(
            f"CAST(sum(production_kbd) {unrated_filter} AS decimal(20,3)) AS unrated_kbd"
        ),
        expr(
            f"CAST(sum(shown_kbd - production_kbd) {unrated_filter} AS decimal(20,3)) AS implied_shut_in_kbd"
        ),
        percent_of(rated_kbd, F.sum("production_kbd"), 1).alias("coverage_pct"),
    )
    return monthly_totals.filter("unrated_fields > 0")


def compute_deferred_revenue(
    fields: DataFrame, prices: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Value lost barrels at each month's price, summed by operator and year. Unpriced barrels are reported separately."""
    grouped = fields.filter("shut_in_kbd > 0").groupBy("operator", "production_month")
    monthly_losses = compute_lost_barrels(
        grouped.agg(F.sum("shut_in_kbd").alias("shut_in_kbd"))
    )
    barrels_sql = "CAST(lost_kbbl * 1000 AS decimal(24,0))"
    return (
        with_benchmark_price(monthly_losses, prices, benchmark)
        .groupBy("operator", "year")
        .agg(
            expr("CAST(sum(lost_kbbl) AS decimal(24,3)) AS lost_kbbl"),
            expr(
                "CAST(sum(IF(brent_price_usd IS NULL, lost_kbbl, 0)) AS decimal(24,3)) AS unpriced_kbbl"
            ),
            expr(
                f"CAST(sum({barrels_sql} * brent_price_usd) AS decimal(32,2)) AS deferred_usd"
            ),
        )
    )
