"""The six core analyses: trend, quota compliance, top fields, shut-in detail, shut-in totals and correlation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    negative,
    unix_date,
)

from barrelbook import clock
from barrelbook.functions.months import shift_month
from barrelbook.functions.numbers import percent_change, percent_of, rounded_mean
from barrelbook.operators.ordered import with_position
from barrelbook.operators.series import with_rolling_correlation, with_year_on_year

# Series ID of the Brent crude benchmark price.
BENCHMARK = "MARKER"


def get_benchmark_prices(prices_df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the benchmark series as ``production_month`` and ``brent_price_usd``.

    The table's key limits a series to one row per month, so the result is safe to broadcast at any table size.
    """
    benchmark_df = prices_df.filter(col("series_id") == benchmark)
    return benchmark_df.selectExpr(
        "price_date AS production_month", "price_usd AS brent_price_usd"
    )


def with_benchmark_price(
    df: DataFrame, prices_df: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Left join ``brent_price_usd`` by month. Missing prices stay null and are not filled from other months."""
    return df.join(
        broadcast(get_benchmark_prices(prices_df, benchmark)),
        "production_month",
        "left",
    )


def compute_production_trend(
    production_df: DataFrame, prices_df: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return monthly production per territory with the benchmark price and year-on-year change (12-row lag)."""
    return with_benchmark_price(
        with_year_on_year(production_df, ["territory"]), prices_df, benchmark
    ).select(
        "territory",
        "production_month",
        "production_kbd",
        "brent_price_usd",
        "production_kbd_prev_year",
        "yoy_change_pct",
    )


def compute_rolling_price_correlation(
    production_df: DataFrame, prices_df: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute the 12-observation rolling correlation of production and price, using only months that have both."""
    joined_df = with_benchmark_price(production_df, prices_df, benchmark)
    pairs_df = joined_df.select(
        "territory", "production_month", "production_kbd", "brent_price_usd"
    )
    correlation_df = with_rolling_correlation(
        pairs_df, ["territory"], "production_kbd", "brent_price_usd"
    )
    return correlation_df.drop("observation_no", "pair_count")


def compute_quota_compliance(
    quotas_df: DataFrame, production_df: DataFrame
) -> DataFrame:
    """Compare self-reported output to quota (negative when under quota) and join the independent production figure."""
    independent_df = production_df.selectExpr(
        "territory",
        "production_month AS quota_month",
        "production_kbd AS eia_production_kbd",
    )
    reported_df = quotas_df.select(
        "territory", "quota_month", "quota_kbd", "actual_kbd"
    )
    return with_quota_deviation(
        reported_df.join(independent_df, ["territory", "quota_month"], "left")
    )


def with_quota_deviation(quotas_df: DataFrame) -> DataFrame:
    """Add the deviation of output from quota as ``vs_quota_kbd`` and ``compliance_pct``, positive when over quota."""
    return quotas_df.withColumns(
        {
            "vs_quota_kbd": expr("CAST(actual_kbd - quota_kbd AS decimal(12,2))"),
            "compliance_pct": percent_change(col("actual_kbd"), col("quota_kbd")),
        }
    )


def compute_recent_field_averages(
    fields_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute field averages from 12 months before the month of ``as_of`` (default: today) onwards.

    A field gets a separate row for each operator and grade. Each average ignores nulls independently.
    """
    recent_df = fields_df.filter(
        col("production_month") >= shift_month(as_of or clock.now(), -12)
    )
    return recent_df.groupBy("territory", "field_name", "operator", "crude_grade").agg(
        *[
            rounded_mean(name).alias(f"avg_{name}")
            for name in ("production_kbd", "shut_in_kbd", "nameplate_kbd")
        ],
        # Both columns are null on the same rows, so the ratio of their sums equals the ratio of their means.
        percent_of(F.sum("shut_in_kbd"), F.sum("nameplate_kbd"), 1).alias(
            "avg_shut_in_pct"
        ),
        count("*").alias("months_reported"),
    )


def tiebreak_order() -> list[Column | str]:
    """Return the tie-breaking sort keys for field averages: name, operator and grade, with nulls last."""
    return [
        "field_name",
        isnull("operator"),
        "operator",
        isnull("crude_grade"),
        "crude_grade",
    ]


def production_desc_order() -> list[Column | str]:
    """Return the sort keys for descending average production. Nulls sort first to make missing data visible."""
    return [negative("avg_production_kbd"), *tiebreak_order()]


def rank_fields(
    fields_df: DataFrame, as_of: date | None = None, lazy: bool = False
) -> DataFrame:
    """Rank all rows of ``compute_recent_field_averages`` by production within each territory, as ``position``."""
    averages_df = compute_recent_field_averages(fields_df, as_of)
    ranked_df = with_position(
        averages_df, ["territory"], production_desc_order(), lazy=lazy
    )
    return ranked_df.selectExpr(
        "territory", "int(position) AS position", *averages_df.columns[1:]
    )


def rank_offline_capacity(fields_df: DataFrame, lazy: bool = False) -> DataFrame:
    """Rank field-months with offline capacity within each territory by month, then shut-in volume, both descending."""
    offline_df = fields_df.filter("shut_in_kbd > 0").selectExpr(
        "territory",
        "production_month",
        "field_name",
        "operator",
        "crude_grade",
        "production_kbd",
        "nameplate_kbd",
        "CAST(shut_in_kbd AS decimal(10,3)) AS shut_in_kbd",
        "shut_in_reason",
    )
    sort_keys = [
        negative(unix_date("production_month")),
        negative("shut_in_kbd"),
        "field_name",
    ]
    shut_in_pct = percent_of(col("shut_in_kbd"), col("nameplate_kbd"), 1)
    ranked_df = with_position(offline_df, ["territory"], sort_keys, lazy=lazy)
    return ranked_df.select(
        *offline_df.columns, shut_in_pct.alias("shut_in_pct"), "position"
    )


def aggregate_monthly_shut_in(fields_df: DataFrame, sign: str = "1") -> DataFrame:
    """Aggregate shut-in totals by territory and month.

    Rows with a null nameplate capacity are excluded from every total, including production.
    A row for which the SQL expression ``sign`` evaluates to -1 retracts an earlier row.
    """
    total_production, total_nameplate, total_shut_in = [
        expr(f"sum(IF({sign} > 0, {name}, -{name}))")
        for name in ("production_kbd", "nameplate_kbd", "shut_in_kbd")
    ]
    return (
        fields_df.filter("nameplate_kbd IS NOT NULL")
        .groupBy("territory", "production_month")
        .agg(
            total_production.cast("decimal(20,2)").alias("total_production_kbd"),
            total_nameplate.cast("decimal(20,2)").alias("total_nameplate_kbd"),
            total_shut_in.cast("decimal(20,2)").alias("total_shutin_kbd"),
            percent_of(total_shut_in, total_nameplate, 1).alias("national_shutin_pct"),
            # The table's key guarantees that each row in a group is a distinct field.
            expr(f"sum({sign}) AS fields_reporting"),
        )
    )
