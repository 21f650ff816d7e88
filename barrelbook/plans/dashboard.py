"""Jobs for the six core analyses and the dashboard's charts, KPIs and leaderboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelbook.analyses import core, dashboard
from barrelbook.analyses.core import BENCHMARK
from barrelbook.analyses.dashboard import DEFAULT_YEARS, YearRange
from barrelbook.concurrency import run_concurrently
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.tasks import spread
from barrelbook.sources.inputs import Tables


def monthly_production_price(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return each territory's monthly production with the benchmark price and the year-on-year change."""
    tables = Tables(spark, data_dir)
    return core.compute_production_trend(tables.production, tables.prices, benchmark)


def quota_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare self-reported production with quota by territory and month, alongside the independent figure."""
    tables = Tables(spark, data_dir)
    return core.compute_quota_compliance(tables.quotas, tables.production)


def top_fields_recent(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Rank all of each territory's fields by recent mean production, with their mean capacity and shut-in."""
    return core.rank_fields(Tables(spark, data_dir).fields, as_of)


def shut_in_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and month with offline capacity, including the amount and reason, newest and largest first."""
    return core.rank_offline_capacity(Tables(spark, data_dir).fields)


def national_shut_in_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum production, capacity and offline capacity by territory and month."""
    return core.aggregate_monthly_shut_in(Tables(spark, data_dir).fields)


def price_production_rolling(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Correlate each territory's production with the benchmark price over a rolling window of twelve observations."""
    tables = Tables(spark, data_dir)
    return core.compute_rolling_price_correlation(
        tables.production, tables.prices, benchmark
    )


def publish_views(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    benchmark: str = BENCHMARK,
) -> None:
    """Register the six analyses as temp views named after their jobs, replacing any existing views."""
    publish_analyses(Tables(spark, data_dir), as_of, benchmark)


def publish_analyses(
    tables: Tables, as_of: date | None = None, benchmark: str = BENCHMARK
) -> list[str]:
    """Register the six temp views over ``tables`` without evaluating them, and return their names."""
    production_count = tables.production.count()
    joined_count = production_count + tables.quotas.count()
    series_df = spread(tables.production, ["territory"], production_count)
    quotas_df = spread(tables.quotas, ["territory", "quota_month"], joined_count)
    production_df = spread(
        tables.production, ["territory", "production_month"], joined_count
    )
    view_builders = {
        "monthly_production_price": lambda: core.compute_production_trend(
            series_df, tables.prices, benchmark
        ),
        "quota_compliance": lambda: core.compute_quota_compliance(
            quotas_df, production_df
        ),
        "top_fields_recent": lambda: core.rank_fields(tables.fields, as_of, lazy=True),
        "shut_in_detail": lambda: core.rank_offline_capacity(tables.fields, lazy=True),
        "national_shut_in_monthly": lambda: core.aggregate_monthly_shut_in(
            tables.fields
        ),
        "price_production_rolling": lambda: core.compute_rolling_price_correlation(
            series_df, tables.prices, benchmark
        ),
    }
    for name, view_df in zip(
        view_builders, run_concurrently(tables.spark, *view_builders.values())
    ):
        view_df.createOrReplaceTempView(name)
    return list(view_builders)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    years: YearRange = DEFAULT_YEARS,
    as_of: date | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish the six analyses as views, and read the monthly chart series for a range of years from them."""
    publish_views(spark, data_dir, as_of=as_of, benchmark=benchmark)
    tables = Tables(spark, data_dir)
    # No view has more rows than its source table, and the tables are cheap to count.
    max_rows = (
        2 * tables.production.count() + tables.quotas.count() + tables.fields.count()
    )
    return dashboard.build_chart_series(
        spark.table("monthly_production_price"),
        spark.table("quota_compliance"),
        spark.table("national_shut_in_monthly"),
        spark.table("price_production_rolling"),
        years,
        max_rows,
    )


def kpi_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    years: YearRange = DEFAULT_YEARS,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Return each territory's KPIs: its latest production, price, quota compliance and shut-in."""
    tables = Tables(spark, data_dir)
    return dashboard.compute_kpis(
        union_by_name(
            df.select("territory")
            for df in (tables.production, tables.quotas, tables.fields)
        ),
        core.compute_production_trend(tables.production, tables.prices, benchmark),
        core.with_quota_deviation(tables.quotas),
        core.aggregate_monthly_shut_in(tables.fields),
        years,
    )


def kpi_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    years: YearRange = DEFAULT_YEARS,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Every territory's headline figures worded for display, like ``1,411 kbd`` and ``-19.0% vs quota``."""
    return dashboard.format_kpi_cards(
        kpi_snapshot(spark, data_dir, years=years, benchmark=benchmark)
    )


def top_ten_fields(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return each territory's top ten fields by recent production, with shut-in, ordered for a horizontal bar chart."""
    return dashboard.build_production_bars(
        core.compute_recent_field_averages(Tables(spark, data_dir).fields, as_of)
    )


def shut_in_leaderboard(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return each territory's top seven fields by recent production, with their offline capacity share and severity."""
    return dashboard.build_leaderboard(
        core.compute_recent_field_averages(Tables(spark, data_dir).fields, as_of)
    )


def correlation_strength(
    spark: SparkSession,
    data_dir: str,
    *,
    years: YearRange = DEFAULT_YEARS,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Flag months with a strong positive or negative correlation between production and the benchmark price."""
    return dashboard.build_correlation_markers(
        price_production_rolling(spark, data_dir, benchmark=benchmark), years
    )
