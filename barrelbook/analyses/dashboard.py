"""Dashboard datasets built from the core analyses: chart series, KPIs and leaderboards.

Year filters are applied after an analysis has run over the full history, so narrowing the range never changes a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    format_number,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from barrelbook.analyses.core import production_desc_order, tiebreak_order
from barrelbook.functions.capacity import format_percent_label, severity
from barrelbook.functions.months import in_years
from barrelbook.functions.statistics import correlation_strength
from barrelbook.operators.keyed import full_outer_join, top_per_key

YearRange = tuple[int, int]

# First and last year to display, inclusive.
DEFAULT_YEARS: YearRange = (2015, 2025)


def filter_by_years(
    df: DataFrame, years: YearRange, month_col: str = "production_month"
) -> DataFrame:
    """Return the rows within the inclusive year range."""
    return df.filter(in_years(col(month_col), *years))


def build_chart_series(
    trend_df: DataFrame,
    compliance_df: DataFrame,
    shut_in_df: DataFrame,
    correlation_df: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    row_count: int | None = None,
) -> DataFrame:
    """Full outer join the chart columns of the four analyses on territory and month.

    ``row_count`` is the estimated total number of input rows and only affects task sizing.
    """
    chart_specs = [
        (
            trend_df,
            "production_month",
            ["production_kbd", "brent_price_usd", "yoy_change_pct"],
        ),
        (compliance_df, "quota_month", ["quota_kbd", "actual_kbd"]),
        (shut_in_df, "production_month", ["total_shutin_kbd", "national_shutin_pct"]),
        (correlation_df, "production_month", ["rolling_12m_corr"]),
    ]
    series_dfs = [
        filter_by_years(df, years, month_col).selectExpr(
            "territory", f"{month_col} AS month", *value_cols
        )
        for df, month_col, value_cols in chart_specs
    ]
    return full_outer_join(series_dfs, ["territory", "month"], row_count)


def get_latest_non_null(
    df: DataFrame, required_col: str, month_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the month and value columns of each territory's latest row where ``required_col`` is not null."""
    latest_aggs = [
        expr(f"max_by({name}, {month_col}) AS {name}")
        for name in (month_col, *value_cols)
    ]
    return (
        df.filter(f"{required_col} IS NOT NULL").groupBy("territory").agg(*latest_aggs)
    )


def compute_kpis(
    territories_df: DataFrame,
    trend_df: DataFrame,
    compliance_df: DataFrame,
    shut_in_df: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Return each territory's latest production (with that month's price), quota compliance and shut-in.

    The three KPIs may come from different months, and compliance ignores the year filter. Missing values are null,
    except that the year-on-year change defaults to 0 when production is available.
    """
    display_trend_df = filter_by_years(trend_df, years).withColumns(
        {
            "yoy_change_pct": expr("coalesce(yoy_change_pct, 0)"),
            "brent_price_usd": expr("nullif(brent_price_usd, 0)"),
        }
    )
    display_shut_in_df = filter_by_years(shut_in_df, years).withColumnRenamed(
        "production_month", "shutin_month"
    )
    production_cols = ["production_kbd", "yoy_change_pct", "brent_price_usd"]
    kpi_dfs = [
        territories_df.select("territory").distinct(),
        get_latest_non_null(
            display_trend_df, "production_kbd", "production_month", production_cols
        ),
        get_latest_non_null(
            compliance_df, "actual_kbd", "quota_month", ["actual_kbd", "compliance_pct"]
        ),
        get_latest_non_null(
            display_shut_in_df,
            "national_shutin_pct",
            "shutin_month",
            ["total_shutin_kbd", "national_shutin_pct"],
        ),
    ]
    return full_outer_join(kpi_dfs, ["territory"])


def format_kpi_cards(kpis_df: DataFrame) -> DataFrame:
    """Format ``compute_kpis`` output as four cards per territory, each with a ``figure`` and an optional ``note``."""

    def format_kbd(col_name: str) -> Column:
        return concat(format_number(F.round(col_name), 0), lit(" kbd"))

    def format_signed(col_name: str, suffix: str) -> Column:
        rounded = F.round(col_name, 1)
        return concat(
            when(rounded >= 0, "+").otherwise(""), rounded.cast("string"), lit(suffix)
        )

    cards = {
        "production": (
            format_kbd("production_kbd"),
            format_signed("yoy_change_pct", "% YoY"),
        ),
        "quota": (
            format_kbd("actual_kbd"),
            format_signed("compliance_pct", "% vs quota"),
        ),
        "price": (expr("'$' || brent_price_usd || '/bbl'"), lit(None).cast("string")),
        "shut_in": (
            format_kbd("total_shutin_kbd"),
            expr("national_shutin_pct || '% of capacity offline'"),
        ),
    }
    card_structs = [
        struct(
            lit(card).alias("card"),
            coalesce(figure, lit("N/A")).alias("figure"),
            note.alias("note"),
        )
        for card, (figure, note) in cards.items()
    ]
    return kpis_df.select("territory", inline(array(*card_structs)))


def build_production_bars(averages_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N producing fields per territory, with ``bar_no`` assigned in ascending production order."""
    ascending_window = Window.partitionBy("territory").orderBy(
        asc_nulls_last("avg_production_kbd"), *tiebreak_order()
    )
    return top_per_key(
        averages_df, ["territory"], production_desc_order(), top_n
    ).select(
        "territory",
        row_number().over(ascending_window).alias("bar_no"),
        "field_name",
        "operator",
        "crude_grade",
        "avg_production_kbd",
        "avg_shut_in_kbd",
    )


def build_leaderboard(averages_df: DataFrame, top_n: int = 7) -> DataFrame:
    """Return the top N producing fields per territory with their shut-in percentage, severity and display label."""
    shut_in_pct = expr("coalesce(avg_shut_in_pct, 0)")
    return top_per_key(
        averages_df, ["territory"], production_desc_order(), top_n
    ).select(
        "territory",
        "position",
        "field_name",
        shut_in_pct.alias("shut_in_pct"),
        severity(shut_in_pct).alias("severity"),
        format_percent_label(shut_in_pct).alias("label"),
    )


def build_correlation_markers(
    correlation_df: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return months with a non-null rolling correlation, labelling strong correlations in ``strength``."""
    non_null_df = filter_by_years(correlation_df, years).filter(
        "rolling_12m_corr IS NOT NULL"
    )
    strength = correlation_strength(col("rolling_12m_corr")).alias("strength")
    return non_null_df.select(
        "territory", "production_month", "rolling_12m_corr", strength
    )
