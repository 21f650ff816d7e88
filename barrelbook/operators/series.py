"""Window operations over monthly time series.

``series_cols`` lists the columns that identify a series. A series has at most one row per month, so every window
partition is bounded by the number of months, however many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    dayofmonth,
    expr,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from barrelbook.functions.months import month_number
from barrelbook.functions.numbers import percent_change
from barrelbook.operators.columns import with_column_no_pushdown

ROLLING_PAIRS = 12


def month_order_window(
    series_cols: Sequence[str], month_col: str = "production_month"
) -> WindowSpec:
    """Return a window partitioned by series and ordered by month, oldest first."""
    return Window.partitionBy(*series_cols).orderBy(month_col)


def cumulative_window(series_cols: Sequence[str]) -> WindowSpec:
    """Return a window over the current row and all preceding rows of its series."""
    return month_order_window(series_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(series_cols: Sequence[str]) -> WindowSpec:
    """Return a window over the whole series, ordered by month so that sums of doubles are reproducible."""
    return month_order_window(series_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_month_no(df: DataFrame, month_col: str = "production_month") -> DataFrame:
    """Add ``month_no``. In a window ordered by it, ``rangeBetween`` counts calendar months rather than rows."""
    return df.withColumn("month_no", month_number(month_col))


def with_year_on_year(
    df: DataFrame,
    series_cols: Sequence[str],
    month_col: str = "production_month",
    value_col: str = "production_kbd",
) -> DataFrame:
    """Add ``<value_col>_prev_year`` and ``yoy_change_pct``.

    The lag is twelve rows, not twelve calendar months, so a missing month shifts the next
    twelve comparisons.
    """
    prev_year_col = f"{value_col}_prev_year"
    lagged_df = df.withColumn(
        prev_year_col,
        F.lag(value_col, 12).over(month_order_window(series_cols, month_col)),
    )
    return lagged_df.withColumn(
        "yoy_change_pct", percent_change(F.col(value_col), F.col(prev_year_col))
    )


def with_rolling_correlation(
    df: DataFrame, series_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Drop rows where either column is null, and compute the columns' rolling correlation over twelve rows.

    Adds ``observation_no``, ``pair_count`` and ``rolling_12m_corr``, which is null where either column is constant.

    Spark recomputes a sliding window aggregate for every row, and summing lagged values is several times faster.
    Values are taken as deltas from the current row, which loses no precision and gives exactly 0 for a constant.
    """
    window = f"OVER (PARTITION BY {', '.join(series_cols) or 'NULL'} ORDER BY production_month)"
    lags = range(1, ROLLING_PAIRS)

    def build_comoment_sql(a: str, b: str) -> str:
        """Return SQL for the sum of products of deviations from the means: sum(ab) - sum(a) * sum(b) / n."""
        products = " + ".join(f"{a}{lag} * {b}{lag}" for lag in lags)
        sum_a, sum_b = (" + ".join(f"{col}{lag}" for lag in lags) for col in (a, b))
        return f"({products} - ({sum_a}) * ({sum_b}) / pair_count)"

    non_null_df = df.filter(f"{x_col} IS NOT NULL AND {y_col} IS NOT NULL")
    pairs_df = non_null_df.selectExpr(
        "*", f"double({x_col}) AS _x", f"double({y_col}) AS _y"
    )
    deltas_df = pairs_df.selectExpr(
        *df.columns,
        f"row_number() {window} AS observation_no",
        f"least(row_number() {window}, {ROLLING_PAIRS}) AS pair_count",
        *[
            f"coalesce(lag({col}, {lag}) {window} - {col}, 0) AS {col}{lag}"
            for col in ("_x", "_y")
            for lag in lags
        ],
    )
    denominator = (
        f"sqrt({build_comoment_sql('_x', '_x')} * {build_comoment_sql('_y', '_y')})"
    )
    corr_df = with_column_no_pushdown(
        deltas_df,
        "_r",
        expr(f"try_divide({build_comoment_sql('_x', '_y')}, {denominator})"),
    )
    # Round via an integer, because casting a double to a decimal goes through a string conversion.
    rounded_sql = "CAST(int(_r * 10000 + signum(_r) / 2) * 0.0001 AS decimal(5,4))"
    return corr_df.selectExpr(
        *df.columns,
        "observation_no",
        "pair_count",
        f"{rounded_sql} AS rolling_12m_corr",
    )


def group_consecutive_months(
    df: DataFrame, series_cols: Sequence[str], month_col: str = "production_month"
) -> GroupedData:
    """Group each series into runs of consecutive calendar months (gaps and islands), identified by ``run``."""
    run_id = month_number(month_col) - row_number().over(
        month_order_window(series_cols, month_col)
    )
    return df.withColumn("run", run_id).groupBy(*series_cols, "run")


def month_run_aggregates(month_col: str = "production_month") -> list[Column]:
    """Return the aggregates for a run of months: ``start_month``, ``end_month`` and ``months``."""
    return [
        F.min(month_col).alias("start_month"),
        F.max(month_col).alias("end_month"),
        expr("int(count(*)) AS months"),
    ]


def count_distinct_series_months(
    df: DataFrame, series_cols: Sequence[str], month_col: str, output_col: str
) -> DataFrame:
    """Return one row with the exact count of distinct (series, date) pairs in ``output_col``. Nulls compare equal.

    Each date sets one bit in a 64-month bitmap, so a task shuffles a few bitmaps per series instead of every key.
    """
    date_parts_df = df.select(
        *series_cols,
        dayofmonth(month_col).alias("_day"),
        month_number(month_col).alias("_number"),
    )
    buckets = date_parts_df.groupBy(*series_cols, "_day", shiftright("_number", 6))
    bitmaps_df = buckets.agg(
        expr("bit_or(shiftleft(1L, coalesce(_number, 0) & 63)) AS _seen")
    )
    return bitmaps_df.selectExpr(f"coalesce(sum(bit_count(_seen)), 0) AS {output_col}")


def collect_histories(
    df: DataFrame, series_cols: Sequence[str], month_col: str = "production_month"
) -> DataFrame:
    """Return one row per series, with its other columns in ``history``, an array of structs sorted by month."""
    value_cols = [name for name in df.columns if name not in (*series_cols, month_col)]
    return df.groupBy(*series_cols).agg(
        sort_array(collect_list(struct(month_col, *value_cols))).alias("history")
    )
