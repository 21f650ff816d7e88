"""Approximate distinct counts and quantiles across all territories, using bounded-size sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from barrelbook.analyses.losses import get_rated_months
from barrelbook.operators.series import with_month_no
from barrelbook.sources.catalog import FIELD_KEY

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_monthly_field_sketches(fields: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the producing fields for each month."""
    active_by_month = fields.filter("production_kbd > 0").groupBy("production_month")
    return active_by_month.agg(
        hll_sketch_agg(xxhash64(*FIELD_KEY), SKETCH_BITS).alias("sketch")
    )


def count_active_fields(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct counts of active fields.

    The unpartitioned window is safe because there is only one row per month.
    """
    month_window = Window.orderBy("month_no")
    merged_sketch = hll_union_agg("sketch")
    return with_month_no(sketches).select(
        "production_month",
        hll_sketch_estimate("sketch").alias("active_fields"),
        hll_sketch_estimate(
            merged_sketch.over(month_window.rangeBetween(-11, 0))
        ).alias("active_fields_12m"),
        hll_sketch_estimate(merged_sketch.over(month_window)).alias(
            "active_fields_ever"
        ),
    )


def count_active_fields_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return one row with the estimated distinct count of fields active in an inclusive month range."""
    in_range = sketches.filter(col("production_month").between(first_month, last_month))
    return in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_fields")
    )


def compute_shut_in_quantiles(fields: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 shut-in percentage by crude grade and year."""
    shut_in_pct = expr("double(shut_in_kbd * 100000) / double(nameplate_kbd * 1000)")
    return (
        get_rated_months(fields)
        .groupBy("crude_grade", year("production_month").alias("year"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx(shut_in_pct, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "crude_grade",
            "year",
            "row_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
