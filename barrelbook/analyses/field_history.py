"""Per-field time series analyses: reporting gaps, year-on-year change, operator tenures, decline and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    year,
)

from barrelbook.analyses.core import BENCHMARK, with_benchmark_price
from barrelbook.functions.capacity import severity, shut_in
from barrelbook.functions.months import month_number
from barrelbook.functions.numbers import percent_change, percent_of, rounded_mean
from barrelbook.operators.columns import with_column_no_pushdown
from barrelbook.operators.keyed import join_aggregates, first_per_key
from barrelbook.operators.series import (
    ROLLING_PAIRS,
    month_order_window,
    cumulative_window,
    full_series_window,
    with_month_no,
    with_rolling_correlation,
    with_year_on_year,
)
from barrelbook.operators.tasks import spread
from barrelbook.sources.catalog import FIELD_KEY

# A month is an outlier if it is more than OUTLIER_DEVIATIONS median absolute deviations (MAD) from its year's median.
# Years with fewer than OUTLIER_MIN_MONTHS non-null values are skipped.
OUTLIER_DEVIATIONS = 5
OUTLIER_MIN_MONTHS = 8


def find_reporting_gaps(fields_df: DataFrame) -> DataFrame:
    """Return each field's ranges of consecutive months with a missing row or null production."""
    field_window = month_order_window(FIELD_KEY)
    # Each stretch groups a reported month with the null rows that follow it. Stretch 0 precedes the first report.
    segmented_df = fields_df.withColumns(
        {
            "stretch": count("production_kbd").over(cumulative_window(FIELD_KEY)),
            "next_month": lead("production_month").over(field_window),
            "next_kbd": lead("production_kbd").over(field_window),
        }
    )
    gaps_df = (
        segmented_df.filter(
            "production_kbd IS NULL OR next_kbd IS NULL OR next_month > add_months(production_month, 1)"
        )
        .groupBy(*FIELD_KEY, "stretch")
        .agg(
            expr(
                "add_months(min(production_month), IF(stretch = 0, 0, 1)) AS gap_start"
            ),
            expr(
                "max(coalesce(add_months(next_month, -1), production_month)) AS gap_end"
            ),
            expr("int(count_if(production_kbd IS NULL)) AS null_months"),
            F.max("production_kbd").alias("kbd_before"),
            F.max("next_kbd").alias("kbd_after"),
        )
    )
    gap_months = (month_number("gap_end") - month_number("gap_start") + 1).alias(
        "months"
    )
    return gaps_df.filter("gap_start <= gap_end").select(
        *FIELD_KEY,
        "gap_start",
        "gap_end",
        gap_months,
        "null_months",
        "kbd_before",
        "kbd_after",
    )


def build_complete_panel(fields_df: DataFrame) -> DataFrame:
    """Densify each field's history to one row per month. Missing reports are flagged, never interpolated."""
    field_window = month_order_window(FIELD_KEY)
    gap_months = lead("month_no").over(field_window) - col("month_no") - 1
    panel_df = (
        with_month_no(spread(fields_df, FIELD_KEY))
        .withColumn("holes", gap_months)
        .selectExpr("*", "explode(sequence(0, coalesce(holes, 0))) AS later")
        .selectExpr(
            *FIELD_KEY,
            "add_months(production_month, later) AS production_month",
            "CASE WHEN later > 0 THEN 'no_row' WHEN production_kbd IS NULL THEN 'no_figure' ELSE 'reported' END status",
            "IF(later = 0, production_kbd, NULL) AS production_kbd",
        )
    )
    reported_month = expr("IF(production_kbd IS NULL, NULL, production_month)")
    return panel_df.withColumns(
        {
            "last_reported_month": F.max(reported_month).over(
                cumulative_window(FIELD_KEY)
            ),
            "reported_of_12": count("production_kbd")
            .over(field_window.rowsBetween(-11, 0))
            .cast("int"),
        }
    )


def compute_year_on_year_change(fields_df: DataFrame) -> DataFrame:
    """Compute each field's change over a 12-row lag and a 12-calendar-month lag. Gaps can make the two differ."""
    field_window = month_order_window(FIELD_KEY, "month_no")
    lagged_df = with_month_no(fields_df).withColumns(
        {
            "compared_month": lag("production_month", 12).over(field_window),
            "a_year_before": F.max("production_kbd").over(
                field_window.rangeBetween(-12, -12)
            ),
        }
    )
    return with_year_on_year(lagged_df, FIELD_KEY, "month_no").select(
        *FIELD_KEY,
        "production_month",
        "production_kbd",
        "compared_month",
        "production_kbd_prev_year",
        "yoy_change_pct",
        percent_change(col("production_kbd"), col("a_year_before")).alias(
            "calendar_yoy_pct"
        ),
    )


def compute_field_price_correlation(
    fields_df: DataFrame, prices_df: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each field's rolling correlation with the benchmark price, including the window start and pair count."""
    pairs_df = with_benchmark_price(
        spread(
            fields_df.select(*FIELD_KEY, "production_month", "production_kbd"),
            FIELD_KEY,
        ),
        prices_df,
        benchmark,
    )
    field_window = month_order_window(FIELD_KEY)
    window_start = coalesce(
        lag("production_month", ROLLING_PAIRS - 1).over(field_window),
        F.min("production_month").over(cumulative_window(FIELD_KEY)),
    )
    return with_rolling_correlation(
        pairs_df, FIELD_KEY, "production_kbd", "brent_price_usd"
    ).select(
        *FIELD_KEY,
        "production_month",
        "observation_no",
        window_start.alias("window_start"),
        "pair_count",
        "rolling_12m_corr",
    )


def get_latest_status(fields_df: DataFrame) -> DataFrame:
    """Return each field's latest report with non-null production and its lag behind the territory's latest month."""
    latest_df = first_per_key(
        fields_df.filter("production_kbd IS NOT NULL"),
        FIELD_KEY,
        desc("production_month"),
    )
    territory_latest_df = fields_df.groupBy("territory").agg(
        F.max("production_month").alias("newest_month")
    )
    nameplate = col("nameplate_kbd")
    shut_in_pct = percent_of(shut_in(nameplate, col("production_kbd")), nameplate, 1)
    return join_aggregates(latest_df, territory_latest_df, ["territory"]).select(
        *FIELD_KEY,
        "production_month",
        "operator",
        "production_kbd",
        "nameplate_kbd",
        "shut_in_reason",
        shut_in_pct.alias("shut_in_pct"),
        severity(shut_in_pct).alias("severity"),
        (month_number("newest_month") - month_number("production_month")).alias(
            "months_behind"
        ),
    )


def compute_operator_tenures(fields_df: DataFrame) -> DataFrame:
    """Split each field's history into operator tenures. Missing months and null operators don't end a tenure."""
    field_window = month_order_window(FIELD_KEY)
    operator_change_count = expr("count_if(operator IS DISTINCT FROM operator_before)")
    segmented_df = (
        fields_df.filter("operator IS NOT NULL")
        .withColumn("operator_before", lag("operator").over(field_window))
        .withColumn(
            "tenure_no",
            operator_change_count.over(
                field_window.rowsBetween(Window.unboundedPreceding, 0)
            ).cast("int"),
        )
    )
    tenures_df = segmented_df.groupBy(*FIELD_KEY, "tenure_no", "operator").agg(
        F.min("production_month").alias("first_month"),
        F.max("production_month").alias("last_month"),
        count("*").alias("months_reported"),
        rounded_mean("production_kbd").alias("avg_production_kbd"),
    )
    tenure_window = Window.partitionBy(*FIELD_KEY).orderBy("tenure_no")
    return tenures_df.select(
        *FIELD_KEY,
        "tenure_no",
        "operator",
        lag("operator").over(tenure_window).alias("previous_operator"),
        "first_month",
        "last_month",
        "months_reported",
        "avg_production_kbd",
        lead("tenure_no").over(tenure_window).isNull().alias("is_latest"),
    )


def compute_decline_and_recovery(fields_df: DataFrame) -> DataFrame:
    """Compute each field's percentage decline from peak production and its recovery from the post-peak trough."""
    max_production = F.max("production_kbd")
    peak_exprs = {
        "peak_kbd": max_production.over(full_series_window(FIELD_KEY)),
        "best_yet": max_production.over(cumulative_window(FIELD_KEY)),
    }
    since_peak_df = (
        fields_df.filter("production_kbd IS NOT NULL")
        .withColumns(peak_exprs)
        .filter("best_yet = peak_kbd")
    )
    summary_df = (
        since_peak_df.filter("peak_kbd > 0")
        .groupBy(*FIELD_KEY)
        .agg(
            F.min("production_month").alias("peak_month"),
            F.max("peak_kbd").alias("peak_kbd"),
            expr(
                "min_by(production_month, struct(production_kbd, production_month)) AS trough_month"
            ),
            F.min("production_kbd").alias("trough_kbd"),
            F.max("production_month").alias("latest_month"),
            max_by("production_kbd", "production_month").alias("latest_kbd"),
        )
    )
    peak = col("peak_kbd")
    trough = col("trough_kbd")
    latest = col("latest_kbd")
    return summary_df.withColumns(
        {
            "decline_pct": percent_of(peak - latest, peak, 1),
            "recovered_pct": percent_of(latest - trough, peak - trough, 1, precision=4),
        }
    )


def find_outliers(fields_df: DataFrame) -> DataFrame:
    """Find outlier months per field and year using the median absolute deviation, which is robust to outliers."""
    # Use one aggregate per month to keep a hash aggregation. Collecting into lists would make it sort-based.
    monthly_aggs = [
        f"max(IF(month(production_month) = {month}, barrels, NULL))"
        for month in range(1, 13)
    ]
    yearly_df = (
        fields_df.selectExpr("*", "bigint(production_kbd * 1000) AS barrels")
        .groupBy(*FIELD_KEY, year("production_month").alias("year"))
        .agg(
            count("barrels").alias("figures"),
            expr(f"array({', '.join(monthly_aggs)}) AS by_month"),
            expr(
                "bit_or(IF(shut_in_reason IS NULL, 0, shiftleft(1, month(production_month)))) AS reasons"
            ),
        )
        .filter(f"figures >= {OUTLIER_MIN_MONTHS}")
    )
    median_df = with_column_no_pushdown(
        yearly_df, "median", _median("by_month", "figures")
    )
    mad_df = with_column_no_pushdown(
        median_df,
        "mad",
        _median("transform(by_month, figure -> abs(figure - median))", "figures"),
    )
    return (
        mad_df.filter("mad > 0")
        .selectExpr("*", "posexplode(by_month) AS (index, barrels)")
        .filter(f"abs(barrels - median) > {OUTLIER_DEVIATIONS} * mad")
        .selectExpr(
            *FIELD_KEY,
            "make_date(year, index + 1, 1) AS production_month",
            "CAST(barrels / 1000 AS decimal(10,3)) AS production_kbd",
            "CAST(median / 1000 AS decimal(14,5)) AS median_kbd",
            "CAST(mad / 1000 AS decimal(14,5)) AS mad_kbd",
            "IF(barrels > median, 'spike', 'drop') AS direction",
            "getbit(reasons, index + 1) = 1 AS has_reason",
        )
    )


def _median(array_sql: str, count_col: str) -> Column:
    """Return the median of an array's non-null values, given their count in ``count_col``.

    Doubles represent half and quarter barrels exactly, so no precision is lost.
    """
    sorted_desc_sql = f"sort_array({array_sql}, false)"
    return expr(
        f"({sorted_desc_sql}[int(({count_col} - 1) div 2)] + {sorted_desc_sql}[int({count_col} div 2)]) / 2"
    )
