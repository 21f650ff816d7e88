"""Price correlation, price elasticity and seasonality of national production."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, when

from barrelbook.analyses.core import BENCHMARK, get_benchmark_prices
from barrelbook.functions.statistics import correlation
from barrelbook.operators.series import month_order_window, with_month_no

MAX_LAG_MONTHS = 12

ELASTICITY_LAG_MONTHS = 3
ELASTICITY_MIN_MONTHS = 24
TREND_BASE_YEAR = 2010

# Price and time are treated as collinear when 1 - r^2 between them is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def compute_lead_lag_correlation(
    production: DataFrame,
    prices: DataFrame,
    benchmark: str = BENCHMARK,
    max_lag: int = MAX_LAG_MONTHS,
) -> DataFrame:
    """Correlate each territory's monthly production changes with price changes lagged 0 to ``max_lag`` months."""
    benchmark_prices = prices.filter(col("series_id") == benchmark)
    # Small enough to broadcast: one row per month and lag, regardless of input size.
    lagged_prices = (
        _compute_monthly_changes(
            benchmark_prices, "series_id", "price_date", "price_usd"
        )
        .selectExpr(
            "price_date", "change", f"explode(sequence(0, {max_lag:d})) AS lag_months"
        )
        .selectExpr(
            "add_months(price_date, lag_months) AS production_month",
            "lag_months",
            "change AS price_change",
        )
    )
    return (
        _compute_monthly_changes(
            production, "territory", "production_month", "production_kbd"
        )
        .join(broadcast(lagged_prices), "production_month")
        .groupBy("territory", "lag_months")
        .agg(
            count("*").alias("pair_count"),
            correlation("change", "price_change").alias("correlation"),
        )
    )


def fit_elasticity(
    production: DataFrame,
    prices: DataFrame,
    benchmark: str = BENCHMARK,
    lag: int = ELASTICITY_LAG_MONTHS,
) -> DataFrame:
    """Fit ``ln(production) = intercept + elasticity * ln(lagged price) + yearly_trend * years`` per territory.

    With two predictors, least squares has a closed form in the means, variances and covariances. The fit is null
    where price and time are collinear.
    """
    lagged_prices = (
        get_benchmark_prices(prices, benchmark)
        .filter("brent_price_usd > 0")
        .selectExpr(
            f"add_months(production_month, {lag:d}) AS production_month",
            "ln(brent_price_usd) AS p",
        )
    )
    observations = (
        production.filter("production_kbd > 0")
        .join(broadcast(lagged_prices), "production_month")
        .selectExpr(
            "territory",
            "ln(production_kbd) AS y",
            "p",
            f"year(production_month) - {TREND_BASE_YEAR} + (month(production_month) - 1) / 12 AS t",
        )
    )
    moments = observations.groupBy("territory").agg(
        count("*").alias("observations"),
        *[expr(f"avg({a}) AS mean_{a}") for a in "ypt"],
        *[
            expr(f"covar_pop({a}, {b}) AS {a}{b}")
            for a, b in ("yy", "pp", "tt", "pt", "py", "ty")
        ],
        *[expr(f"min({a}) < max({a}) AS {a}_varies") for a in "yp"],
    )
    is_full_rank = (
        f"p_varies AND pp * tt - pt * pt > {_COLLINEARITY_TOLERANCE} * pp * tt"
    )
    slopes = (
        moments.filter(f"observations >= {ELASTICITY_MIN_MONTHS}")
        .selectExpr("*", f"IF({is_full_rank}, pp * tt - pt * pt, NULL) AS determinant")
        .selectExpr(
            "*",
            "(py * tt - ty * pt) / determinant AS elasticity",
            "(ty * pp - py * pt) / determinant AS trend",
        )
    )
    return slopes.selectExpr(
        "territory",
        "observations",
        "mean_y - elasticity * mean_p - trend * mean_t AS intercept",
        "elasticity",
        "trend AS yearly_trend",
        "IF(y_varies, try_divide(elasticity * py + trend * ty, yy), NULL) AS r_squared",
    )


def compute_seasonal_adjustment(production: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition: a centred 12-month trend and 12 seasonal indexes with mean 1."""
    month_window = month_order_window(["territory"], "month_no")
    window_13m = month_window.rangeBetween(-6, 6)
    window_11m = month_window.rangeBetween(-5, 5)
    season_window = Window.partitionBy("territory", "season")
    territory_window = Window.partitionBy("territory")
    deduped_index = expr("IF(month_no = first_of_season, raw_index, NULL)")
    # 2x12 moving average: adding the 13-month and 11-month sums gives the two endpoints half weight.
    trend = when(
        count("kbd").over(window_13m) == 13,
        (F.sum("kbd").over(window_13m) + F.sum("kbd").over(window_11m)) / 24,
    )
    mean_index = when(
        count(deduped_index).over(territory_window) == 12,
        avg(deduped_index).over(territory_window),
    )
    return (
        with_month_no(production.filter("production_kbd > 0"))
        .selectExpr(
            "*", "double(production_kbd) AS kbd", "month(production_month) AS season"
        )
        .withColumn("trend_kbd", trend)
        .withColumns(
            {
                "raw_index": expr("avg(kbd / trend_kbd)").over(season_window),
                "first_of_season": F.min("month_no").over(season_window),
            }
        )
        .withColumn("seasonal_index", col("raw_index") / mean_index)
        .selectExpr(
            "territory",
            "production_month",
            "production_kbd",
            "trend_kbd",
            "seasonal_index",
            "kbd / seasonal_index AS adjusted_kbd",
        )
    )


def _compute_monthly_changes(
    df: DataFrame, series_col: str, month_col: str, value_col: str
) -> DataFrame:
    """Compute the relative month-over-month ``change`` for consecutive months where both values are positive."""
    window = month_order_window([series_col], month_col)
    # Scale to whole hundredths so equal ratios give equal doubles and steady growth is detected as constant.
    scaled = df.filter(f"{value_col} > 0").selectExpr(
        series_col, month_col, f"double({value_col} * 100) AS hundredths"
    )
    return (
        scaled.withColumns(
            {
                "before": F.lag("hundredths").over(window),
                "month_before": F.lag(month_col).over(window),
            }
        )
        .filter(f"month_before = add_months({month_col}, -1)")
        .selectExpr(series_col, month_col, "hundredths / before - 1 AS change")
    )
