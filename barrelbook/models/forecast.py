"""A twelve-month forecast of each territory's production.

Log production is modelled as a level, a drift and one annual harmonic. Spikes and permanent level shifts would
dominate these terms, so drift and seasonality are fitted only to month-on-month changes within the jump threshold,
and the level only to recent months whose level is close to the latest one. Fitting needs one shuffle, by territory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lag,
    last,
    lit,
    max_by,
    row_number,
    sequence,
)

from barrelbook.functions.months import shift_month
from barrelbook.operators.series import (
    month_order_window,
    full_series_window,
    with_month_no,
)

FORECAST_START = date(2025, 7, 1)
HORIZON_MONTHS = 12
MIN_OBSERVATIONS = 36

# Tuned on backtests that end before the holdout year: the log difference that counts as a jump, the fraction
# of historical drift that is extrapolated, and the weight of each month relative to the next.
JUMP_THRESHOLD = 0.15
DRIFT_DAMPING = 0.5
LEVEL_DECAY = 0.7

_SEASONAL_TERMS = {
    "sine": "sin(month_no * pi() / 6)",
    "cosine": "cos(month_no * pi() / 6)",
}
_TREND_SEASONAL_EXPR = "drift * month_no + " + " + ".join(
    f"{name}_size * {expr}" for name, expr in _SEASONAL_TERMS.items()
)


def forecast(production_df: DataFrame, start: date = FORECAST_START) -> DataFrame:
    """Forecast from ``start`` using only earlier months, and include a naive last-value baseline and the actuals."""
    first_month = shift_month(start, 0)
    last_month = shift_month(start, HORIZON_MONTHS - 1)
    month = col("production_month")
    models_df = _fit(
        production_df.filter((month < first_month) & (col("production_kbd") > 0))
    )
    horizon = explode(
        sequence(lit(first_month), lit(last_month), F.expr("INTERVAL 1 MONTH"))
    )
    forecasts_df = with_month_no(
        models_df.withColumn("production_month", horizon)
    ).selectExpr(
        "territory",
        "production_month",
        f"exp(level + {_TREND_SEASONAL_EXPR}) AS forecast_kbd",
        "baseline_kbd",
    )
    actuals_df = production_df.filter(
        month.between(first_month, last_month)
    ).selectExpr("territory", "production_month", "production_kbd AS actual_kbd")
    return forecasts_df.join(actuals_df, ["territory", "production_month"], "left")


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and the baseline over producing months."""
    return forecasts_df.filter("actual_kbd > 0").selectExpr(
        "count(*) AS months",
        "avg(abs(forecast_kbd - actual_kbd)) AS forecast_mae",
        "avg(abs(double(baseline_kbd - actual_kbd))) AS baseline_mae",
    )


def _fit(train_df: DataFrame) -> DataFrame:
    """Fit ``drift``, seasonal coefficients and ``level`` per territory. ``baseline_kbd`` is the latest production."""
    ordered_window = month_order_window(["territory"])
    full_window = full_series_window(["territory"])
    features_df = with_month_no(train_df).selectExpr(
        "*",
        "ln(production_kbd) AS y",
        *[f"{expr} AS {name}" for name, expr in _SEASONAL_TERMS.items()],
    )
    diffs_df = features_df.withColumns(
        {
            f"{name}_step": col(name) - lag(name).over(ordered_window)
            for name in ("y", "month_no", *_SEASONAL_TERMS)
        }
    ).selectExpr(
        "*",
        f"IF(month_no_step = 1 AND abs(y_step) <= {JUMP_THRESHOLD}, 1, 0) AS ordinary",
    )

    def estimate_slope(name: str) -> Column:
        """Regress non-jump log differences on a term's differences. A ridge penalty of 1 shrinks weak estimates."""
        cross_product_sum = F.expr(f"sum(ordinary * y_step * {name}_step)").over(
            full_window
        )
        return cross_product_sum / (
            F.expr(f"sum(ordinary * {name}_step * {name}_step)").over(full_window) + 1
        )

    coefficients = {
        "drift": estimate_slope("month_no") * DRIFT_DAMPING,
        **{f"{name}_size": estimate_slope(name) for name in _SEASONAL_TERMS},
    }
    levels_df = diffs_df.withColumns(coefficients).selectExpr(
        "*", f"y - ({_TREND_SEASONAL_EXPR}) AS level"
    )
    weighted_df = levels_df.withColumns(
        {
            "last_level": last("level").over(full_window),
            "age": count("*").over(full_window) - row_number().over(ordered_window),
        }
    ).selectExpr(
        "*",
        f"IF(abs(level - last_level) <= {JUMP_THRESHOLD}, pow({LEVEL_DECAY}, age), 0) AS weight",
    )
    return (
        weighted_df.groupBy("territory")
        .agg(
            count("*").alias("observations"),
            *[first(name).alias(name) for name in coefficients],
            F.expr("sum(weight * level) / sum(weight) AS level"),
            max_by("production_kbd", "production_month").alias("baseline_kbd"),
        )
        .filter(f"observations >= {MIN_OBSERVATIONS}")
    )
