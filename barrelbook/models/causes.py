"""Naive Bayes classifier for outage causes, based on outage depth, season and duration.

Each feature has low cardinality, so predictions are precomputed for every feature combination and joined to the
outages as a lookup table. Causes are free text and may have high cardinality, so they stay distributed throughout.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr

from barrelbook.analyses.losses import get_rated_months
from barrelbook.functions.capacity import stated_cause
from barrelbook.functions.months import shift_month
from barrelbook.models.risk import HOLDOUT_START
from barrelbook.operators.series import month_order_window, with_month_no
from barrelbook.sources.catalog import FIELD_KEY

_LOOK_BACK_MONTHS = 3

# The number of distinct values per feature. Values are zero-based.
_FEATURE_CARDINALITIES = {
    "depth": 21,
    "season": 12,
    "recent_high_months": _LOOK_BACK_MONTHS + 1,
}


def fit_cause_model(
    fields_df: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Count the ``examples`` of each cause stated before ``holdout_start``, in total and by feature value."""
    train_df = _build_outage_features(
        fields_df.filter(col("production_month") < holdout_start)
    ).filter("stated_cause IS NOT NULL")
    count_exprs = [
        expr(
            f"array({', '.join(f'sum(IF({name} = {value}, count, 0))' for value in range(cardinality))}) AS by_{name}"
        )
        for name, cardinality in _FEATURE_CARDINALITIES.items()
    ]
    counts_df = train_df.groupBy("stated_cause", *_FEATURE_CARDINALITIES).count()
    return counts_df.groupBy("stated_cause").agg(
        F.sum("count").alias("examples"), *count_exprs
    )


def predict_causes(
    fields_df: DataFrame, model_df: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return a ``predicted_cause`` for each outage from ``holdout_start`` onward, without using its stated reason."""
    month = col("production_month")
    outages_df = _build_outage_features(
        fields_df.filter(month >= shift_month(holdout_start, -_LOOK_BACK_MONTHS))
    )
    return (
        outages_df.filter(month >= holdout_start)
        .join(
            broadcast(_build_prediction_lookup(model_df)),
            list(_FEATURE_CARDINALITIES),
            "left",
        )
        .select(*FIELD_KEY, "production_month", "stated_cause", "predicted_cause")
    )


def cause_accuracy(predictions_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of a baseline that predicts the majority training class."""
    majority_cause = model_df.selectExpr(
        "min_by(stated_cause, struct(-examples, stated_cause))"
    ).scalar()
    return (
        predictions_df.filter("stated_cause IS NOT NULL")
        .withColumn("commonest", majority_cause)
        .selectExpr(
            "count(*) AS outages",
            "avg(int(predicted_cause <=> stated_cause)) AS model_accuracy",
            "avg(int(commonest <=> stated_cause)) AS baseline_accuracy",
        )
    )


def _build_prediction_lookup(model_df: DataFrame) -> DataFrame:
    """Return the most likely cause for each of the 21 * 12 * 4 combinations of feature values."""
    scored_df = model_df.selectExpr("*", "ln(examples) AS score")
    for name, cardinality in _FEATURE_CARDINALITIES.items():
        scored_df = scored_df.selectExpr(
            "*", f"posexplode(by_{name}) AS ({name}, seen)"
        )
        scored_df = scored_df.withColumn(
            "score", expr(f"score + ln((seen + 1) / (examples + {cardinality}))")
        ).drop("seen")
    return scored_df.groupBy(*_FEATURE_CARDINALITIES).agg(
        expr("min_by(stated_cause, struct(-score, stated_cause)) predicted_cause")
    )


def _build_outage_features(fields_df: DataFrame) -> DataFrame:
    lookback_window = month_order_window(FIELD_KEY, "month_no").rangeBetween(
        -_LOOK_BACK_MONTHS, -1
    )
    return (
        with_month_no(get_rated_months(fields_df))
        .withColumn("stated_cause", stated_cause("shut_in_reason"))
        .withColumn(
            "recent_high_months", count_if("is_high").over(lookback_window).cast("int")
        )
        .filter("share > 0")
        .selectExpr(
            "*",
            "int(least(share, 1) * 20) AS depth",
            "month(production_month) - 1 AS season",
        )
    )
