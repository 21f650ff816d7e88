"""The probability that a field has a high shut-in share next month.

Each month is bucketed into a discrete state by its shut-in share, the previous month's status and the field's
minimum share over the past year. A state's risk is the fraction of its training examples followed by a high month,
smoothed towards the base rate of all high or all normal months when examples are sparse. Training is a single
counting pass, so the model size is bounded regardless of data volume and the result is independent of partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from barrelbook.analyses.losses import get_rated_months
from barrelbook.functions.months import shift_month
from barrelbook.operators.series import month_order_window, with_month_no
from barrelbook.sources.catalog import FIELD_KEY

HOLDOUT_START = date(2024, 1, 1)

# Smoothing strength: the number of examples at which a state's observed rate has the same weight as the base rate.
PRIOR_EXAMPLES = 10

_LOOK_BACK_MONTHS = 12

# At most 2 * 21 * 3 * 8 states.
_STATE_COLUMNS = ["is_high", "share_band", "month_before", "best_band"]


def predict_shut_in_risk(
    fields_df: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on the months before ``holdout_start``, and return the ``risk`` and outcome for each holdout month."""
    month = col("production_month")
    train_df = _build_state_features(fields_df.filter(month < holdout_start)).filter(
        "next_high IS NOT NULL"
    )
    state_counts_df = train_df.groupBy(*_STATE_COLUMNS).agg(
        count("*").alias("seen"), count_if("next_high").alias("hits")
    )
    base_rates_df = state_counts_df.groupBy("is_high").agg(
        expr("(sum(hits) + 1) / (sum(seen) + 2) AS general_rate")
    )

    recent_df = fields_df.filter(
        month >= shift_month(holdout_start, -_LOOK_BACK_MONTHS)
    )
    smoothed_positives = (
        f"coalesce(hits, 0) + {PRIOR_EXAMPLES} * coalesce(general_rate, 0.5D)"
    )
    return (
        _build_state_features(recent_df)
        .filter(month >= holdout_start)
        .join(broadcast(state_counts_df), _STATE_COLUMNS, "left")
        .join(broadcast(base_rates_df), "is_high", "left")
        .selectExpr(
            *FIELD_KEY,
            "production_month",
            f"({smoothed_positives}) / (coalesce(seen, 0) + {PRIOR_EXAMPLES}) risk",
            "next_high",
        )
    )


def risk_quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the squared error relative to the best constant prediction.

    Each state has a single risk score, so the unpartitioned window is small.
    """
    label_counts_df = (
        scored_df.filter("next_high IS NOT NULL")
        .groupBy("risk")
        .agg(
            expr("double(count_if(next_high)) AS high"),
            expr("double(count_if(NOT next_high)) AS normal"),
        )
    )
    return label_counts_df.withColumn(
        "normal_up_to", F.sum("normal").over(Window.orderBy("risk"))
    ).selectExpr(
        "bigint(coalesce(sum(high + normal), 0)) AS months",
        "try_divide(sum(high * (normal_up_to - normal / 2)), sum(high) * sum(normal)) AS area_under_roc",
        """try_divide(sum(high * pow(1 - risk, 2) + normal * pow(risk, 2)) * sum(high + normal),
                      sum(high) * sum(normal)) AS relative_squared_error""",
    )


def _build_state_features(fields_df: DataFrame) -> DataFrame:
    field_window = month_order_window(FIELD_KEY, "month_no")
    window_columns = {
        "was_high": F.max("is_high").over(field_window.rangeBetween(-1, -1)),
        "best_share": F.min("share").over(
            field_window.rangeBetween(-_LOOK_BACK_MONTHS, 0)
        ),
        "next_high": F.max("is_high").over(field_window.rangeBetween(1, 1)),
    }
    return (
        with_month_no(get_rated_months(fields_df))
        .withColumns(window_columns)
        .selectExpr(
            *FIELD_KEY,
            "production_month",
            "next_high",
            "is_high",
            "least(ceil(share * 20), 20) AS share_band",
            "coalesce(int(was_high), -1) AS month_before",
            "least(ceil(best_share * 20), 7) AS best_band",
        )
    )
