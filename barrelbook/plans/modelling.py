"""Jobs that fit models. Those with a holdout period also report evaluation metrics for it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelbook.models import causes, decline, forecast, level_shifts, peers, risk
from barrelbook.sources.inputs import Tables
from barrelbook.sources.outputs import OutputFolder
from barrelbook.sources.workspace import materialize


def fit_decline_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hyperbolic decline curve to each field to estimate its production decline rate."""
    return decline.decline_curves(Tables(spark, data_dir).fields)


def production_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each territory's production history at change points to date sustained declines and recoveries."""
    return level_shifts.segment_production(Tables(spark, data_dir).production)


def forecast_national_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = forecast.FORECAST_START,
) -> DataFrame:
    """Forecast each territory's production twelve months ahead and return the forecasts alongside actuals."""
    forecasts_df = materialize(
        forecast.forecast(Tables(spark, data_dir).production, start)
    )
    OutputFolder(spark, output_dir).note(
        "forecast_errors", forecast.forecast_errors(forecasts_df)
    )
    return forecasts_df


def predict_high_shut_in(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: date = risk.HOLDOUT_START,
) -> DataFrame:
    """Score each field's risk of having more than a quarter of its capacity offline next month."""
    scores_df = materialize(
        risk.predict_shut_in_risk(Tables(spark, data_dir).fields, holdout_start)
    )
    OutputFolder(spark, output_dir).note("risk_quality", risk.risk_quality(scores_df))
    return scores_df


def classify_shut_in_cause(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: date = risk.HOLDOUT_START,
) -> DataFrame:
    """Train an outage cause classifier on labelled reports and predict the cause for unlabelled ones."""
    fields_df = Tables(spark, data_dir).fields
    model_df = materialize(causes.fit_cause_model(fields_df, holdout_start))
    predictions_df = materialize(
        causes.predict_causes(fields_df, model_df, holdout_start)
    )
    OutputFolder(spark, output_dir).note(
        "cause_accuracy", causes.cause_accuracy(predictions_df, model_df)
    )
    return predictions_df


def cluster_field_reliability(
    spark: SparkSession, data_dir: str, *, groups: int = peers.PEER_GROUPS
) -> DataFrame:
    """Cluster fields into peer groups by the magnitude, variability and frequency of their outages."""
    return peers.assign_peer_groups(
        peers.build_reliability_profiles(Tables(spark, data_dir).fields), groups
    )
