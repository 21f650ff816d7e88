"""Jobs that analyse the field table: per-field history, production losses and share of territory output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelbook.analyses import field_history, losses, names, output, sketches
from barrelbook.analyses.core import BENCHMARK
from barrelbook.sources.inputs import Tables
from barrelbook.sources.outputs import OutputFolder


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of months for which a field's production is unknown."""
    return field_history.find_reporting_gaps(Tables(spark, data_dir).fields)


def complete_field_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense field-by-month panel, in which missing reports are flagged and never interpolated."""
    return field_history.build_complete_panel(Tables(spark, data_dir).fields)


def field_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's year-on-year change, using both a twelve-row lag and a twelve-calendar-month lag."""
    return field_history.compute_year_on_year_change(Tables(spark, data_dir).fields)


def field_price_rolling(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute the rolling correlation of each field's production with the benchmark price."""
    tables = Tables(spark, data_dir)
    return field_history.compute_field_price_correlation(
        tables.fields, tables.prices, benchmark
    )


def latest_field_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's latest status, with its shut-in severity and the age of the report."""
    return field_history.get_latest_status(Tables(spark, data_dir).fields)


def operator_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's operator history, with the mean production of each tenure."""
    return field_history.compute_operator_tenures(Tables(spark, data_dir).fields)


def field_decline_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's decline from peak production, and how much of that decline it has recovered."""
    return field_history.compute_decline_and_recovery(Tables(spark, data_dir).fields)


def production_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly values that pass the fixed range checks but are outliers for their field and year."""
    return field_history.find_outliers(Tables(spark, data_dir).fields)


def shut_in_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate barrels lost to offline capacity by territory, year and reported cause."""
    return losses.aggregate_losses_by_cause(Tables(spark, data_dir).fields)


def shut_in_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's continuous periods of high shut-in, with duration, peak, lost barrels and first reason."""
    return losses.find_shut_in_episodes(Tables(spark, data_dir).fields)


def outage_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for outage duration by cause, treating outages with no known end as right-censored."""
    return losses.compute_recovery_curves(Tables(spark, data_dir).fields)


def estimate_unrated_shut_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the production that shut-in totals exclude due to missing nameplate capacity, and estimate its shut-in."""
    return losses.summarize_unrated_output(Tables(spark, data_dir).fields)


def deferred_revenue(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Value each operator's yearly shut-in barrels at the benchmark price."""
    tables = Tables(spark, data_dir)
    return losses.compute_deferred_revenue(tables.fields, tables.prices, benchmark)


def field_output_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's yearly volume, rank, share and cumulative share within its territory."""
    return output.compute_field_shares(Tables(spark, data_dir).fields)


def yoy_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each territory's year-on-year change into rising, falling, new and no longer reporting fields."""
    return output.decompose_production_change(Tables(spark, data_dir).fields)


def annual_production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly barrels produced and lost by territory and crude grade, with subtotals."""
    return output.compute_annual_rollup(Tables(spark, data_dir).fields)


def operator_venture_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies linked directly or transitively by joint ventures, to show shared exposure."""
    return names.group_joint_ventures(Tables(spark, data_dir).fields)


def approx_active_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly, trailing-year and all-time distinct counts of producing fields.

    One small sketch per month is saved under ``sketches/active_fields``, and all estimates come from those.
    """
    path = f"{OutputFolder(spark, output_dir).path}/sketches/active_fields"
    sketches.build_monthly_field_sketches(Tables(spark, data_dir).fields).write.mode(
        "overwrite"
    ).parquet(path)
    return sketches.count_active_fields(spark.read.parquet(path))


def approx_shut_in_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the share of capacity offline, by crude grade and year."""
    return sketches.compute_shut_in_quantiles(Tables(spark, data_dir).fields)
