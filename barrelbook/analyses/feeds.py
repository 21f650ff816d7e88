"""Data quality metrics for the input feeds: volumes, formats, rejected lines and reject reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit, to_date, trunc

from barrelbook.functions.month_guessing import guess_month
from barrelbook.functions.months import detect_month_format, month_number, read_month
from barrelbook.functions.numbers import truncate_decimal_string, rounded_divide
from barrelbook.functions.text import blank_to_null, strip
from barrelbook.operators.batches import deduplicate_series_lines
from barrelbook.operators.cleaning import kept, round_measure
from barrelbook.operators.columns import union_by_name, with_column_no_pushdown

_SERIES_RULES = ("bad_date", "non_numeric", "below_minimum", "above_maximum")


def compute_period_ranges(df: DataFrame, series_col: str) -> DataFrame:
    """Return the row count and the first and last ``period`` of each series."""
    return df.groupBy(series_col).agg(*_count_and_range_aggs("period", "period"))


def audit_dropped_records(screened_df: DataFrame) -> DataFrame:
    """Count the lines rejected by each rule, dropped as duplicates and retained, per series."""
    counts_df = screened_df.groupBy("feed", "series_key").agg(
        count("*").alias("rows_loaded"),
        *[
            expr(f"count_if(reject_reason = '{rule}') AS {rule}")
            for rule in _SERIES_RULES
        ],
        expr("count_if(reject_reason IS NULL) AS valid"),
        expr("count(DISTINCT IF(reject_reason IS NULL, period, NULL)) AS rows_kept"),
    )
    return counts_df.selectExpr(
        "feed",
        "series_key",
        "rows_loaded",
        *_SERIES_RULES,
        "valid - rows_kept AS duplicate",
        "rows_kept",
    )


def compute_series_statistics(screened_df: DataFrame) -> DataFrame:
    """Compute the row count, date range, min, max and mean of each cleaned series.

    Values are rounded once from the raw digits to avoid double rounding.
    """
    value_exprs = {
        "rounded": round_measure("value", "decimal(10,2)"),
        "value": truncate_decimal_string(strip("written.value"), "value"),
    }
    return (
        deduplicate_series_lines(kept(screened_df.withColumns(value_exprs)))
        .groupBy("feed", "series_key")
        .agg(
            *_count_and_range_aggs("period", "period"),
            F.min("rounded").alias("min_value"),
            F.max("rounded").alias("max_value"),
            rounded_divide(
                floor(F.sum("value"), lit(3)), count("value"), 2, precision=10
            ).alias("mean_value"),
        )
    )


def compute_field_statistics(screened_df: DataFrame) -> DataFrame:
    """Summarize field report lines per territory.

    Received and missing-production counts cover all lines. The row count, month range and distinct field count
    cover valid lines only.
    """
    return screened_df.groupBy("territory").agg(
        count("*").alias("lines_received"),
        expr("count_if(production_kbd IS NULL) AS missing_production"),
        *_count_and_range_aggs(
            "IF(reject_reason IS NULL, production_month, NULL)", "month"
        ),
        expr(
            "count(DISTINCT IF(reject_reason IS NULL, field_name, NULL)) AS field_count"
        ),
    )


def compute_weekly_feed_health(screened_df: DataFrame) -> DataFrame:
    """Count received, rejected and restated field lines per territory and week (starting Monday).

    A valid line counts as restated if it arrives more than 12 months after its production month.
    """
    received_date = to_date("received_at")
    valid_month = expr("IF(reject_reason IS NULL, production_month, NULL)")
    return screened_df.groupBy(
        "territory", trunc(received_date, "week").alias("week_start")
    ).agg(
        count("*").alias("line_count"),
        count("reject_reason").alias("rejected_count"),
        count_if(month_number(received_date) - month_number(valid_month) > 12).alias(
            "restated_count"
        ),
        F.max(valid_month).alias("newest_month"),
    )


def compute_quota_statistics(quotas_df: DataFrame) -> DataFrame:
    """Compute the cleaned line count, month range and mean percentage deviation from quota per territory."""
    deviation_sql = "(try_divide(actual_kbd, quota_kbd) - 1) * 100"
    return quotas_df.groupBy("territory").agg(
        *_count_and_range_aggs("quota_month", "month"),
        expr(f"count({deviation_sql}) AS compared_rows"),
        expr(f"round(avg({deviation_sql}), 1) AS avg_compliance_pct"),
    )


def extract_invalid_cells(rejected_df: DataFrame) -> DataFrame:
    """Return the raw value that failed validation for each rejected field line."""
    invalid_value_sql = """
        CASE reject_reason WHEN 'bad_month' THEN production_month
                           WHEN 'missing_field_name' THEN field_name
                           ELSE production_kbd END AS offending_text"""
    return rejected_df.selectExpr(
        "line_id", "territory", "reject_reason", invalid_value_sql
    )


def extract_month_cells(**feeds: DataFrame) -> DataFrame:
    """Return the raw ``month_text``, its ``stripped`` form and the parsed ``month`` for each line of the feeds."""

    def select_month_text(feed: str, lines_df: DataFrame) -> DataFrame:
        month_col = (
            "quota_month" if "quota_month" in lines_df.columns else "production_month"
        )
        return lines_df.selectExpr(
            f"'{feed}' AS feed", "line_id", "territory", f"{month_col} AS month_text"
        )

    cells_df = union_by_name(
        select_month_text(feed, lines_df) for feed, lines_df in feeds.items()
    )
    stripped_df = cells_df.withColumn("stripped", blank_to_null("month_text"))
    return with_column_no_pushdown(stripped_df, "month", read_month(col("stripped")))


def summarize_month_formats(cells_df: DataFrame) -> DataFrame:
    """Return the line count and month range per feed, territory and month format."""
    month_format = detect_month_format(col("stripped"), col("month")).alias("form")
    return cells_df.groupBy("feed", "territory", month_format).agg(
        count("*").alias("line_count"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def guess_unparsed_months(cells_df: DataFrame) -> DataFrame:
    """Return lines whose non-blank month failed to parse, with an inferred month and its ``clue`` where available."""
    unparsed_df = cells_df.filter("month IS NULL AND stripped IS NOT NULL")
    return unparsed_df.withColumn("guess", guess_month("stripped")).selectExpr(
        "feed",
        "line_id",
        "territory",
        "month_text",
        "guess.month AS guessed_month",
        "guess.clue",
    )


def _count_and_range_aggs(date_sql: str, suffix: str) -> list[Column]:
    """Build ``row_count``, ``first_<suffix>`` and ``last_<suffix>`` aggregates over non-null ``date_sql`` values."""
    return [
        expr(f"count({date_sql}) AS row_count"),
        expr(f"min({date_sql}) AS first_{suffix}"),
        expr(f"max({date_sql}) AS last_{suffix}"),
    ]
