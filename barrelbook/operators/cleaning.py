"""Cleaning and validation of series, field and quota lines.

Each ``screen_*`` function preserves every input line and needs no shuffle, so it also works on streams. It replaces
the raw string columns with cleaned, typed ones and adds two columns:

``reject_reason``
    the first validation rule that the line fails, or null if it is valid;
``written``
    a struct of the raw input values.

``kept`` and ``get_rejected_lines`` split the result into valid and rejected lines, so none is silently dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from barrelbook.functions.capacity import shut_in
from barrelbook.functions.months import parse_period, read_month
from barrelbook.functions.numbers import round_decimal_string, to_number
from barrelbook.functions.text import blank_to_null, strip, title_case
from barrelbook.operators.columns import (
    normalize_headers,
    require_columns,
    with_column_no_pushdown,
)
from barrelbook.sources.catalog import SERIES_FEEDS, SeriesFeed

SERIES_INPUT_COLUMNS = ("period", "value")
QUOTA_INPUT_COLUMNS = ("quota_month", "quota_kbd", "actual_kbd")
FIELD_INPUT_COLUMNS = (
    "production_month",
    "field_name",
    "operator",
    "crude_grade",
    "production_kbd",
    "nameplate_kbd",
)
OPTIONAL_FIELD_INPUT_COLUMNS = ("shut_in_reason",)

SERIES_KEY = ("feed", "series_key", "period")

# Inclusive bounds on the plausible production of a single field, in kbd.
MIN_FIELD_KBD = 0
MAX_FIELD_KBD = 2000


def screen_series_lines(
    lines: DataFrame,
    feeds: Sequence[SeriesFeed] = SERIES_FEEDS,
    read_period: Callable[[Column], Column] = parse_period,
) -> DataFrame:
    """Parse ``period`` and ``value``, and validate the value against its feed's bounds. Other feeds are dropped."""
    require_columns(lines, ("feed", *SERIES_INPUT_COLUMNS), "the series lines")
    feed, value = col("feed"), col("value")
    minimum = coalesce(*[when(feed == config.name, config.minimum) for config in feeds])
    maximum = coalesce(*[when(feed == config.name, config.maximum) for config in feeds])
    trimmed_df = _trim_columns(
        lines.filter(feed.isin([config.name for config in feeds])), SERIES_INPUT_COLUMNS
    )
    typed_df = trimmed_df.withColumns(
        {"period": read_period(col("written.period")), "value": to_number(value)}
    )
    return apply_reject_rules(
        typed_df,
        {
            "bad_date": isnull("period"),
            "non_numeric": value.isNull(),
            "below_minimum": value < minimum,
            "above_maximum": value > maximum,
        },
    )


def screen_field_lines(lines: DataFrame) -> DataFrame:
    """Clean the month, names, measures and reason of field report lines, validate them and derive ``shut_in_kbd``."""
    lines = normalize_headers(lines)
    require_columns(lines, FIELD_INPUT_COLUMNS, "the field report")
    if "shut_in_reason" not in lines.columns:
        lines = lines.withColumn("shut_in_reason", lit(None).cast("string"))
    production = col("production_kbd")
    nameplate = col("nameplate_kbd")
    typed_df = _trim_columns(
        lines, FIELD_INPUT_COLUMNS + OPTIONAL_FIELD_INPUT_COLUMNS
    ).withColumns(
        {
            "production_month": read_month(col("production_month")),
            **{
                name: title_case(col(name))
                for name in ("field_name", "operator", "crude_grade")
            },
            "production_kbd": to_number(production),
            "nameplate_kbd": to_number(nameplate),
        }
    )
    screened = apply_reject_rules(
        typed_df,
        {
            "bad_month": isnull("production_month"),
            "missing_field_name": isnull("field_name"),
            "non_numeric": production.isNull(),
            "below_minimum": production < MIN_FIELD_KBD,
            "above_maximum": production > MAX_FIELD_KBD,
        },
    )
    return screened.withColumn(
        "shut_in_kbd", when(production.isNotNull(), shut_in(nameplate, production))
    )


def screen_quota_lines(lines: DataFrame) -> DataFrame:
    """Clean quota report lines. Only an unparseable month causes rejection; missing measures are left null."""
    lines = normalize_headers(lines)
    require_columns(lines, QUOTA_INPUT_COLUMNS, "the quota report")
    typed_df = _trim_columns(lines, QUOTA_INPUT_COLUMNS).withColumns(
        {
            "quota_month": read_month(col("quota_month")),
            "quota_kbd": to_number(col("quota_kbd")),
            "actual_kbd": to_number(col("actual_kbd")),
        }
    )
    return apply_reject_rules(typed_df, {"bad_month": isnull("quota_month")})


def round_measure(name: str, decimal_type: str) -> Column:
    """Convert a screened line's measure to a decimal, rounding from the digits of the raw input string."""
    return round_decimal_string(strip(f"written.{name}"), name, decimal_type)


def apply_reject_rules(lines: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Set ``reject_reason`` to the name of the first matching rule, preserving any existing reason."""
    existing_reason = ["reject_reason"] if "reject_reason" in lines.columns else []
    reasons = [when(condition, name) for name, condition in rules.items()]
    return with_column_no_pushdown(
        lines, "reject_reason", coalesce(*existing_reason, *reasons)
    )


def kept(screened: DataFrame) -> DataFrame:
    """Return the cleaned lines that passed validation."""
    return screened.filter("reject_reason IS NULL").drop("reject_reason", "written")


def get_rejected_lines(screened: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw values and ``reject_reason``."""
    processed_columns = {
        *screened.schema["written"].dataType.names,
        "shut_in_kbd",
        "written",
        "reject_reason",
    }
    passthrough_columns = [
        name for name in screened.columns if name not in processed_columns
    ]
    return screened.filter("reject_reason IS NOT NULL").select(
        *passthrough_columns, "written.*", "reject_reason"
    )


def clear_valid_raw_text(screened: DataFrame) -> DataFrame:
    """Keep raw values only for rejected lines, which halves the DataFrame's size before it is stored."""
    return screened.withColumn(
        "written", expr("IF(reject_reason IS NULL, NULL, written)")
    )


def _trim_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Use a separate projection so each value is trimmed once, however often the parsers reference it.
    return lines.withColumns(
        {**{name: blank_to_null(name) for name in columns}, "written": struct(*columns)}
    )
