"""Shut-in (offline) capacity and volume expressions. Rates are in kbd (thousand barrels per day), volumes in kbbl."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    greatest,
    lit,
    lower,
    substring_index,
    when,
)

from barrelbook.functions.months import days_in_month
from barrelbook.functions.text import blank_to_null

# Shut-in percentage thresholds above which a field's severity is medium or high.
MEDIUM_SHUT_IN_PCT = 10
HIGH_SHUT_IN_PCT = 25

SEVERITIES = ("low", "medium", "high")


def shut_in(nameplate: Column, production: Column) -> Column:
    """Return nameplate minus production, floored at 0. Null if nameplate is null; 0 if only production is null."""
    return when(nameplate.isNotNull(), greatest(nameplate - production, lit(0)))


def is_high_shut_in(shut_in_kbd: Column, nameplate: Column) -> Column:
    """Check whether the unrounded shut-in percentage exceeds the high threshold. Assumes a positive nameplate."""
    return shut_in_kbd * 100 > nameplate * HIGH_SHUT_IN_PCT


def severity(shut_in_pct: Column) -> Column:
    """Classify a shut-in percentage as ``high``, ``medium`` or ``low``. Lower bounds are exclusive; null is low."""
    low, medium, high = SEVERITIES
    return (
        when(shut_in_pct > HIGH_SHUT_IN_PCT, high)
        .when(shut_in_pct > MEDIUM_SHUT_IN_PCT, medium)
        .otherwise(low)
    )


def severity_rank(level: Column | str) -> Column:
    """Map a severity level to a numeric rank, where higher is more severe."""
    return find_in_set(level, lit(",".join(SEVERITIES)))


def format_percent_label(shut_in_pct: Column) -> Column:
    """Format a rounded decimal like ``23.0%``, or as an em dash when nothing is shut in."""
    return when(
        shut_in_pct > 0, concat(shut_in_pct.cast("string"), lit("%"))
    ).otherwise("\N{EM DASH}")


def monthly_volume(rate_kbd: Column, month: Column | str) -> Column:
    """Convert a daily rate in kbd to a monthly volume in kbbl."""
    return rate_kbd * days_in_month(month).cast("decimal(2,0)")


def stated_cause(reason: Column | str) -> Column:
    """Extract the cause from a shut-in reason: the text before any colon, stripped and lowercased; null if empty."""
    return lower(blank_to_null(substring_index(reason, ":", 1)))
