"""Numeric parsing and division with exact rounding."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, floor, lit, regexp_replace, when

# A bare cast would also accept NaN, inf, 120d and hexadecimal floats.
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Magnitudes below this round to zero in every decimal type.
_ZERO_THRESHOLD = 1e-40


def to_number(stripped: Column) -> Column:
    """Parse stripped text as a double; null unless it is a finite decimal number."""
    number = stripped.try_cast("double")
    return when(stripped.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def round_decimal_string(
    stripped: Column, number: Column | str, decimal_type: str
) -> Column:
    """Round a numeric string half away from zero, casting directly to decimal to avoid floating-point error.

    ``number`` is ``to_number(stripped)``. The result is null if that is null or the value overflows the type.
    """
    magnitude = F.abs(number)
    return (
        when(magnitude >= _ZERO_THRESHOLD, stripped)
        .when(magnitude < _ZERO_THRESHOLD, "0")
        .try_cast(decimal_type)
    )


def truncate_decimal_string(stripped: Column, number: Column | str) -> Column:
    """Truncate a numeric string in [0, 10000) to 24 decimal places, so it never crosses a rounding boundary."""
    truncated = regexp_replace(stripped, r"(?<=\.[0-9]{30})[0-9]++\z", "")
    return floor(
        round_decimal_string(truncated, number, "decimal(38,34)"), lit(24)
    ).cast("decimal(28,24)")


def rounded_divide(
    numerator: Column, denominator: Column, scale: int, precision: int = 20
) -> Column:
    """Divide decimals or integers and round half away from zero; null if the denominator is 0.

    Spark's decimal division already rounds its result, so rounding again can cause a double-rounding error.
    Truncating the quotient to ``scale + 1`` decimal places avoids this.
    """
    scaled_quotient = call_function("div", numerator * 10 ** (scale + 1), denominator)
    truncated = when(denominator != 0, scaled_quotient) * lit(
        Decimal(1).scaleb(-scale - 1)
    )
    return truncated.cast(f"decimal({precision},{scale})")


def percent_of(part: Column, total: Column, scale: int, precision: int = 20) -> Column:
    """Return ``part`` as a rounded percentage of ``total``; null if ``total`` is 0."""
    return rounded_divide(part * 100, total, scale, precision)


def percent_change(
    value: Column, base: Column, scale: int = 2, precision: int = 20
) -> Column:
    """Return the rounded percentage change from ``base`` to ``value``; null if ``base`` is 0."""
    return percent_of(value - base, base, scale, precision)


def rounded_mean(values: Column | str, scale: int = 2, precision: int = 12) -> Column:
    """Aggregate non-null decimals to their mean, rounding only once; null if there are none."""
    return rounded_divide(F.sum(values), count(values), scale, precision)
