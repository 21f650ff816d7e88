"""Heuristic fallback that searches free text for a month when no known format matches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    find_in_set,
    get,
    lit,
    lower,
    lpad,
    make_date,
    regexp_extract,
    struct,
    substring,
    transform,
    when,
)

from barrelbook.functions.months import MONTH_NAMES

_SHORT_NAMES = [name[:3] for name in MONTH_NAMES]
_MONTH_NAME = (
    rf"(?<!\p{{L}})({'|'.join([*MONTH_NAMES, 'sept', *_SHORT_NAMES])})(?!\p{{L}})"
)
_YEAR = r"((?:19|20)\d\d)"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_SEPARATOR = r"[-/._ ]"

# Exclude text that refers to a quarter, week, half or fiscal year, or that contains two month names (a range).
_OTHER_PERIODS = "quarter|qtr|q|week|wk|w|half|h|semester|fiscal|financial|fy"
_NOT_A_MONTH = rf"(?<![\p{{L}}\d])\d?(?:{_OTHER_PERIODS})(?!\p{{L}})|(?s:{_MONTH_NAME}.*{_MONTH_NAME})"


class MonthPattern(NamedTuple):
    """A regex for lowercase text, with the indexes of its year and month capture groups."""

    name: str
    shape: str
    year_group: int
    month_group: int


# Tried in order, so ambiguous dates are parsed month first, consistent with the known formats.
MONTH_PATTERNS = (
    MonthPattern(
        "month_name",
        rf"{_MONTH_NAME}\W*(?:{_DAY}(?:st|nd|rd|th)?\W+)?(?:of )?{_YEAR}(?!\d)",
        2,
        1,
    ),
    MonthPattern("month_name", rf"(?<!\d){_YEAR}\W*{_MONTH_NAME}", 1, 2),
    MonthPattern(
        "year_first", rf"(?<!\d){_YEAR}(?:{_SEPARATOR}|m){_MONTH}(?![\d:])", 1, 2
    ),
    MonthPattern(
        "month_first",
        rf"(?<!\d){_MONTH}{_SEPARATOR}{_DAY}{_SEPARATOR}{_YEAR}(?!\d)",
        2,
        1,
    ),
    MonthPattern(
        "day_first",
        rf"(?<!\d){_DAY}{_SEPARATOR}{_MONTH}{_SEPARATOR}{_YEAR}(?!\d)",
        2,
        1,
    ),
    MonthPattern(
        "month_first", rf"(?<![\d\p{{L}}]){_MONTH}{_SEPARATOR}{_YEAR}(?!\d)", 2, 1
    ),
    MonthPattern(
        "digits_only", rf"(?<!\d){_YEAR}(0[1-9]|1[0-2])(?:[0-3]\d)?(?!\d)", 1, 2
    ),
    MonthPattern("short_year", rf"{_MONTH_NAME}(?:-| ?')(\d\d)(?![\d-])", 2, 1),
    MonthPattern("short_year", rf"\A{_MONTH}/{_DAY}/(\d\d)\z", 2, 1),
)


def guess_month(text: Column | str) -> Column:
    """Return a struct of the inferred ``month`` and its pattern name (``clue``); null without both a month and a year.

    The day is ignored, so ``2026-02-30`` is February. A bare year, month 13, month range, quarter, week or fiscal
    year yields null. Two-digit years are interpreted as 20xx.
    """
    lowered = lower(text)
    matches = array_compact(
        array(*[_match_pattern(pattern, lowered) for pattern in MONTH_PATTERNS])
    )
    return when(
        ~lowered.rlike(_NOT_A_MONTH), get(transform(matches, _to_guess_struct), 0)
    )


def _match_pattern(pattern: MonthPattern, text: Column) -> Column:
    extracted = struct(
        regexp_extract(text, pattern.shape, pattern.year_group).alias("year"),
        regexp_extract(text, pattern.shape, pattern.month_group).alias("month"),
        lit(pattern.name).alias("clue"),
    )
    return when(text.rlike(pattern.shape), extracted)


def _to_guess_struct(found: Column) -> Column:
    year = lpad(found["year"], 4, "20").cast("int")
    month_token = substring(found["month"], 1, 3)
    month = coalesce(
        month_token.try_cast("int"),
        find_in_set(month_token, lit(",".join(_SHORT_NAMES))),
    )
    return struct(
        make_date(year, month, lit(1)).alias("month"), found["clue"].alias("clue")
    )
