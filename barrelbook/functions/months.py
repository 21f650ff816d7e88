"""Month parsing and calendar arithmetic. A month is represented by the date of its first day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, last_day, trunc, try_to_date, when

# English month names, in calendar order.
MONTH_NAMES = "january february march april may june july august september october november december".split()


class MonthFormat(NamedTuple):
    """A month format: its regex and, if a plain cast cannot parse it, its datetime pattern."""

    name: str
    shape: str
    pattern: str | None = None


YEAR_MONTH = MonthFormat("year_month", r"\d{4}-\d\d?")
ISO_DATE = MonthFormat("iso_date", r"\d{4}-\d\d-\d\d")

# Formats accepted in manually prepared reports, in order of precedence.
REPORT_FORMATS = (
    YEAR_MONTH,
    MonthFormat("date", r"\d{4}-\d\d?-\d\d?"),
    MonthFormat("month_slash_year", r"\d\d?/\d{4}", "M/yyyy"),
    MonthFormat("short_name", r"[A-Za-z]{3}-\d{4}", "MMM-yyyy"),
    MonthFormat("long_name", rf"(?i:{'|'.join(MONTH_NAMES)}) \d{{4}}", "MMMM yyyy"),
    MonthFormat("fallback", r"\d{4}/\d\d?/\d\d?", "yyyy/M/d"),
    MonthFormat("fallback", r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    MonthFormat("fallback", r"[A-Za-z]{3} \d{4}", "MMM yyyy"),
    MonthFormat("fallback", r"\d\d? [A-Za-z]{3} \d{4}", "d MMM yyyy"),
    MonthFormat("fallback", r"\d{4}-\d\d?-\d\d? (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
)


def parse_period(text: Column, form: MonthFormat = YEAR_MONTH) -> Column:
    """Parse a series period to a month; null unless it matches ``form`` exactly, with no surrounding whitespace."""
    return when(
        _matches_any_format(text, [form]), trunc(text.try_cast("date"), "month")
    )


def read_month(stripped: Column) -> Column:
    """Parse stripped text to a month using ``REPORT_FORMATS``; null if no format matches or the date is invalid.

    The regexes are checked first because Spark's parsers accept more than these formats and are slow to fail.
    """
    cast_formats = [form for form in REPORT_FORMATS if not form.pattern]
    pattern_formats = [form for form in REPORT_FORMATS if form.pattern]
    combined_pattern = "".join(f"[{form.pattern}]" for form in pattern_formats)
    parsed = when(
        _matches_any_format(stripped, cast_formats), stripped.try_cast("date")
    )
    return trunc(
        parsed.when(
            _matches_any_format(stripped, pattern_formats),
            try_to_date(stripped, combined_pattern),
        ),
        "month",
    )


def detect_month_format(stripped: Column, month: Column) -> Column:
    """Return the name of the format ``month`` was parsed from; ``blank`` for null input, ``unreadable`` on failure."""
    label = when(stripped.isNull(), "blank").when(month.isNull(), "unreadable")
    for format_name, formats in groupby(REPORT_FORMATS, lambda form: form.name):
        label = label.when(_matches_any_format(stripped, formats), format_name)
    return label


def month_number(month: Column | str) -> Column:
    """Return a sequential month index, where consecutive months differ by 1."""
    return F.year(month) * 12 + F.month(month)


def days_in_month(month: Column | str) -> Column:
    """Return the number of days in the month, accounting for leap years."""
    return dayofmonth(last_day(month))


def in_years(month: Column, first_year: int, last_year: int) -> Column:
    """Check whether the month is in an inclusive year range. Uses a date range so Parquet can skip row groups."""
    return month.between(date(first_year, 1, 1), date(last_year, 12, 31))


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to a date and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def _matches_any_format(text: Column, formats: Iterable[MonthFormat]) -> Column:
    return text.rlike(rf"\A(?:{'|'.join(form.shape for form in formats)})\z")
