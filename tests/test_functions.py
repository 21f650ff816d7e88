"""Tests for column functions, using synthetic malformed strings."""

import itertools
import sys
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from barrelbook.functions.capacity import (
    monthly_volume,
    format_percent_label,
    severity,
    shut_in,
    stated_cause,
)
from barrelbook.functions.month_guessing import guess_month
from barrelbook.functions.months import (
    detect_month_format,
    parse_period,
    read_month,
    shift_month,
)
from barrelbook.functions.numbers import percent_of, round_decimal_string, to_number
from barrelbook.functions.statistics import correlation, correlation_strength
from barrelbook.functions.text import (
    WHITE_SPACE,
    blank_to_null,
    header_name,
    title_case,
)
from tests.support import apply_to_texts, create_df, month, collect_rows


def assert_maps(spark, column_fn, expected: dict) -> None:
    assert apply_to_texts(spark, column_fn, expected) == expected


def test_whitespace_constant_matches_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_blank_to_null_nulls_blanks_and_preserves_inner_whitespace(spark):
    assert_maps(
        spark,
        blank_to_null,
        {"\xa0a  b\t": "a  b", WHITE_SPACE: None, "": None, None: None},
    )


def test_header_names_are_normalised(spark):
    assert_maps(
        spark,
        header_name,
        {" Field Name ": "field_name", "A  B": "a__b", "quota_kbd": "quota_kbd"},
    )


def test_title_case_matches_python_str_title(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("aÉš '/2", repeat=length)
    ]
    assert_maps(
        spark,
        title_case,
        {
            text: text.title()
            for text in [*texts, "o'kel/ABC", "deep-2a (MAIN)", "ΟΔΟΣ"]
        },
    )


def test_to_number_parses_only_finite_decimals(spark):
    valid = {
        "+12.5": 12.5,
        "12.": 12,
        ".5": 0.5,
        "2.5E9": 2.5e9,
        "-43e-2": -0.43,
        "007": 7,
    }
    invalid = [
        "1,234",
        "NaN",
        "inf",
        "-Infinity",
        "120d",
        "1f",
        "0x7B",
        "--",
        ".",
        "1e",
        "1.2.3",
        "١٢",
        "1e999",
        "1\n",
    ]
    assert_maps(spark, to_number, valid | dict.fromkeys([*invalid, "", None]))


def test_decimal_strings_are_rounded_without_floating_point_error(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "1005e-3": Decimal("1.01"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "0e99": 0,
        "1e-999999999": 0,
        "junk": None,
    }
    assert_maps(
        spark,
        lambda text: round_decimal_string(text, to_number(text), "decimal(10,2)"),
        expected,
    )


def test_percent_of_rounds_half_up_without_double_rounding(spark):
    rng = Random(1)
    denominators = [Decimal(whole) for whole in (-16, 3, 8, 1600)]
    pairs = [
        (Decimal(rng.randrange(-4000, 4000)) / 1000, rng.choice(denominators))
        for _ in range(500)
    ]
    pairs.append((Decimal("4999999999999.999"), Decimal("10000000000000000000")))
    df = create_df(
        spark, [*pairs, (1, 0), (None, 1)], part="decimal(24,3)", whole="decimal(24,3)"
    )
    actual = [
        row[0] for row in df.select(percent_of(col("part"), col("whole"), 4)).collect()
    ]
    with localcontext() as context:
        context.prec = 60
        expected = [
            (part * 100 / whole).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for part, whole in pairs
        ]
    assert actual == [*expected, None, None]


def test_parse_period_accepts_only_year_month_format(spark):
    invalid = [
        "2023-13",
        "2023-0",
        "2023-02-17",
        " 2023-02",
        "2023-02\n",
        "202302",
        "23-02",
        "12023-02",
        "",
        None,
    ]
    assert_maps(
        spark,
        parse_period,
        dict.fromkeys(["2023-02", "2023-2"], month("2023-02")) | dict.fromkeys(invalid),
    )


MONTH_FORMAT_CASES = {
    "2023-2": "year_month",
    "2023-02-17": "date",
    "02/2023": "month_slash_year",
    "fEB-2023": "short_name",
    "FEBRUARY 2023": "long_name",
    "2023/2/7": "fallback",
    "02/17/2023": "fallback",
    "Feb 2023": "fallback",
    "7 feb 2023": "fallback",
    "2023-02-17 23:59:59": "fallback",
}
UNPARSEABLE_MONTHS = [
    "2023-02-29",
    "00/2023",
    "17/02/2023",
    "31 Feb 2023",
    "Fbr 2023",
    "February-2023",
    "2023-02-17 24:00:00",
]


def test_read_month_parses_only_supported_formats(spark):
    assert_maps(
        spark,
        read_month,
        dict.fromkeys(MONTH_FORMAT_CASES, month("2023-02"))
        | dict.fromkeys([*UNPARSEABLE_MONTHS, "2023", None]),
    )


def test_detect_month_format(spark):
    expected = (
        MONTH_FORMAT_CASES
        | dict.fromkeys(UNPARSEABLE_MONTHS, "unreadable")
        | {"May 2023": "long_name", None: "blank"}
    )
    assert_maps(
        spark, lambda text: detect_month_format(text, read_month(text)), expected
    )


def test_guess_month_requires_identifiable_month_and_year(spark):
    september_variants = [
        *[
            "Sept. 2023",
            "September 3rd, 2023",
            "3rd September 2023",
            "2023 Sep",
            "report for SEPTEMBER of 2023",
        ],
        *[
            "2023.09",
            "2023M09",
            "2023-09-31",
            "2023-09-03T10:00:00Z",
            "23.09.2023",
            "09-03-2023",
            "9-2023",
        ],
        *[
            "202309",
            "20230917",
            "Sep-23",
            "Sep '23",
            "17-Sep-2023",
            "9/17/23",
            "17 Sep 2023 08h30",
        ],
    ]
    unparseable = [
        *["2023-13", "00/2023", "13/2023", "2023", "Q3 2023", "September"],
        *["to follow", "Total", "mayor 2023", None],
        *[
            "Quarter 3 2023",
            "week 5 2023",
            "FY 2011/12",
            "fy2011-12",
            "H 1 2023",
            "Nov-Dec 2025",
            "May to June 2023",
        ],
    ]
    expected = dict.fromkeys(september_variants, month("2023-09")) | dict.fromkeys(
        unparseable
    )
    assert_maps(spark, lambda text: guess_month(text)["month"], expected)


@pytest.mark.parametrize(
    ("step", "expected"),
    [(0, "2024-03"), (-3, "2023-12"), (10, "2025-01"), (-12, "2023-03")],
)
def test_shift_month(step, expected):
    assert shift_month(month("2024-03").replace(day=31), step) == month(expected)


def test_shut_in_capacity(spark):
    cases = [
        (100, 60, 40),
        (100, 120, 0),
        (100, None, 0),
        (None, 50, None),
        (-5, -8, 3),
    ]
    df = create_df(spark, cases, nameplate="decimal(10,3)", production="decimal(10,3)")
    assert set(
        collect_rows(
            df.withColumn("shut_in", shut_in(col("nameplate"), col("production")))
        )
    ) == set(cases)


def test_value_at_threshold_gets_lower_severity(spark):
    shares_df = create_df(
        spark, [(None,), (-3,), (10,), (10.1,), (25,), (25.1,)], share="decimal(10,2)"
    )
    share = col("share").cast("decimal(20,1)")
    assert [
        tuple(row)
        for row in shares_df.select(
            severity(share), format_percent_label(share)
        ).collect()
    ] == [
        ("low", "\N{EM DASH}"),
        ("low", "\N{EM DASH}"),
        ("low", "10.0%"),
        ("medium", "10.1%"),
        ("medium", "25.0%"),
        ("high", "25.1%"),
    ]


def test_monthly_volume_includes_leap_days(spark):
    expected = {"2024-02-01": 58, "2023-02-01": 56, "2023-01-01": 62}
    assert_maps(spark, lambda day: monthly_volume(lit(2), day), expected)


def test_stated_cause(spark):
    assert_maps(
        spark,
        stated_cause,
        {" STORM : high: swell": "storm", "Leak": "leak", ": none": None, None: None},
    )


def test_correlation_is_null_when_undefined(spark):
    rows = (
        [("one", 1, 2)]
        + [("constant", 0.1, y) for y in range(50)]
        + [("line", -0.1 * y, y) for y in range(50)]
    )
    pairs_df = create_df(
        spark, rows, case="string", x="double", y="double"
    ).repartition(7)
    result = dict(pairs_df.groupBy("case").agg(correlation("x", "y")).collect())
    assert result == {"one": None, "constant": None, "line": pytest.approx(-1)}


def test_correlation_strength_threshold_is_inclusive(spark):
    expected = {
        "0.5": "Strong positive",
        "-0.5": "Strong negative",
        "0.4999": None,
        None: None,
    }
    assert_maps(spark, lambda r: correlation_strength(r.cast("decimal(5,4)")), expected)
