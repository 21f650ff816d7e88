"""Data quality tests for feeds and tables with hand-computed results. All inputs, valid or malformed, are synthetic."""

from datetime import date, datetime

from barrelbook.plans import quality
from tests.support import (
    field_row,
    month,
    months,
    national_row,
    price_row,
    quota_row,
    response_row,
    collect_rows,
    series_line,
)

JAN, FEB, MAR, APR, MAY = months("2024-01", 5)


def test_check_response_units_lists_only_territories_with_valid_records_in_multiple_units(
    spark, tables
):
    def build_response(*records):
        columns = ("countryRegionId", "period", "value", "unit")
        rows = [
            dict(zip(columns, record), productId=53, activityId=1) for record in records
        ]
        return response_row(rows, endpoint="international")

    older = build_response(
        ("T", "2024-01", 500, "kb/d"),
        ("T", "2024-02", 500, "kb/d"),
        ("U", "2024-01", 500, "kb/d"),
    )
    newer = build_response(
        ("T", "2024-02", 100, "kt"),
        ("T", "2024-02", 500, None),
        ("U", "2024-02", 99, "kt"),
    )
    assert collect_rows(
        quality.check_response_units(spark, tables(api_responses=[older, newer]))
    ) == [
        ("T", None, 1, 0),
        ("T", "kb/d", 2, 1),
        ("T", "kt", 1, 1),
    ]


def test_check_file_headers_normalizes_headers_only_for_manual_feeds(spark, tables):
    files = [
        ("quota", '﻿\r\n Quota Month ,"Note, long",QUOTA_KBD,actual kbd\r\n1,2,3,4'),
        (
            "field",
            "field_name,shut_in_reason,operator,production_month,crude_grade,z,a",
        ),
        ("price", "Period,value"),
        ("production", ""),
        ("production", "period;value"),
    ]
    rows = [{"feed": feed, "content": content} for feed, content in files]
    rows.append({"feed": "price", "layer": "processed", "content": ""})
    assert collect_rows(
        quality.check_file_headers(spark, tables(report_files=rows))
    ) == [
        (1, "quota", True, "", "note,_long"),
        (2, "field", False, "production_kbd,nameplate_kbd", "z,a"),
        (3, "price", False, "period", "Period"),
        (4, "production", False, "period,value", ""),
        (5, "production", False, "period,value", "period;value"),
    ]


def test_check_load_constraints_counts_line_under_each_violated_constraint(
    spark, tables
):
    field_lines = [
        field_row("2024-01", "é" * 100, "1", "9999999.9994", crude_grade="g" * 50),
        field_row(
            "Jan-2024", " " + "É" * 100, "1", "-9999999.9995", crude_grade="g" * 51
        ),
        field_row("2024-01", "é" * 100, "1", shut_in_reason="r" * 201),
        field_row("soon", "é" * 101, "1"),
    ]
    quota_lines = [
        quota_row("2024-01", "99999999.994", "99999999.995"),
        quota_row("2024-02", None, None),
    ]
    assert collect_rows(
        quality.check_load_constraints(
            spark, tables(field_lines=field_lines, quota_lines=quota_lines)
        )
    ) == [
        ("field", "T", "crude_grade_length", 1, 2),
        ("field", "T", "nameplate_overflow", 1, 2),
        ("field", "T", "repeated_key", 2, 2),
        ("field", "T", "shut_in_reason_length", 1, 3),
        ("quota", "T", "actual_overflow", 1, 1),
    ]


def test_series_gaps_reports_missing_rows_within_series(spark, tables):
    data_dir = tables(
        spot_prices=[
            price_row(period, 60) for period in (month("2023-11"), FEB, MAR, MAY)
        ],
        national_production=[
            national_row(JAN, 1),
            national_row(FEB, None),
            national_row(MAR, 1),
        ],
        production_quotas=[quota_row(JAN, 1, 1), quota_row(MAY, 1, 1, territory="U")],
    )
    assert collect_rows(quality.series_gaps(spark, data_dir)) == [
        ("spot_prices", "MARKER", month("2023-12"), JAN, 2),
        ("spot_prices", "MARKER", APR, APR, 1),
    ]


def test_preview_field_load_compares_deduplicated_rounded_rows_with_null_safe_equality(
    spark, tables
):
    existing_rows = [
        field_row(JAN, "A", 1, 2, operator="X"),
        field_row(JAN, "B", 1.001),
    ]
    records = [
        ("a", "5", "2"),
        ("A", "1", ""),
        ("b", "1.0005", None),
        ("C", "0", None),
        ("C", "2001", None),
    ]
    data_dir = tables(
        production_by_field=existing_rows,
        field_lines=[field_row("2024-01", *record) for record in records],
    )
    assert collect_rows(
        quality.preview_field_load(spark, data_dir).drop(
            "territory", "production_month"
        )
    ) == [
        ("A", 2, "update", "operator,nameplate_kbd", 1, 1),
        ("B", 3, "unchanged", "", 1.001, 1.001),
        ("C", 4, "insert", "", None, 0),
    ]


def test_series_summary_avoids_double_rounding(spark, tables):
    values_by_series = {
        "Just below": ["110.0049999999999999999"],
        "Many nines": ["110.004" + "9" * 60],
        "Tied mean": ["110.0049999999999999999", "1.100050000000000000001E2"],
        "Wide": ["5", "250", "250.01"],
    }
    lines = [
        series_line("price", f"2024-{month_number}", value, series_key=key)
        for key, values in values_by_series.items()
        for month_number, value in enumerate(values, 1)
    ]
    lines.append(series_line("price", "2024-01", "99", series_key="Wide"))
    assert collect_rows(
        quality.series_summary(spark, tables(series_lines=lines)).drop("feed")
    ) == [
        ("Just below", 1, JAN, JAN, 110, 110, 110),
        ("Many nines", 1, JAN, JAN, 110, 110, 110),
        ("Tied mean", 2, JAN, FEB, 110, 110.01, 110.01),
        ("Wide", 2, JAN, FEB, 5, 250, 127.5),
    ]


def test_field_feed_summary_counts_missing_production_among_all_lines(spark, tables):
    records = [
        ("2024-03", "alder", "0"),
        ("2024-03", " ALDER", "2000"),
        ("1/2024", "Birch", "1e1"),
    ]
    records += [
        ("soon", "Cedar", "1,5"),
        ("2023-01", "Cedar", "-1"),
        ("2025-01", " ", "1"),
    ]
    lines = [field_row(*record) for record in records] + [
        field_row("2024-01", "Alder", None, territory="U")
    ]
    assert collect_rows(
        quality.field_feed_summary(spark, tables(field_lines=lines))
    ) == [
        ("T", 6, 1, 3, JAN, MAR, 2),
        ("U", 1, 1, 0, None, None, 0),
    ]


def test_field_name_variants_breaks_ties_by_code_point(spark, tables):
    names = [
        "o'kel",
        "o'kel",
        "O'KEL",
        "O'KEL",
        " O'Kel",
        "Ash",
        "Ash",
        "A  B",
        "A B",
        " ",
        "",
        None,
    ]
    lines = [field_row(None, name, None) for name in names] + [
        field_row(None, "ash", None, territory="U")
    ]
    assert collect_rows(
        quality.field_name_variants(spark, tables(field_lines=lines))
    ) == [("T", "O'Kel", 3, 5, "O'KEL", 2)]


def test_field_totals_as_of_uses_highest_line_id_received_before_cutoff(spark, tables):
    august = date(2026, 8, 1)
    october = date(2026, 10, 1)
    december = date(2026, 12, 1)
    lines = [
        field_row("2024-01", "A", "99", received_at=datetime(2026, 11, 1)),
        field_row("2024-01", "A", "20", received_at=datetime(2026, 8, 1)),
        field_row("2024-02", "A", "7", received_at=datetime(2026, 11, 30, 23, 59, 59)),
    ]
    existing_rows = [field_row(JAN, "A", None), field_row(JAN, "B", None)]
    totals_df = quality.field_totals_as_of(
        spark, tables(production_by_field=existing_rows, field_lines=lines)
    )
    assert collect_rows(totals_df.drop("territory")) == [
        (august, JAN, 2, 0, None),
        (october, JAN, 2, 1, 20),
        (december, JAN, 2, 1, 20),
        (december, FEB, 1, 1, 7),
    ]


def test_guess_memo_months_skips_parseable_and_blank_months(spark, tables):
    raw_months = ["Mar 3rd, 2024", " 14 February, 2024 ", "FY 2024/25", "2024-01", " "]
    result = quality.guess_memo_months(
        spark, tables(memo_lines=[field_row(text, "A", "1") for text in raw_months])
    )
    assert collect_rows(result, "line_id", "guessed_month") == [
        (1, MAR),
        (2, FEB),
        (3, None),
    ]
