"""Tests for data cleaning and audit reports, using synthetic dirty data."""

import pytest

from barrelbook.errors import MissingColumnsError
from barrelbook.operators.cleaning import (
    FIELD_INPUT_COLUMNS,
    kept,
    screen_field_lines,
    screen_quota_lines,
    screen_series_lines,
)
from barrelbook.plans import clean, quality
from tests.support import (
    field_row,
    create_df,
    month,
    quota_row,
    collect_rows,
    series_line,
)


@pytest.mark.parametrize(
    ("screen", "present", "missing"),
    [
        (screen_series_lines, ["feed"], ("period", "value")),
        (screen_quota_lines, [" Quota Month"], ("quota_kbd", "actual_kbd")),
        (
            screen_field_lines,
            FIELD_INPUT_COLUMNS[:-2],
            ("production_kbd", "nameplate_kbd"),
        ),
    ],
)
def test_error_lists_missing_columns(spark, screen, present, missing):
    with pytest.raises(MissingColumnsError, match=", ".join(missing)) as exc_info:
        screen(create_df(spark, [], **dict.fromkeys(present, "string")))
    assert exc_info.value.missing == missing


def test_shut_in_reason_column_is_optional(spark):
    lines_df = create_df(
        spark,
        [("2023-01", " o'kel/ABC ", "", None, "120", "100")],
        **dict.fromkeys(FIELD_INPUT_COLUMNS, "string"),
    )
    assert collect_rows(kept(screen_field_lines(lines_df))) == [
        (month("2023-01"), "O'Kel/Abc", None, None, 120, 100, None, 0)
    ]


def test_clean_series_keeps_first_valid_line_and_quarantines_rejects(
    spark, tables, output
):
    values = ["999", "60", "70", "junk", "4.999"]
    lines = [series_line("price", "2023-01", value) for value in values] + [
        series_line("price", "2023-13", "junk"),
        series_line("production", "2023-1", "3000"),
        series_line("other", "2023-01", "60"),
        series_line("price", "2023-01", "60", line_id=2),
    ]
    cleaned_df = clean.clean_series(spark, tables(series_lines=lines), output.path)
    assert collect_rows(cleaned_df, "feed", "value", "line_id") == [
        ("price", 60, 2),
        ("production", 3000, 7),
    ]
    assert collect_rows(
        output.quarantined("series_lines"),
        "line_id",
        "value",
        "reject_reason",
        "copies",
    ) == [
        (1, "999", "above_maximum", 1),
        (2, "60", "duplicate", 1),
        (3, "70", "duplicate", 1),
        (4, "junk", "non_numeric", 1),
        (5, "4.999", "below_minimum", 1),
        (6, "junk", "bad_date", 1),
    ]
    assert collect_rows(output.read_csv("processed/price"), "period", "price_usd") == [
        ("2023-01-01", "60.0")
    ]
    assert collect_rows(output.read_csv("processed/production"), "production_kbd") == [
        ("3000.0",)
    ]
    audit_rows = collect_rows(
        output.read_csv("reports/series_lines"),
        "feed",
        "rows_loaded",
        "duplicate",
        "rows_kept",
    )
    assert audit_rows == [("price", "7", "2", "1"), ("production", "1", "0", "1")]


def test_each_field_line_is_cleaned_or_quarantined_exactly_once(
    spark, awkward_dir, output
):
    cleaned_df = clean.clean_field_reports(spark, awkward_dir, output.path)
    rejected_df = clean.rejected_field_lines(spark, awkward_dir, output.path)
    lines_df = spark.read.parquet(f"{awkward_dir}/field_lines.parquet")
    assert sorted(
        collect_rows(cleaned_df, "line_id") + collect_rows(rejected_df, "line_id")
    ) == collect_rows(lines_df, "line_id")
    assert set(
        collect_rows(output.quarantined("field_lines"), *lines_df.columns)
    ) < set(collect_rows(lines_df))
    assert collect_rows(
        output.read_csv("processed/field_lines", cleaned_df.schema)
    ) == collect_rows(cleaned_df)
    reported_counts = collect_rows(output.read_csv("reports/field_lines"), "row_count")
    assert sum(int(count) for (count,) in reported_counts) == cleaned_df.count()


def test_quota_cleaning_keeps_null_values_and_reports_mean_of_ratios(
    spark, tables, output
):
    raw_rows = [
        ("2023-01", "100", "50"),
        ("2/2023", "1000", "1100"),
        ("Mar-2023", "0", "5"),
        ("2023-04", "n/a", "5"),
    ]
    lines = [quota_row(*row) for row in [*raw_rows, ("Total", "1", "1")]]
    cleaned_df = clean.clean_quota_reports(
        spark, tables(quota_lines=lines), output.path
    )
    assert collect_rows(cleaned_df, "line_id", "quota_kbd") == [
        (1, 100),
        (2, 1000),
        (3, 0),
        (4, None),
    ]
    assert collect_rows(output.read_csv("reports/quota_lines")) == [
        ("T", "4", "2023-01-01", "2023-04-01", "2", "-20.0")
    ]


def test_month_guessing_applies_only_to_unparseable_months(spark, tables):
    data_dir = tables(
        field_lines=[
            field_row(text, "Alder", "1")
            for text in ("2023-01", "2023-02-30", "to follow", " ", None)
        ],
        quota_lines=[quota_row("17 March 2023", "1", "1")],
    )
    assert collect_rows(
        quality.guess_free_form_months(spark, data_dir),
        "feed",
        "line_id",
        "guessed_month",
        "clue",
    ) == [
        ("field", 2, month("2023-02"), "year_first"),
        ("field", 3, None, None),
        ("quota", 1, month("2023-03"), "month_name"),
    ]


def test_largest_revision_tie_resolves_to_earliest(spark, tables):
    revised_lines = [
        field_row("2023-01", "Alder", value)
        for value in ("10", "10.0004", "4", "junk", "10", "11")
    ]
    unchanged_lines = [field_row("2023-01", "Birch", "5")] * 2
    revisions_df = quality.field_report_revisions(
        spark, tables(field_lines=revised_lines + unchanged_lines)
    )
    assert collect_rows(revisions_df) == [
        ("T", month("2023-01"), "Alder", 5, 3, 10, 11, -6)
    ]
