"""Tests for the command-line interface."""

from datetime import date, datetime
from pathlib import Path

import pytest

from barrelbook.cli import build_parser, main
from barrelbook.jobs import JOBS
from tests.support import quota_row, collect_rows


@pytest.mark.parametrize(
    ("arguments", "option", "expected"),
    [
        (
            ["top_fields_recent", "in", "--as-of", "2024-02-29"],
            "as_of",
            date(2024, 2, 29),
        ),
        (
            ["load_prices", "in", "--loaded-at", "2024-02-29T06:00"],
            "loaded_at",
            datetime(2024, 2, 29, 6),
        ),
        (["kpi_snapshot", "in", "--years", "2020", "2021"], "years", [2020, 2021]),
        (
            ["field_totals_as_of", "in", "--days", "2026-01-01"],
            "days",
            [date(2026, 1, 1)],
        ),
        (
            ["ingest_production_series", "in", "--facets", '{"unit": "kb/d"}'],
            "facets",
            {"unit": "kb/d"},
        ),
        (["load_quotas", "in", "--strict"], "strict", True),
        (["load_quotas", "in"], "strict", False),
    ],
)
def test_job_parameters_are_parsed_as_typed_options(arguments, option, expected):
    assert getattr(build_parser().parse_args(arguments), option) == expected


def test_help_is_available_for_cli_and_every_job(capsys):
    parser = build_parser()
    for command in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert capsys.readouterr().out.startswith(
            " ".join(["usage: barrelbook", *command])
        )


def test_job_prints_or_saves_result(spark, tables, tmp_path, capsys):
    data_dir = tables(quota_lines=[quota_row("2023-01", "200", "150")])
    assert main(["quota_feed_summary", data_dir]) == 0
    assert "-25.0" in capsys.readouterr().out
    assert (
        main(["quota_feed_summary", data_dir, "--save", str(tmp_path / "result")]) == 0
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "result")), "avg_compliance_pct"
    ) == [(-25,)]


@pytest.mark.usefixtures("spark")
def test_input_error_is_logged_and_returns_nonzero_exit_code(tmp_path, caplog):
    assert main(["clean_series", str(tmp_path)]) == 1
    assert "series_lines" in caplog.text


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
