"""Tests for API response and file ingestion. All inputs, including malformed ones, are synthetic."""

import csv
import io
import json
import os
import shutil
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from barrelbook.errors import InputError, UnusableDeliveryError
from barrelbook.plans import clean, dated, ingest, load, quality, refresh
from barrelbook.sources.catalog import (
    NATIONAL_PRODUCTION,
    PRODUCTION_BY_FIELD,
    SPOT_PRICES,
)
from barrelbook.sources.csv_files import FileTemplate, read_records
from barrelbook.streaming.series import stream_response_ingest
from tests.support import (
    assert_matches_statement,
    create_df,
    month,
    response_row,
    collect_rows,
)

FIELD_HEADER = (
    "production_month,field_name,operator,crude_grade,production_kbd,nameplate_kbd"
)
QUOTA_HEADER = "territory,quota_month,quota_kbd,actual_kbd"


def read_saved_lines(output, name: str) -> list[list[str]]:
    """Read the rows of a CSV output directory in part-file order, skipping headers."""
    part_files = sorted(Path(output.path, name).glob("*.csv"))
    return [
        line
        for part_file in part_files
        for line in list(csv.reader(part_file.read_text().splitlines()))[1:]
    ]


def test_responses_get_first_matching_status(spark, tables):
    status_by_body = {
        '{"response": {"data": [{"period": "b"}, 7, null, {"period": "a"}]}}': "ok",
        '{"response": {"data": []}}': "no_records",
        '{"response": {"data": {"period": "a"}}}': "no_envelope",
        '{"Response": {"data": [1]}}': "no_envelope",
        '[{"response": {"data": [1]}}]': "no_envelope",
        "42": "no_envelope",
        '{"response": {"data": [{"period": "a"}]}': "bad_json",
        '{"response": {"data": [1]}} {}': "bad_json",
        '{"response": {"data": [1]}}}': "bad_json",
        '{"response": {"data": [1]}}, "more": 1': "bad_json",
        '{"response": {"data": [NaN]}}': "bad_json",
        '{"response": {"data": [1,]}}': "bad_json",
        '{"response": {"data": [{"a": oops}]}}': "bad_json",
        '{"response": {"data": [1]} "x"}': "bad_json",
        "{'response': {'data': [1]}}": "bad_json",
        "": "bad_json",
        None: "bad_json",
    }
    responses = [response_row([], body=body) for body in status_by_body]
    responses += [response_row([{}], http_status=code) for code in (503, None)]
    report_df = quality.check_response_envelopes(spark, tables(api_responses=responses))
    rows = collect_rows(
        report_df,
        "response_id",
        "status",
        "record_count",
        "first_period",
        "last_period",
    )
    assert [row[1] for row in rows] == [
        *status_by_body.values(),
        "http_error",
        "http_error",
    ]
    assert [row[2:] for row in rows] == [(4, "a", "b"), (0, None, None)] + [
        (None, None, None)
    ] * (len(rows) - 2)


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_malformed_json_detection_matches_python_parser(spark, tables):
    valid_body = (
        '{"x":[1],"response":{"total":2,"frequency":"m",'
        '"data":[{"period":"p","value":1.5,"n":{"a":null}},7]},"y":"z"}'
    )
    mutations = {valid_body[:pos] for pos in range(len(valid_body))} | {
        valid_body[:pos] + char + valid_body[pos + skip :]
        for pos in range(len(valid_body) + 1)
        for char in ["", *"{}[],:'\"\\x0\n"]
        for skip in (0, 1)
    }
    mutations |= {
        valid_body.replace(f'"{text}"', f"'{text}'")
        for text in ("x", "m", "p", "z", "data", "a")
    }
    bodies = sorted(mutations)
    report_df = quality.check_response_envelopes(
        spark, tables(api_responses=[response_row([], body=body) for body in bodies])
    )
    valid_flags = [
        status != "bad_json"
        for _, status in collect_rows(report_df, "response_id", "status")
    ]
    assert [
        body for body, is_valid in zip(bodies, valid_flags) if is_valid != is_json(body)
    ] == []


def test_ingest_skips_double_encoded_records_and_rounds_decimals_exactly(
    spark, tables, output
):
    facets = {"countryRegionId": "T", "productId": 53, "activityId": 1}
    encoded_record = json.dumps({"period": "2021-01", "value": 160, **facets})
    records = [
        encoded_record,
        [encoded_record],
        {"note": 'a": 1.5, "b', "period": "2021-02", "value": 0.5, **facets},
        encoded_record,
    ]
    body = response_row(records)["body"].replace("0.5", "100.004999999999999999")
    data_dir = tables(
        api_responses=[
            response_row([], body=body, endpoint=name)
            for name in ("seriesid", "international")
        ]
    )

    for job in (ingest.ingest_price_series, ingest.ingest_production_series):
        assert collect_rows(job(spark, data_dir), "record_no", "period") == [
            (3, "2021-02")
        ]
    report_df = quality.check_response_envelopes(spark, data_dir)
    assert (
        collect_rows(report_df, "record_count", "first_period", "last_period")
        == [(4, "2021-02", "2021-02")] * 2
    )
    assert (
        collect_rows(stream_response_ingest(spark, data_dir), "period", "value")
        == [(month("2021-02"), 100)] * 2
    )
    refresh.refresh_database(spark, data_dir, output.path)
    for table in (SPOT_PRICES, NATIONAL_PRODUCTION):
        assert collect_rows(output.table(table).read(), table.month, table.measure) == [
            (month("2021-02"), 100)
        ]


@pytest.fixture
def price_responses(tables) -> str:
    records = [
        {"period": "2020-02", "value": " 61.005 "},
        {"period": "2009-12", "value": 50},
        {"period": "2020-03", "value": "n/a"},
        {"period": "2020-01", "value": 60},
    ]
    duplicate_response = response_row(records, response_id=1)
    return tables(
        api_responses=[
            duplicate_response,
            duplicate_response,
            response_row([], response_id=2),
            response_row([], response_id=2),
        ]
    )


def test_price_ingest_writes_ordered_audit_trail(spark, price_responses, output):
    for _ in range(2):
        series_df = ingest.ingest_price_series(spark, price_responses, output.path)
    assert collect_rows(series_df) == [
        (1, 1, "MARKER", "2020-02", 61.005),
        (1, 4, "MARKER", "2020-01", 60),
    ]
    assert [line[3] for line in read_saved_lines(output, "raw/price")] == [
        "2020-01",
        "2020-02",
    ]
    assert read_saved_lines(output, "reports/raw_price") == [
        ["MARKER", "2", "2020-01", "2020-02"]
    ]
    assert collect_rows(
        output.quarantined("price_responses"), "response_id", "status"
    ) == [(2, "no_records")]


def test_strict_ingest_raises_on_unusable_response(spark, price_responses, output):
    with pytest.raises(UnusableDeliveryError, match="Response 2 .* no_records"):
        ingest.ingest_price_series(spark, price_responses, output.path, strict=True)
    assert not Path(output.path).exists()


def test_production_ingest_filters_by_facets_and_start_period(spark, tables):
    records = [
        {
            "period": period,
            "value": 1,
            "countryRegionId": "T",
            "productId": product,
            "activityId": 1,
            "unit": unit,
        }
        for period, product, unit in zip(
            ["2005-01", "2005-01", "2004-12", "2020-01"], [57, "57", 57, 53], "abbb"
        )
    ]
    responses = [
        response_row(records, frequency, endpoint="international")
        for frequency in ("monthly", "annual")
    ]
    data_dir = tables(api_responses=responses)
    assert collect_rows(
        ingest.ingest_production_series(spark, data_dir), "response_id", "record_no"
    ) == [(1, 4)]
    filtered_df = ingest.ingest_production_series(
        spark, data_dir, facets={"productId": "57", "unit": "b"}, start="2005-01"
    )
    assert collect_rows(filtered_df, "response_id", "record_no") == [(1, 2)]


def test_read_records_matches_python_csv_reader(spark):
    rng = Random(1)
    cells = [
        "",
        "a",
        " b ",
        'c"d',
        '""',
        '"e,f"',
        '"g\nh"',
        '"i\r\n\r\nj"',
        '"k""l"""',
        '"m"n',
        "é\\",
    ]
    contents = [
        "x,y,z\n"
        + "".join(
            ",".join(rng.choices(cells, k=rng.randrange(5)))
            + rng.choice(["\n", "\r\n"])
            for _ in range(9)
        )
        + rng.choice(["", "last"])
        for _ in range(60)
    ]
    expected = [
        (
            file_id,
            record_no,
            *(record + [None] * 3)[:3],
            "too_many_cells" if len(record) > 3 else None,
        )
        for file_id, content in enumerate(contents)
        for record_no, record in enumerate(
            filter(None, csv.reader(io.StringIO(content, newline="")))
        )
        if record_no
    ]
    files_df = create_df(
        spark, list(enumerate(contents)), file_id="int", content="string"
    )
    assert (
        collect_rows(read_records(files_df, FileTemplate(("x", "y", "z")))) == expected
    )


def test_large_file_and_cell_are_not_truncated(spark):
    cell = 'a ""quoted"" word,\n' * 50_000
    files_df = create_df(
        spark,
        [(1, "x\n" + "1\n" * 100_000 + f'"{cell}"')],
        file_id="int",
        content="string",
    )
    stats_df = read_records(files_df, FileTemplate(("x",))).selectExpr(
        "count(*)", "max(length(x))"
    )
    assert collect_rows(stats_df) == [(100_001, len(cell.replace('""', '"')))]


@pytest.fixture
def field_files(tables) -> str:
    contents = [
        f"{FIELD_HEADER},shut_in_reason\n"
        '2023-01,alder,"Ace, Ltd.",N/A,60,100,"Leak: ""B""\r\nline\\"\nsoon,Birch,,,1,2\n',
        "\N{BYTE ORDER MARK}"
        "Nameplate Kbd, FIELD NAME,operator,crude_grade,production_kbd,production_month,field_name\r\n"
        "\r\n5,Cedar,,,1,2023-02,ignored,extra\r\n,Cedar,ace,light,7.25,Feb-2023\r\n",
        "production_month;field_name\n2023-01;Alder\n",
    ]
    return tables(
        report_files=[{"feed": "field", "content": content} for content in contents]
    )


def test_field_ingest_maps_columns_using_each_file_header(spark, field_files, output):
    cleaned_df = ingest.ingest_field_files(spark, field_files, output.path)
    assert collect_rows(cleaned_df) == [
        (
            1,
            1,
            "T",
            month("2023-01"),
            "Alder",
            "Ace, Ltd.",
            None,
            60,
            100,
            'Leak: "B"\r\nline\\',
            40,
        ),
        (2, 2, "T", month("2023-02"), "Cedar", "Ace", "Light", 7.25, None, None, None),
    ]
    assert collect_rows(
        output.read_csv("processed/field_records", cleaned_df.schema)
    ) == collect_rows(cleaned_df)
    rejected_rows = collect_rows(
        output.quarantined("field_records"),
        "file_id",
        "record_no",
        "production_month",
        "reject_reason",
    )
    assert rejected_rows == [
        (1, 2, "soon", "bad_month"),
        (2, 1, "2023-02", "too_many_cells"),
    ]
    assert collect_rows(
        output.quarantined("field_files"), "file_id", "missing_columns"
    ) == [(3, FIELD_HEADER)]


def test_strict_ingest_raises_on_missing_columns(spark, field_files, tables):
    with pytest.raises(
        UnusableDeliveryError, match="File 3 lacks the columns production_month"
    ):
        ingest.ingest_field_files(spark, field_files, strict=True)
    quota_files = tables(
        report_files=[{"feed": "quota", "content": "quota_month,actual_kbd\n"}]
    )
    with pytest.raises(UnusableDeliveryError, match="quota_kbd"):
        ingest.ingest_quota_files(spark, quota_files, strict=True)


@pytest.mark.parametrize(
    ("job", "name"),
    [(ingest.ingest_field_files, "field"), (ingest.ingest_quota_files, "quota")],
)
def test_processed_records_round_trip_through_csv(
    spark, awkward_dir, output, job, name
):
    cleaned_df = job(spark, awkward_dir, output.path)
    assert collect_rows(
        output.read_csv(f"processed/{name}_records", cleaned_df.schema)
    ) == collect_rows(cleaned_df)


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> str:
    """Write the files in order with increasing modification times and return the directory path."""
    for mtime, (name, text) in enumerate(files.items(), 1_700_000_000):
        path = landing_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (mtime, mtime))
    return str(landing_dir)


def test_initial_refresh_requires_only_raw_landing_files(spark, tmp_path, output):
    files = {
        "api_responses/seriesid/MARKER/b.json": response_row(
            [{"period": "2023-01", "value": 60}]
        )["body"],
        "api_responses/seriesid/MARKER/a.json": response_row(
            [{"period": "2023-01", "value": 70}]
        )["body"],
        "report_files/raw/field/East+West Shelf/z.csv": f"{FIELD_HEADER}\n2023-01,Alder,,,1,9\n2023-01,Birch,,,2,9\n",
        "report_files/raw/field/East+West Shelf/a.csv": f"{FIELD_HEADER}\n2023-01,Alder,,,3,9\n",
    }
    reconciliation_df = refresh.refresh_database(
        spark, write_landing_files(tmp_path / "landing", files), output.path
    )
    assert sum(row.rows_after for row in reconciliation_df.collect()) == 3
    assert collect_rows(output.table(SPOT_PRICES).read(), "series_id", "price_usd") == [
        ("MARKER", 70)
    ]
    field_rows = collect_rows(
        output.table(PRODUCTION_BY_FIELD).read(),
        "territory",
        "field_name",
        "production_kbd",
    )
    assert field_rows == [
        ("East+West Shelf", "Alder", 3),
        ("East+West Shelf", "Birch", 2),
    ]


def test_csv_lines_are_numbered_in_arrival_order(spark, tmp_path):
    header = "Territory,Quota Month,quota_kbd,actual_kbd\n"
    files = {
        "quota_lines.csv/z.csv": header
        + "NA,2023-01,1,1\nNA,2023-02,2,2\nNA,2023-02,3,N/A\n",
        "quota_lines.csv/a.csv": header + 'NA,Jan-2023,"4\n",4\n',
    }
    loaded_df = load.load_quotas(spark, write_landing_files(tmp_path, files))
    expected = [("NA", month("2023-01"), 4, 4), ("NA", month("2023-02"), 3, None)]
    assert (
        collect_rows(loaded_df, "territory", "quota_month", "quota_kbd", "actual_kbd")
        == expected
    )


@pytest.mark.parametrize(
    "second_file",
    [
        "territory,quota_month,actual_kbd,quota_kbd\nT,2023-02,1,2\n",
        f"{QUOTA_HEADER}\nT,2023-02,1,234,2\n",
    ],
)
def test_csv_scan_fails_on_header_mismatch_or_malformed_row(
    spark, tmp_path, second_file
):
    files = {
        "quota_lines.csv/a.csv": f"{QUOTA_HEADER}\nT,2023-01,1,2\n",
        "quota_lines.csv/b.csv": second_file,
    }
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        quality.quota_feed_summary(spark, write_landing_files(tmp_path, files))


def test_processed_lines_can_be_loaded_as_a_feed(spark, sample_dir, tmp_path, output):
    clean.clean_quota_reports(spark, sample_dir, output.path)
    shutil.copytree(
        f"{output.path}/processed/quota_lines", tmp_path / "landing" / "quota_lines.csv"
    )
    shutil.copy(f"{sample_dir}/production_quotas.parquet", tmp_path / "landing")
    assert_matches_statement(
        dated.load_quotas(spark, str(tmp_path / "landing")), "load_quotas", sample_dir
    )


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(InputError, match="quota_lines"):
        load.load_quotas(spark, str(tmp_path))
