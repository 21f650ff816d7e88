"""Test streaming queries with out-of-order data, restarts and replayed micro-batches."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barrelbook.jobs import DATED_JOBS
from barrelbook.plans.dashboard import national_shut_in_monthly
from barrelbook.plans.dated import LOAD_TIME
from barrelbook.sources.catalog import (
    API_RESPONSES,
    FIELD_LINES,
    QUOTA_LINES,
    SERIES_LINES,
    SHUT_IN_TOTALS,
)
from barrelbook.sources.store import StoredTable
from barrelbook.streaming import field_reports, runtime, series
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    field_row,
    month,
    months,
    quota_row,
    response_row,
    collect_rows,
    series_line,
    settings,
)

STREAMS = {
    "stream_field_load": (
        field_reports.follow_field_load,
        [FIELD_LINES],
        field_reports.LIVE_FIELDS,
    ),
    "stream_shut_in_totals": (
        field_reports.follow_shut_in_totals,
        [FIELD_LINES],
        SHUT_IN_TOTALS,
    ),
    "stream_severity_alerts": (
        field_reports.follow_severity_alerts,
        [FIELD_LINES],
        field_reports.LIVE_ALERTS,
    ),
    "stream_feed_health": (
        field_reports.follow_feed_health,
        [FIELD_LINES],
        field_reports.FEED_HEALTH,
    ),
    "stream_response_ingest": (
        series.follow_responses,
        [API_RESPONSES],
        series.FETCHED_SERIES,
    ),
    "stream_series_clean": (
        series.follow_series_lines,
        [SERIES_LINES],
        series.CLEANED_SERIES,
    ),
    "stream_quota_compliance": (
        series.follow_quota_compliance,
        [QUOTA_LINES, SERIES_LINES],
        series.LIVE_COMPLIANCE,
    ),
}


def write_feed_file(output, feed, arrow_table) -> None:
    inbox_dir = Path(output.path, "inbox", feed.name)
    inbox_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet")


def run_stream_to_completion(output, start_stream, feeds):
    streams = [
        runtime.read_inbox(output.spark, f"{output.path}/inbox/{feed.name}", feed)
        for feed in feeds
    ]
    query = start_stream(*streams, output, {"availableNow": True})
    query.awaitTermination()
    return query


def crash_after_each_batch(patch) -> None:
    """Patch queries to fail after a micro-batch is applied but before Spark commits it."""
    original_start_query = runtime.start_query

    def start_crashing_query(stream, output, name, apply_batch, *args):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_start_query(stream, output, name, apply_and_crash, *args)

    for module in (runtime, field_reports, series):
        patch.setattr(module, "start_query", start_crashing_query)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_arrival_order_crashes_and_replayed_batches(
    spark, awkward_dir, output, monkeypatch, name
):
    start_stream, feeds, table = STREAMS[name]
    if table == field_reports.LIVE_FIELDS:
        start_stream = partial(
            start_stream, history_dir=awkward_dir, loaded_at=LOAD_TIME
        )
    feed_tables = [
        pq.read_table(f"{awkward_dir}/{feed.name}.parquet") for feed in feeds
    ]

    for feed, rows in zip(feeds, feed_tables):
        write_feed_file(output, feed, rows[len(rows) // 2 :])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after_each_batch(patch)
        run_stream_to_completion(output, start_stream, feeds)
    for feed, rows in zip(feeds, feed_tables):
        write_feed_file(output, feed, rows[: len(rows) // 2])
    run_stream_to_completion(output, start_stream, feeds)

    assert_matches_statement(output.table(table).read(), name, awkward_dir)
    for quarantine_dir in Path(output.path).glob("quarantine/*"):
        ids = [row[0] for row in output.quarantined(quarantine_dir.name).collect()]
        assert ids and len(ids) == len(set(ids))


def test_late_lines_raise_and_withdraw_alerts(spark, output):
    batches = [
        [field_row("2023-03", "Alder", "70", "100", line_id=5)],
        [
            field_row("2023-01", "Alder", "95", "100", line_id=1),
            field_row("2023-03", "Alder", "99", "100", line_id=4),
        ],
        [field_row("2023-02", "Alder", "10", "100", line_id=2)],
    ]
    for lines in batches:
        write_feed_file(output, FIELD_LINES, create_arrow_table(FIELD_LINES, lines))
        run_stream_to_completion(
            output, field_reports.follow_severity_alerts, [FIELD_LINES]
        )
    changes = collect_rows(
        spark.read.parquet(f"{output.path}/alerts"),
        "batch",
        "change",
        "severity",
        "previous_severity",
    )
    assert changes == [(1, "raised", "high", "low"), (2, "withdrawn", "high", "low")]


def test_revision_without_nameplate_removes_monthly_total(output):
    for line_id, (nameplate, expected) in enumerate([("100", [(30,)]), ("", [])]):
        line = field_row("2023-03", "Alder", "70", nameplate, line_id=line_id)
        write_feed_file(output, FIELD_LINES, create_arrow_table(FIELD_LINES, [line]))
        run_stream_to_completion(
            output, field_reports.follow_shut_in_totals, [FIELD_LINES]
        )
        assert (
            collect_rows(output.table(SHUT_IN_TOTALS).read(), "total_shutin_kbd")
            == expected
        )


def test_live_table_analyses_use_highest_line_id(spark, output):
    for line_id, production in [(9, "70"), (1, "10")]:
        line = field_row("2023-03", "Alder", production, "100", line_id=line_id)
        write_feed_file(output, FIELD_LINES, create_arrow_table(FIELD_LINES, [line]))
        run_stream_to_completion(output, field_reports.follow_field_load, [FIELD_LINES])
    assert collect_rows(
        national_shut_in_monthly(spark, output.path), "total_shutin_kbd"
    ) == [(30,)]


def test_max_bytes_per_batch_splits_backlog(spark, output):
    for line_id in range(3):
        write_feed_file(
            output,
            FIELD_LINES,
            create_arrow_table(
                FIELD_LINES, [field_row("2023-03", "Alder", "1", line_id=line_id)]
            ),
        )
    stream_df = runtime.read_inbox(
        spark, f"{output.path}/inbox", FIELD_LINES, max_bytes_per_batch=1
    )
    field_reports.follow_feed_health(
        stream_df, output, {"availableNow": True}
    ).awaitTermination()
    health_table = output.table(field_reports.FEED_HEALTH)
    assert (
        health_table.version().number,
        collect_rows(health_table.read(), "line_count"),
    ) == (3, [(3,)])


def test_replay_uses_multiple_batches_and_is_idempotent(spark, awkward_dir, output):
    first_result = collect_rows(
        field_reports.stream_feed_health(spark, awkward_dir, output.path)
    )
    assert output.table(field_reports.FEED_HEALTH).version().number == sum(
        runtime.DELIVERIES_PER_RUN
    )
    assert (
        collect_rows(field_reports.stream_feed_health(spark, awkward_dir, output.path))
        == first_result
    )
    assert not spark.streams.active
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("name", STREAMS)
def test_second_run_ingests_newly_appended_rows(
    spark, awkward_dir, output, tmp_path, monkeypatch, name
):
    for module in (field_reports, series):
        monkeypatch.setattr(
            module, "replay", partial(runtime.replay, deliveries_per_run=[1])
        )
    data_dir = shutil.copytree(awkward_dir, tmp_path / "growing")
    for fraction in (0.5, 1):
        for feed in STREAMS[name][1]:
            rows = pq.read_table(f"{awkward_dir}/{feed.name}.parquet")
            pq.write_table(
                rows[: int(fraction * len(rows))], data_dir / f"{feed.name}.parquet"
            )
        result_df = DATED_JOBS[name](spark, str(data_dir), output.path)
    assert_matches_statement(result_df, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["stream_shut_in_totals", "stream_severity_alerts", "stream_response_ingest"],
)
def test_small_batch_does_not_scan_or_rewrite_large_state(output, monkeypatch, name):
    start_stream, (feed,), table = STREAMS[name]

    def ingest_batch(first_id: int, series_count: int, periods: list[str], value: str):
        rows = [
            response_row(
                [{"period": period, "value": value}], series_id=f"S{series_index}"
            )
            | field_row(period, "Alder", value, "100", territory=f"T{series_index}")
            for series_index in range(series_count)
            for period in periods
        ]
        rows_with_ids = [
            row | {"line_id": row_id, "response_id": row_id}
            for row_id, row in enumerate(rows, first_id)
        ]
        write_feed_file(output, feed, create_arrow_table(feed, rows_with_ids))
        return run_stream_to_completion(output, start_stream, [feed])

    ingest_batch(0, 100, [f"{period:%Y-%m}" for period in months("2022-01", 20)], "99")
    version_before = output.table(table).version()
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_read_periods", lambda *_: 1 / 0)
        progress = ingest_batch(10_000, 1, ["2023-08"], "50").lastProgress
    version_after = output.table(table).version()
    assert (version_after.folders, version_after.pending[:-1]) == (
        version_before.folders,
        version_before.pending,
    )
    assert (
        pq.read_table(
            Path(output.path, "tables", table.name, version_after.pending[-1])
        ).num_rows
        == 1
    )
    assert max(state.numRowsUpdated for state in progress.stateOperators) == 1
    assert max(state.numRowsTotal for state in progress.stateOperators) >= 100


def test_response_ingest_deduplicates_and_keeps_first_valid_record_of_latest_response(
    spark, tables, output
):
    values = ["4.99", "60.005", "61", "62", "63"]
    latest_response = response_row(
        [{"period": "2023-01", "value": value} for value in values], response_id=5
    )
    older_response = response_row(
        [{"period": "2023-1", "value": 50}, {"period": "2023-02", "value": 250}],
        response_id=2,
    )
    failed_response = response_row([], response_id=9, http_status=None)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        data_dir = tables(
            api_responses=[
                latest_response,
                older_response,
                latest_response,
                failed_response,
                failed_response,
            ]
        )
        assert collect_rows(
            series.stream_response_ingest(spark, data_dir, output.path)
        ) == [
            ("price", "MARKER", month("2023-01"), 60.01, 5, 2),
            ("price", "MARKER", month("2023-02"), 250, 2, 1),
        ]
    assert collect_rows(
        output.quarantined("streamed_responses"), "response_id", "status"
    ) == [(9, "http_error")]


def test_series_clean_deduplicates_and_keeps_lowest_valid_line_id(spark, tables):
    records = [
        (9, "2023-01", "250"),
        (9, "2023-01", "250"),
        (1, "2023-01", "4.9"),
        (7, "2023-01", "5"),
    ]
    records += [(3, "2023-1", "60.005"), (4, "2023-01-01", "70"), (5, "2023-02", None)]
    lines = [
        series_line("price", period, value, line_id=line_id)
        for line_id, period, value in records
    ]
    assert collect_rows(
        series.stream_series_clean(spark, tables(series_lines=lines))
    ) == [("price", "T", month("2023-01"), 3, 60.005, 3, 5, 250)]


def test_quota_compliance_joins_latest_report_to_first_valid_production_value(
    spark, tables
):
    quota_reports = [
        ("2023-01", "1", "1"),
        ("Jan-2023", "800", "800.035"),
        ("2023-02", "0", "5"),
    ]
    quota_reports += [("2023-03", "9", "9"), ("2023-03", "9", "")]
    production_records = [
        ("2023-01", "99"),
        ("2023-01", "100.005"),
        ("2023-01", "200"),
        ("2023-04", "300"),
    ]
    data_dir = tables(
        quota_lines=[quota_row(*report) for report in quota_reports],
        series_lines=[
            series_line("production", *record) for record in production_records
        ],
    )
    assert collect_rows(series.stream_quota_compliance(spark, data_dir)) == [
        ("T", month("2023-01"), 800, 800.04, 100.01, 0.04, 0.01),
        ("T", month("2023-02"), 0, 5, None, 5, None),
        ("T", month("2023-03"), 9, None, None, None, None),
    ]


def test_duplicate_lines_are_reduced_before_stateful_deduplication(output):
    lines = [series_line("price", "2023-01", "60", line_id=1)] * 5_000
    lines.append(series_line("price", "2023-01", "70", line_id=2))
    for _ in range(2):
        write_feed_file(output, SERIES_LINES, create_arrow_table(SERIES_LINES, lines))
    query = run_stream_to_completion(output, series.follow_series_lines, [SERIES_LINES])
    [dedupe_operator] = [
        state
        for state in query.recentProgress[0].stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] <= 2
    assert collect_rows(
        output.table(series.CLEANED_SERIES).read(), "line_id", "line_count", "max_value"
    ) == [(1, 2, 70)]


def test_state_bucket_count_is_preserved_across_restarts(output):
    for first_id, field_count, production, bucket_count, expected_shut_in in [
        (100, 50, "70", 3, 1500),
        (200, 10, "90", 7, 1300),
    ]:
        lines = [
            field_row("2023-03", f"Well {n}", production, "100", line_id=first_id + n)
            for n in range(field_count)
        ]
        write_feed_file(output, FIELD_LINES, create_arrow_table(FIELD_LINES, lines))
        query = run_stream_to_completion(
            output,
            partial(field_reports.follow_shut_in_totals, groups=bucket_count),
            [FIELD_LINES],
        )
        assert (
            max(state.numRowsTotal for state in query.lastProgress.stateOperators) == 3
        )
        assert collect_rows(
            output.table(SHUT_IN_TOTALS).read(), "total_shutin_kbd", "fields_reporting"
        ) == [(expected_shut_in, 50)]


def test_fields_in_same_state_bucket_track_latest_months_independently(spark, output):
    first_batch = [
        ("2020-01", "Alder", "95"),
        ("2020-02", "Alder", "70"),
        ("2023-01", "Birch", "95"),
    ]
    second_batch = [("2019-01", "Alder", "10"), ("2023-02", "Birch", "80")]
    for batch_index, records in enumerate([first_batch, second_batch]):
        lines = [
            field_row(*record, "100", line_id=line_id)
            for line_id, record in enumerate(records, 10 * batch_index)
        ]
        write_feed_file(output, FIELD_LINES, create_arrow_table(FIELD_LINES, lines))
        query = run_stream_to_completion(
            output,
            partial(field_reports.follow_severity_alerts, groups=1),
            [FIELD_LINES],
        )
        assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
            1
        ]
    changes = collect_rows(
        spark.read.parquet(f"{output.path}/alerts"),
        "batch",
        "change",
        "field_name",
        "severity",
    )
    assert changes == [(0, "raised", "Alder", "high"), (1, "raised", "Birch", "medium")]
