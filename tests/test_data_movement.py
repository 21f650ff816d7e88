"""Tests that loads and views avoid unnecessary shuffles and writes, using synthetic data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from barrelbook.analyses.controls import reconcile_load_counts
from barrelbook.operators import tasks
from barrelbook.operators.ordered import with_position
from barrelbook.operators.series import count_distinct_series_months
from barrelbook.plans.dashboard import publish_views
from barrelbook.plans.load import create_tables
from barrelbook.sources.catalog import PRODUCTION_BY_FIELD, Table
from barrelbook.sources.csv_files import SERIES_TEMPLATE, read_records
from barrelbook.sources.inputs import Tables
from barrelbook.sources.responses import parse_envelopes, extract_series_records
from barrelbook.sources.store import StoredTable
from tests.support import (
    field_row,
    create_df,
    month,
    months,
    physical_plan,
    response_row,
    collect_rows,
    settings,
)

READINGS = Table(
    "readings",
    {"meter": "string", "month": "date", "figure": "int"},
    ("meter", "month"),
    "month",
)
OLD, NEW = month("2020-01"), month("2021-01")


def create_readings_df(spark, *rows):
    return create_df(spark, list(rows), **READINGS.columns)


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


@pytest.fixture
def long_history(tables) -> str:
    """Return an input directory with 100 months of production for 10 fields."""
    rows = [
        field_row(period, name, 1, 2)
        for name in "ABCDEFGHIJ"
        for period in months("2015-01", 100)
    ]
    return tables(production_by_field=rows)


def test_upsert_after_initial_snapshot_rewrites_only_affected_partitions(
    spark, long_history, output
):
    create_tables(spark, long_history, output.path)
    field_table = output.table(PRODUCTION_BY_FIELD)
    [snapshot_dir] = set(field_table.version().folders.values())
    field_table.upsert(
        field_table.read([NEW])
        .filter("field_name = 'A'")
        .withColumn("production_kbd", lit(2))
    )
    assert [
        period
        for period, folder in field_table.version().folders.items()
        if folder != snapshot_dir
    ] == [str(NEW)]
    assert collect_rows(field_table.read().groupBy("shut_in_kbd").count()) == [
        (0, 1),
        (1, 999),
    ]


def test_snapshot_hides_emptied_partitions_and_is_unused_once_all_are_replaced(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), READINGS)
    table.fill(create_readings_df(spark, ("a", OLD, 1), ("a", month("2021-06"), 2)))
    table.replace(create_readings_df(spark), [month("2021-06")])
    assert collect_rows(table.read()) == [("a", OLD, 1)]
    snapshot_dir = str((tmp_path / table.version().folders[str(OLD)]).parent)
    assert snapshot_dir not in table.unused_folders()
    table.upsert_small(create_readings_df(spark, ("b", OLD, 3)))
    table.upsert(create_readings_df(spark, ("c", NEW, 4)))
    assert collect_rows(table.read()) == [("a", OLD, 1), ("b", OLD, 3), ("c", NEW, 4)]
    assert snapshot_dir in table.unused_folders()


def test_upsert_preserves_snapshot_rows_with_null_month(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), READINGS)
    table.fill(create_readings_df(spark, ("a", None, 1), ("a", OLD, 2)))
    table.upsert(create_readings_df(spark, ("a", OLD, 3)))
    assert collect_rows(table.read()) == [("a", None, 1), ("a", OLD, 3)]


def test_distinct_key_count_is_exact_without_shuffling_every_key(spark):
    dates = [
        *months("2000-01", 300),
        date(2000, 1, 2),
        date(1, 1, 1),
        date(9999, 12, 31),
        None,
    ]
    readings_df = create_readings_df(
        spark, *[(meter, day, 0) for meter in ("a", "A", "a", None) for day in dates]
    )
    count_df = count_distinct_series_months(
        readings_df.coalesce(2), ["meter"], "month", "keys"
    )
    assert collect_rows(count_df) == [(3 * len(dates),)]
    assert count_shuffled_rows(count_df) < 100
    assert collect_rows(
        count_distinct_series_months(
            create_readings_df(spark), ["meter"], "month", "keys"
        )
    ) == [(0,)]


def test_load_reconciliation_shuffles_only_keys_in_batch_months(spark, long_history):
    before_df = Tables(spark, long_history).fields
    batch_df = before_df.filter(col("production_month") == NEW)
    reconciliation_df = reconcile_load_counts(
        before_df, batch_df, before_df, PRODUCTION_BY_FIELD
    )
    assert collect_rows(
        reconciliation_df, "rows_before", "keys_inserted", "keys_matched"
    ) == [(1000, 0, 10)]
    assert count_shuffled_rows(reconciliation_df) < 200


@pytest.mark.parametrize("name", ["top_fields_recent", "shut_in_detail"])
def test_ranked_view_scans_table_once_when_position_is_not_selected(
    spark, long_history, name
):
    publish_views(spark, long_history, as_of=NEW)
    assert (
        physical_plan(spark.table(name).groupBy("territory").count()).count("FileScan")
        == 1
    )


def test_lazy_positions_are_exact_across_partitions(spark):
    df = spark.range(3000).selectExpr("IF(id < 2990, 0L, 2990L) AS first", "id")
    ranked_df = with_position(df, ["first"], ["id"], lazy=True)
    assert collect_rows(
        ranked_df.groupBy(expr("position = id - first + 1")).count()
    ) == [(True, 3000)]


def test_large_file_records_are_shuffled_in_chunks(spark):
    content = "period,value\n" + "".join(
        f"2020-01,{record_no}\n" for record_no in range(1, 1001)
    )
    records_df = read_records(
        create_df(spark, [(1, content)], file_id="bigint", content="string"),
        SERIES_TEMPLATE,
    )
    assert collect_rows(records_df, "record_no", "value") == [
        (record_no, str(record_no)) for record_no in range(1, 1001)
    ]
    assert count_shuffled_rows(records_df) == 4


def test_only_large_responses_are_repartitioned(spark, tables):
    lengths = (0, 3, tasks.RUN_LENGTH, tasks.RUN_LENGTH + 1)
    responses = [
        response_row([{"period": "2020-01", "value": i + 1} for i in range(length)])
        for length in lengths
    ]
    envelopes_df = parse_envelopes(
        spark.read.parquet(f"{tables(api_responses=responses)}/api_responses.parquet")
    )
    records_df = extract_series_records(envelopes_df, spread=True)
    assert collect_rows(records_df, "response_id", "record_no", "value") == [
        (response_id, i + 1, str(i + 1))
        for response_id, length in enumerate(lengths, 1)
        for i in range(length)
    ]
    assert count_shuffled_rows(records_df) == 2


def test_posexplode_balanced_matches_posexplode(spark, monkeypatch):
    monkeypatch.setattr(tasks, "RUN_LENGTH", 2)
    df = spark.range(7).selectExpr(
        "id", "IF(id < 6, slice(array('a', NULL, 'c', 'd', 'e'), 1, id), NULL) AS items"
    )
    expected_df = df.selectExpr("id", "posexplode(items) AS (place, item)")
    actual_df = tasks.posexplode_balanced(df, "items", "place", "item")
    assert actual_df.dtypes == expected_df.dtypes and collect_rows(
        actual_df
    ) == collect_rows(expected_df)
