"""Tests that large tables are shuffled as little as possible and that partition counts scale with row counts."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, desc, lit, spark_partition_id

from barrelbook.analyses.controls import reconcile_load_counts
from barrelbook.jobs import DATED_JOBS
from barrelbook.operators import tasks
from barrelbook.operators.keyed import merge
from barrelbook.sources.catalog import PRODUCTION_BY_FIELD
from barrelbook.sources.inputs import Tables
from tests.support import (
    assert_matches_statement,
    field_row,
    create_df,
    months,
    national_row,
    physical_plan,
    price_row,
    quota_row,
    collect_rows,
)


@pytest.fixture
def field_table_writes(monkeypatch) -> list[str]:
    """Capture the physical plan of each write to a production_by_field data directory."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path, **options):
        if "/production_by_field/data-" in path:
            plans.append(physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.fixture
def twenty_tasks_of_rows(tables, monkeypatch) -> str:
    """Return an input directory whose field and national tables each have enough rows for 20 tasks."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 30)
    periods = months("2022-01", 20)
    territories = [f"T{i}" for i in range(30)]
    records = [
        (period, 100 + 7 * i % 11, name)
        for name in territories
        for i, period in enumerate(periods)
    ]
    return tables(
        production_by_field=[
            field_row(period, "Alder", kbd, 120 if kbd % 2 else None, territory=name)
            for period, kbd, name in records
        ],
        national_production=[
            national_row(period, kbd, territory=name) for period, kbd, name in records
        ],
        production_quotas=[
            quota_row(period, 100, 90, territory="T0") for period in periods
        ],
        spot_prices=[price_row(period, 50 + period.month) for period in periods],
        field_lines=[
            field_row("2022-01", name, "5", "9", territory="T0")
            for name in ("Alder", "Birch")
        ],
    )


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange .*", plan)


def get_min_shuffle_partitions(df, *key: str) -> int:
    """Return the minimum partition count among the shuffles that hash-partition on exactly this key."""
    key_pattern = "".join(rf"{name}#\d+, " for name in key)
    return min(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key_pattern}(\d+)\)", physical_plan(df)
            ),
        )
    )


@pytest.mark.parametrize("row_count", [0, 10**6, 10**8, 10**11])
def test_estimate_task_count_limits_rows_per_task(spark, row_count):
    assert (
        row_count / tasks.estimate_task_count(spark, row_count)
        <= tasks.MAX_ROWS_PER_TASK
    )


def test_yearly_shuffle_splits_large_year_evenly_and_keeps_small_year_in_one_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1_000)
    month_expr = "CASE WHEN id < 500 THEN DATE '2020-01-01' WHEN id > 500 THEN DATE '2021-01-01' END AS month"
    df = spark.range(20_000).selectExpr("id", month_expr)
    counts_df = (
        tasks.build_yearly_shuffle([df], "month", ["id"])(df)
        .groupBy("month", spark_partition_id())
        .count()
    )
    sizes = collect_rows(counts_df, "month", "count")
    assert sizes[:2] == [(None, 1), (date(2020, 1, 1), 500)]
    assert (
        sum(size for _, size in sizes) == 20_000
        and max(size for _, size in sizes) < 1_200
    )


@pytest.mark.parametrize("newest_by", [None, "line"])
def test_single_shuffle_merge_matches_join_based_merge(spark, newest_by):
    schema = {"key": "string", "figure": "int", "line": "int", "created": "int"}
    old = [
        ("a", 1, 5, None),
        ("b", 2, 5, 0),
        ("c", 3, None, 0),
        ("d", 4, 1, 0),
        ("d", 5, 9, 1),
        (None, 6, 1, 0),
    ]
    new = [
        ("a", None, 5, 7),
        ("b", 8, 4, 7),
        ("c", 9, 1, 7),
        ("d", 10, 2, 7),
        ("f", 11, 1, 7),
        (None, 12, 2, 7),
    ]
    dfs = create_df(spark, [*old, ("e", 7, 1, 0), ("e", 7, 1, 0)], **schema), create_df(
        spark, new, **schema
    )
    run_merge = partial(merge, *dfs, ["key"], keep=["created"], newest_by=newest_by)
    single_shuffle_df = run_merge(shuffle=partial(tasks.spread, key=["key"]))
    assert len(find_shuffles(physical_plan(single_shuffle_df))) == 1
    assert collect_rows(single_shuffle_df) == collect_rows(run_merge())


def test_stream_field_load_writes_without_shuffle_and_reads_without_join(
    spark, sample_dir, field_table_writes
):
    plan = physical_plan(DATED_JOBS["stream_field_load"](spark, sample_dir))
    assert [find_shuffles(write_plan) for write_plan in field_table_writes] == [[]]
    assert plan.count("FileScan") == 2 and "Join" not in plan


def test_reconcile_load_counts_scales_shuffle_partitions(spark, twenty_tasks_of_rows):
    before_df = Tables(spark, twenty_tasks_of_rows).fields
    matched_df = before_df.filter("territory = 'T0'")
    new_df = matched_df.filter("year(production_month) = 2022").withColumn(
        "field_name", lit("Birch")
    )
    result = reconcile_load_counts(
        before_df,
        matched_df.union(matched_df).union(new_df),
        before_df.union(new_df),
        PRODUCTION_BY_FIELD,
    )
    assert get_min_shuffle_partitions(result, "territory", "field_name") >= 20
    assert collect_rows(
        result, "rows_before", "keys_inserted", "keys_matched", "rows_after"
    ) == [(600, 12, 20, 612)]


def test_field_totals_as_of_scales_shuffle_partitions(spark, twenty_tasks_of_rows):
    result = DATED_JOBS["field_totals_as_of"](spark, twenty_tasks_of_rows)
    assert (
        get_min_shuffle_partitions(
            result, "territory", "production_month", "field_name"
        )
        >= 20
    )
    assert assert_matches_statement(result, "field_totals_as_of", twenty_tasks_of_rows)


def test_publish_dashboard_scales_shuffle_partitions(spark, twenty_tasks_of_rows):
    result = DATED_JOBS["publish_dashboard"](spark, twenty_tasks_of_rows)
    assert get_min_shuffle_partitions(result, "territory") >= 20
    assert get_min_shuffle_partitions(result, "territory", "quota_month") >= 20
    assert get_min_shuffle_partitions(result, "territory", "month") >= 20
    assert assert_matches_statement(result, "publish_dashboard", twenty_tasks_of_rows)


def test_load_shuffles_and_sorts_existing_rows_once(
    spark, twenty_tasks_of_rows, field_table_writes
):
    result = DATED_JOBS["load_field_production"](spark, twenty_tasks_of_rows)
    [plan] = field_table_writes
    merge_plan, _ = plan.split("Union")
    assert (
        plan.count("FileScan"),
        len(find_shuffles(merge_plan)),
        merge_plan.count("Sort "),
    ) == (2, 1, 1)
    assert assert_matches_statement(
        result, "load_field_production", twenty_tasks_of_rows
    )


def test_check_stored_tables_scales_shuffle_partitions(spark, twenty_tasks_of_rows):
    result = DATED_JOBS["check_stored_tables"](spark, twenty_tasks_of_rows)
    assert (
        get_min_shuffle_partitions(
            result, "territory", "production_month", "field_name"
        )
        >= 20
    )
    assert assert_matches_statement(result, "check_stored_tables", twenty_tasks_of_rows)


def test_field_price_rolling_scales_shuffle_partitions(spark, twenty_tasks_of_rows):
    result = DATED_JOBS["field_price_rolling"](spark, twenty_tasks_of_rows)
    assert get_min_shuffle_partitions(result, "territory", "field_name") >= 20
    assert assert_matches_statement(result, "field_price_rolling", twenty_tasks_of_rows)


def test_complete_field_panel_scales_shuffle_partitions(spark, twenty_tasks_of_rows):
    result = DATED_JOBS["complete_field_panel"](spark, twenty_tasks_of_rows)
    assert get_min_shuffle_partitions(result, "territory", "field_name") >= 20
    assert assert_matches_statement(
        result, "complete_field_panel", twenty_tasks_of_rows
    )


def test_estimate_unrated_shut_in_scales_shuffle_partitions(
    spark, twenty_tasks_of_rows
):
    result = DATED_JOBS["estimate_unrated_shut_in"](spark, twenty_tasks_of_rows)
    assert get_min_shuffle_partitions(result, "territory", "field_name") >= 20
    assert assert_matches_statement(
        result, "estimate_unrated_shut_in", twenty_tasks_of_rows
    )


def test_refresh_shut_in_totals_rewrites_field_table_in_one_pass(
    spark, twenty_tasks_of_rows, field_table_writes
):
    result = DATED_JOBS["refresh_shut_in_totals"](spark, twenty_tasks_of_rows)
    [plan] = field_table_writes
    merge_plan, _ = plan.split("Union")
    assert (
        plan.count("FileScan"),
        len(find_shuffles(merge_plan)),
        merge_plan.count("Sort "),
    ) == (2, 1, 1)
    assert assert_matches_statement(
        result, "refresh_shut_in_totals", twenty_tasks_of_rows
    )


def test_load_deduplicates_and_merges_in_one_shuffle(
    spark, twenty_tasks_of_rows, field_table_writes
):
    DATED_JOBS["load_field_production"](spark, twenty_tasks_of_rows)
    [plan] = field_table_writes
    assert (len(find_shuffles(plan)), plan.count("Sort ")) == (1, 1)


def test_load_partially_deduplicates_hot_key_before_merge(
    spark, tables, monkeypatch, field_table_writes
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 30)
    lines = [field_row("2022-01", "Alder", str(kbd)) for kbd in range(40)]
    assert collect_rows(
        DATED_JOBS["load_field_production"](spark, tables(field_lines=lines)),
        "production_kbd",
    ) == [(39,)]
    [plan] = field_table_writes
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("shuffle", [None, partial(tasks.spread, key=["key"])])
def test_merge_selects_entire_preferred_row_per_key(spark, shuffle):
    schema = {"key": "string", "figure": "int", "created": "int"}
    old = [("a", 1, None), ("b", 2, 0), ("b", 3, 1), ("c", 4, 0), (None, 5, 0)]
    new = [
        (key, value, line, line)
        for key in ("a", "b", "d", None)
        for value, line in [(6, 8), (None, 9), (7, 7)]
    ]
    dfs = create_df(spark, old, **schema), create_df(spark, new, **schema, line="int")
    assert collect_rows(
        merge(*dfs, ["key"], keep=["created"], shuffle=shuffle, prefer=[desc("line")])
    ) == [
        (None, None, 9),
        (None, 5, 0),
        ("a", None, None),
        ("b", None, 0),
        ("b", None, 1),
        ("c", 4, 0),
        ("d", None, 9),
    ]


def test_yearly_shuffle_splits_only_skewed_territory_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1_000)
    territory_expr = "IF(id < 10000, id div 20, -1) AS territory"
    df = spark.range(20_000).selectExpr(
        territory_expr, "id AS field", "DATE '2021-01-01' AS month"
    )
    shuffled_df = tasks.build_yearly_shuffle([df], "month", ["territory", "field"])(df)
    task_counts_df = shuffled_df.groupBy("territory").agg(
        count_distinct("_task").alias("writers")
    )
    assert collect_rows(task_counts_df.filter("writers > 1"), "territory") == [(-1,)]
    sizes = [
        size
        for (size,) in collect_rows(
            shuffled_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 20_000 and max(sizes) < 1_500


def test_initial_shut_in_totals_are_aggregated_and_written_in_one_shuffle(
    spark, twenty_tasks_of_rows, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path, **options):
        if "/shut_in_totals/data-" in path:
            plans.append(physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    DATED_JOBS["refresh_shut_in_totals"](spark, twenty_tasks_of_rows)
    assert len(find_shuffles(plans[0])) == 1
