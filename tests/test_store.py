"""Test versioned table storage and scratch space."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from barrelbook.concurrency import run_concurrently
from barrelbook.sources import store
from barrelbook.sources.catalog import Table
from barrelbook.sources.store import StoredTable
from barrelbook.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_space,
    get_checkpoint_folder,
)
from tests.support import create_df, month, collect_rows

READINGS_TABLE = Table(
    "readings",
    {"meter": "string", "month": "date", "figure": "int"},
    ("meter", "month"),
    "month",
)
OLD, NEW = month("2020-01"), month("2021-01")


def create_readings_df(spark, *rows):
    return create_df(spark, list(rows), **READINGS_TABLE.columns)


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, str(tmp_path), READINGS_TABLE)
    table.replace(
        create_readings_df(spark, ("a", OLD, 1), ("a", NEW, 2), ("b", NEW, 3))
    )
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = StoredTable(spark, str(tmp_path), READINGS_TABLE).read()
    assert df.dtypes == list(READINGS_TABLE.columns.items())
    assert df.isEmpty()


@pytest.mark.parametrize(
    "write",
    [
        StoredTable.upsert,
        StoredTable.upsert_small,
        partial(StoredTable.replace, months=[NEW]),
    ],
)
def test_first_write_persists_all_seed_rows(spark, tmp_path, write):
    seeded_table = StoredTable(
        spark, str(tmp_path), READINGS_TABLE, create_readings_df(spark, ("a", OLD, 1))
    )
    assert collect_rows(seeded_table.read()) == [("a", OLD, 1)]
    write(seeded_table, create_readings_df(spark, ("a", NEW, 2)))
    assert collect_rows(StoredTable(spark, str(tmp_path), READINGS_TABLE).read()) == [
        ("a", OLD, 1),
        ("a", NEW, 2),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, stored, tmp_path):
    folders_before = stored.version().folders
    snapshot_df = stored.read()
    stored.upsert(create_readings_df(spark, ("a", NEW, None)))
    folders_after = stored.version().folders
    assert collect_rows(stored.read()) == [
        ("a", OLD, 1),
        ("a", NEW, None),
        ("b", NEW, 3),
    ]
    assert (
        folders_after[str(OLD)] == folders_before[str(OLD)]
        and folders_after[str(NEW)] != folders_before[str(NEW)]
    )
    assert stored.unused_folders() == [f"{tmp_path}/{folders_before[str(NEW)]}"]
    assert collect_rows(snapshot_df, "figure") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("newest_by", [None, "figure"])
def test_small_upserts_are_consistent_before_and_after_compaction(
    spark, tmp_path, monkeypatch, newest_by
):
    monkeypatch.setattr(store, "MAX_PENDING", 2)
    table = replace(
        READINGS_TABLE,
        columns={**READINGS_TABLE.columns, "created_at": "int"},
        newest_by=newest_by,
    )
    stored = StoredTable(spark, str(tmp_path), table)
    rng = Random(1)
    expected = {}
    keys = [(meter, period) for meter in "abc" for period in (OLD, NEW)]
    for step, pending_count in enumerate([1, 2, 0, 1, 2]):
        batch = [(*key, rng.randrange(5), step) for key in rng.sample(keys, 3)]
        for meter, period, value, _ in batch:
            stored_value, created_at = expected.get((meter, period), (0, step))
            expected[meter, period] = (
                max(stored_value, value) if newest_by else value,
                created_at,
            )
        stored.upsert_small(create_df(spark, batch, **table.columns))
        assert len(stored.version().pending) == pending_count
        assert {row[:2]: row[2:] for row in collect_rows(stored.read())} == expected
    filtered_df = stored.read([NEW]).filter("meter = 'a'")
    assert collect_rows(filtered_df) == [("a", NEW, *expected["a", NEW])]

    stored.upsert(create_df(spark, [("d", NEW, 1, 9)], **table.columns))
    assert not stored.version().pending
    assert {row[:2]: row[2:] for row in collect_rows(stored.read())} == expected | {
        ("d", NEW): (1, 9)
    }


def test_replace_with_empty_df_clears_partition(spark, stored):
    stored.replace(create_readings_df(spark), [NEW])
    assert collect_rows(stored.read()) == [("a", OLD, 1)]


def test_replace_month_preserves_other_months_and_pending_batches(spark, stored):
    june = month("2021-06")
    stored.upsert_small(create_readings_df(spark, ("a", june, 4), ("c", OLD, 5)))
    stored.replace(create_readings_df(spark, ("d", june, 6)), [june])
    assert collect_rows(stored.read(), "figure") == [(1,), (2,), (3,), (5,), (6,)]


def test_tombstones_hide_rows_before_and_after_compaction(spark, tmp_path):
    stored = StoredTable(
        spark, str(tmp_path), replace(READINGS_TABLE, withdrawn="figure = 0")
    )
    stored.replace(create_readings_df(spark, ("a", OLD, 1), ("b", OLD, None)))
    stored.upsert_small(create_readings_df(spark, ("a", OLD, 0)))
    assert collect_rows(stored.read(), "meter") == [("b",)]
    stored.upsert(create_readings_df(spark, ("c", NEW, 1)))
    assert collect_rows(stored.read(), "meter") == [("b",), ("c",)]


def test_legacy_year_partitions_are_read_and_migrated(spark, stored, tmp_path):
    create_readings_df(spark, ("z", OLD, 9)).write.parquet(
        str(tmp_path / "data-old" / "year=2020")
    )
    stored.publish(store.Version(2, {"2020": "data-old/year=2020"}))
    assert collect_rows(stored.read([OLD])) == [("z", OLD, 9)]
    stored.upsert(create_readings_df(spark, ("z", OLD, 8)))
    assert collect_rows(stored.read()) == [("z", OLD, 8)] and list(
        stored.version().folders
    ) == [str(OLD)]


def test_failed_write_leaves_table_unchanged(spark, stored):
    rows_before = collect_rows(stored.read())
    batch_df = materialize(create_readings_df(spark, ("a", OLD, 7), ("c", NEW, 8)))
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        stored.upsert(
            batch_df.withColumn(
                "figure", expr("IF(figure = 8, raise_error('disk on fire'), figure)")
            )
        )
    assert collect_rows(stored.read()) == rows_before


def test_only_first_of_two_conflicting_writes_is_published(spark, stored):
    first_version, second_version = (
        stored.stage_upsert(create_readings_df(spark, ("c", NEW, value)))
        for value in (8, 9)
    )
    assert stored.read().count() == 3
    stored.publish(first_version)
    with pytest.raises(FileExistsError):
        stored.publish(second_version)
    assert collect_rows(stored.read().filter("meter = 'c'")) == [("c", NEW, 8)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    assert run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]


def test_scratch_space_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as scratch_dir:
        assert materialize(spark.range(3), scratch_dir).count() == 3
        assert len(scratch_dir.names()) == 1
        raise ZeroDivisionError
    assert not scratch_dir.has("")


def test_materialize_with_small_row_groups_returns_multiple_partitions(spark):
    single_partition_df = spark.range(20_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS text"
    )
    materialized_df = materialize(single_partition_df, row_group_bytes=2**16)
    assert len(materialized_df.inputFiles()) == 1 and materialized_df.count() == 20_000
    assert materialized_df.selectExpr("spark_partition_id()").distinct().count() > 1
