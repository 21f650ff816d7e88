"""Test physical plan properties that affect performance on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from barrelbook.jobs import DATED_JOBS
from barrelbook.operators.cleaning import kept
from barrelbook.operators.constraints import loadable_field_lines
from barrelbook.operators.keyed import join_aggregates, merge
from barrelbook.operators.similarity import find_nearest_names
from tests.support import create_df, physical_plan, settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        yield lambda name: physical_plan(DATED_JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "monthly_production_price",
        "national_shut_in_monthly",
        "price_production_rolling",
        "reporting_gaps",
        "complete_field_panel",
        "field_yoy_change",
        "field_price_rolling",
        "shut_in_episodes",
        "operator_tenures",
        "field_decline_and_recovery",
        "production_outliers",
        "quota_breach_streaks",
        "seasonally_adjusted_production",
        "price_elasticity",
    ],
)
def test_series_analyses_shuffle_once_and_avoid_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert not re.search("SinglePartition|Python|Pandas|NestedLoop|Cartesian", plan)


def test_top_ten_fields_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of("top_ten_fields")
    assert "GreaterThanOrEqual(production_month,2025-05-01)" in plan
    assert "shut_in_reason" not in plan


def test_only_benchmark_series_is_broadcast(spark, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        _, broadcast_plan = plan_of("monthly_production_price").split(
            "BroadcastExchange"
        )
    assert "EqualTo(series_id,MARKER)" in broadcast_plan


@pytest.mark.parametrize(
    "name",
    ["top_ten_fields", "shut_in_leaderboard", "preview_field_load", "series_summary"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_find_nearest_names_does_not_broadcast(spark):
    names_df = create_df(spark, [("T", "Alder")], territory="string", name="string")
    assert "Broadcast" not in physical_plan(
        find_nearest_names(names_df, names_df, "territory", "name", 2)
    )


def test_cleaning_avoids_shuffle_and_parses_each_value_once(spark, sample_dir):
    plan = physical_plan(
        kept(
            loadable_field_lines(
                spark.read.parquet(f"{sample_dir}/field_lines.parquet")
            )
        )
    )
    assert "Exchange" not in plan
    assert plan.count("MMM-yyyy") == 1 and plan.count("initcap") == 3


@pytest.mark.parametrize(
    "name",
    [
        "top_fields_recent",
        "shut_in_detail",
        "field_output_shares",
        "allocate_quota_to_fields",
        "field_report_revisions",
    ],
)
def test_ranking_plans_are_size_independent_and_read_only_materialized_data(
    spark, sample_dir, larger_sample_dir, name
):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        result_dfs = [
            DATED_JOBS[name](spark, data_dir)
            for data_dir in (sample_dir, larger_sample_dir)
        ]
        small_plan_nodes, large_plan_nodes = [
            re.findall(r"^[ :+-]*(\w+)", physical_plan(df), re.MULTILINE)
            for df in result_dfs
        ]
    assert small_plan_nodes == large_plan_nodes and "_slice" in physical_plan(
        result_dfs[0]
    )
    assert all("/scratch-" in path for path in result_dfs[1].inputFiles())


def test_join_aggregates_uses_skew_join_for_hot_key(spark):
    skew_join_conf = NO_AUTOMATIC_BROADCAST | {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 > 0, 0, id % 1000) AS key"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_aggregates(
            skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 100_000
        assert "skew=true" in physical_plan(joined_df)


def test_merging_small_batch_does_not_shuffle_stored_rows(spark):
    stored_df = spark.range(10**10).selectExpr(
        "id", "string(id) AS stored_figure", "id AS created"
    )
    batch_df = create_df(
        spark, [(1, "new", 2)], id="bigint", stored_figure="string", created="bigint"
    )
    plan_above_scan, _ = physical_plan(
        merge(stored_df, batch_df, ["id"], keep=["created"])
    ).split("Range", 1)
    assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan
