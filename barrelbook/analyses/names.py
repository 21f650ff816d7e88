"""Entity resolution for field names and the firms that make up operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    split,
    transform,
)

from barrelbook.functions.text import blank_to_null, title_case
from barrelbook.operators.columns import with_column_no_pushdown
from barrelbook.operators.components import connected_components
from barrelbook.operators.keyed import join_aggregates, full_outer_join
from barrelbook.operators.similarity import find_nearest_names, build_one_edit_edges
from barrelbook.sources.catalog import FIELD_KEY
from barrelbook.sources.workspace import materialize

MAX_EDIT_DISTANCE = 2


def count_spellings(lines: DataFrame) -> DataFrame:
    """Count lines per territory and non-blank raw ``spelling``, adding the normalized ``field_name``."""
    counts = lines.groupBy("territory", col("field_name").alias("spelling")).agg(
        count("*").alias("line_count")
    )
    stripped = counts.withColumn("field_name", blank_to_null("spelling"))
    return with_column_no_pushdown(
        stripped, "field_name", title_case(col("field_name"))
    ).filter("field_name IS NOT NULL")


def count_reported_names(lines: DataFrame) -> DataFrame:
    """Count lines per territory and normalized field name."""
    return (
        count_spellings(lines)
        .groupBy(*FIELD_KEY)
        .agg(F.sum("line_count").alias("line_count"))
    )


def find_spelling_variants(lines: DataFrame) -> DataFrame:
    """Find fields with multiple spellings within a territory, along with the most frequent spelling."""
    per_field = count_spellings(lines).groupBy(*FIELD_KEY)
    return per_field.agg(
        count("*").alias("spelling_count"),
        F.sum("line_count").alias("line_count"),
        expr("min_by(spelling, struct(-line_count, spelling)) AS commonest_spelling"),
        F.max("line_count").alias("commonest_count"),
    ).filter("spelling_count > 1")


def find_unknown_names(
    lines: DataFrame, fields: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find reported names not stored for their territory, with the nearest stored name within ``max_edits``, if any."""
    known_names = materialize(fields.select(*FIELD_KEY).distinct())
    unknown_names = materialize(
        count_reported_names(lines).join(known_names, list(FIELD_KEY), "anti")
    )
    return unknown_names.join(
        find_nearest_names(unknown_names, known_names, *FIELD_KEY, max_edits),
        list(FIELD_KEY),
        "left",
    )


def cluster_spellings(lines: DataFrame) -> DataFrame:
    """Cluster each territory's names transitively at edit distance 1. A cluster's most frequent name is canonical."""
    names = materialize(
        count_reported_names(lines).withColumn("node", monotonically_increasing_id())
    )
    clustered = _with_component(
        names, connected_components(build_one_edit_edges(names, *FIELD_KEY, "node"))
    )
    clusters = clustered.groupBy("component").agg(
        expr("min_by(field_name, struct(-line_count, field_name)) AS canonical_name"),
        count("*").alias("cluster_size"),
    )
    return join_aggregates(clustered, clusters, ["component"]).select(
        *FIELD_KEY, "line_count", "canonical_name", "cluster_size"
    )


def group_joint_ventures(fields: DataFrame) -> DataFrame:
    """Group firms connected through joint ventures, and count distinct fields per firm and per group."""
    field_operators = (
        fields.filter("operator IS NOT NULL").select(*FIELD_KEY, "operator").distinct()
    )
    partners = array_compact(transform(split("operator", "/"), blank_to_null))
    ventures = with_column_no_pushdown(field_operators, "partners", partners)
    field_partners = materialize(
        ventures.selectExpr(
            *FIELD_KEY, "explode(partners) AS node", "get(partners, 0) AS lead"
        )
    )
    components = connected_components(
        field_partners.filter("node <> lead").selectExpr("node AS a", "lead AS b")
    )
    field_count = count_distinct(*FIELD_KEY)
    firms = _with_component(
        field_partners.groupBy("node").agg(field_count.alias("field_count")), components
    )
    group_sizes = firms.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    group_field_counts = (
        _with_component(field_partners, components)
        .groupBy("component")
        .agg(field_count.alias("group_field_count"))
    )
    groups = full_outer_join([group_sizes, group_field_counts], ["component"])
    return join_aggregates(firms, groups, ["component"]).selectExpr(
        "node AS firm", "group_name", "group_size", "field_count", "group_field_count"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component`` ID. An isolated node is its own component."""
    return join_aggregates(df, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
