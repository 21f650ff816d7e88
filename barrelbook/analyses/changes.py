"""Impact of report lines on a table: constraint violations, upsert previews, revisions and point-in-time totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, explode, expr, lit, when

from barrelbook.operators.cleaning import kept
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.constraints import build_limit_rules, with_rounded_measures
from barrelbook.operators.keyed import full_outer_join, top_per_key
from barrelbook.operators.ordered import with_previous
from barrelbook.operators.tasks import spread
from barrelbook.sources.catalog import PRODUCTION_BY_FIELD, Table
from barrelbook.sources.workspace import materialize

_COMPARED_COLUMNS = (
    "operator",
    "crude_grade",
    "production_kbd",
    "nameplate_kbd",
    "shut_in_reason",
)


def summarize_constraint_violations(screened_df: DataFrame, table: Table) -> DataFrame:
    """Return the count and first ID of the cleaned lines that violate each table constraint, per territory."""
    violation_exprs = [
        when(is_violated, rule)
        for rule, is_violated in build_limit_rules(table).items()
    ]
    valid_df = kept(with_rounded_measures(screened_df, table))
    lines_df = materialize(
        valid_df.select(
            *table.key, "line_id", concat_ws(" ", *violation_exprs).alias("rules")
        )
    )
    limit_violations_df = (
        lines_df.filter("rules <> ''")
        .selectExpr("territory", "line_id", "explode(split(rules, ' ')) AS rule")
        .groupBy("territory", "rule")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    return limit_violations_df.unionByName(_summarize_duplicate_keys(lines_df, table))


def preview_upsert(updates_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Classify each deduplicated line as ``insert``, ``update`` or ``unchanged`` against the field table."""
    key_cols = PRODUCTION_BY_FIELD.key
    changed_columns_sql = ", ".join(
        f"IF(new.{name} <=> old.{name}, NULL, '{name}')" for name in _COMPARED_COLUMNS
    )
    comparison_df = (
        updates_df.alias("new")
        .join(
            fields_df.withColumn("is_stored", lit(True)).alias("old"),
            list(key_cols),
            "left",
        )
        .withColumn(
            "changed_columns",
            expr(f"IF(is_stored, concat_ws(',', {changed_columns_sql}), '')"),
        )
    )
    return comparison_df.selectExpr(
        *key_cols,
        "new.line_id",
        "CASE WHEN is_stored IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END action",
        "changed_columns",
        "old.production_kbd AS old_production_kbd",
        "new.production_kbd AS new_production_kbd",
    )


def summarize_revisions(accepted_df: DataFrame) -> DataFrame:
    """Return the count and size of production changes between consecutive accepted lines, per revised field-month."""
    key_cols = PRODUCTION_BY_FIELD.key
    lines_df = accepted_df.select(*key_cols, "line_id", "production_kbd")
    deltas_df = with_previous(
        lines_df, key_cols, ["line_id"], "production_kbd"
    ).selectExpr(
        "*", "CAST(production_kbd - previous_production_kbd AS decimal(10,3)) AS step"
    )
    summary_df = deltas_df.groupBy(*key_cols).agg(
        count("*").alias("line_count"),
        expr("count_if(step <> 0) AS revision_count"),
        expr("min_by(production_kbd, line_id) AS first_kbd"),
        expr("max_by(production_kbd, line_id) AS last_kbd"),
        expr("max_by(step, struct(abs(step), ~line_id)) AS largest_step_kbd"),
    )
    return summary_df.filter("revision_count > 0")


def compute_totals_as_of(
    accepted_df: DataFrame, fields_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute monthly field totals as if only the lines received before each as-of date had been loaded.

    Deltas from the latest lines as of each date are added to the stored totals, so one pass covers all dates.
    """
    key_cols, as_of_dates = list(PRODUCTION_BY_FIELD.key), sorted(set(as_of_dates))
    map_entries = [
        f"DATE '{as_of}', max_by(production_kbd, line_id) FILTER (WHERE to_date(received_at) < DATE '{as_of}')"
        for as_of in as_of_dates
    ]
    # Materialize so that the count below doesn't cause the lines to be cleaned twice.
    reported_df = materialize(
        accepted_df.groupBy(*key_cols).agg(
            expr(f"map({', '.join(map_entries)}) AS winners")
        )
    )
    stored_df = fields_df.selectExpr(
        *key_cols, "production_kbd AS stored_kbd", "true AS is_stored"
    )
    row_count = fields_df.count() + reported_df.count() * len(as_of_dates)
    deltas_df = (
        spread(reported_df, key_cols, row_count)
        .join(spread(stored_df, key_cols, row_count), key_cols, "left")
        .selectExpr("*", "explode(winners) AS (as_of, reported_kbd)")
        .filter("reported_kbd IS NOT NULL")
        .selectExpr(
            "*",
            "IF(is_stored, 0, 1) AS fields",
            "1 AS reported",
            "reported_kbd - coalesce(stored_kbd, 0) kbd",
        )
    )
    stored_totals_df = (
        fields_df.groupBy("territory", "production_month")
        .agg(count("*").alias("fields"), F.sum("production_kbd").alias("kbd"))
        .withColumn("as_of", explode(lit(as_of_dates)))
    )
    return (
        union_by_name([deltas_df, stored_totals_df])
        .groupBy("as_of", "territory", "production_month")
        .agg(
            F.sum("fields").alias("field_count"),
            expr("coalesce(sum(reported), 0) AS reported_count"),
            expr("CAST(sum(kbd) AS decimal(20,3)) AS total_production_kbd"),
        )
    )


def _summarize_duplicate_keys(lines_df: DataFrame, table: Table) -> DataFrame:
    """Count duplicates per territory (lines minus distinct keys) and find the earliest second occurrence of a key."""
    first_two_by_territory = top_per_key(lines_df, table.key, ["line_id"], 2).groupBy(
        "territory"
    )
    key_stats_df = first_two_by_territory.agg(
        expr("count_if(position = 1) AS keys"),
        expr("min(IF(position = 2, line_id, NULL)) AS first_line_id"),
    )
    counts_df = full_outer_join(
        [lines_df.groupBy("territory").count(), key_stats_df], ["territory"]
    ).filter("count > keys")
    return counts_df.selectExpr(
        "territory",
        "'repeated_key' AS rule",
        "count - keys AS line_count",
        "first_line_id",
    )
