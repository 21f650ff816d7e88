"""Validation of a table's length, precision, not-null and uniqueness constraints before writing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barrelbook.errors import ConstraintError
from barrelbook.operators.cleaning import (
    apply_reject_rules,
    round_measure,
    screen_field_lines,
    screen_quota_lines,
    screen_series_lines,
)
from barrelbook.operators.keyed import full_outer_join
from barrelbook.operators.series import count_distinct_series_months
from barrelbook.operators.tasks import spread
from barrelbook.sources.catalog import (
    PRODUCTION_BY_FIELD,
    PRODUCTION_QUOTAS,
    SERIES_FEEDS,
    SeriesFeed,
    Table,
)


def with_rounded_measures(screened_df: DataFrame, table: Table) -> DataFrame:
    """Add ``rounded_<measure>`` in the table's column type for each reported measure, or null on overflow."""
    return screened_df.withColumns(
        {
            f"rounded_{name}": round_measure(name, table.columns[name])
            for name in _reported_measures(table)
        }
    )


def build_limit_rules(table: Table) -> dict[str, Column]:
    """Map each length and overflow rule to its violation condition on the output of ``with_rounded_measures``."""
    length_rules = {
        f"{name}_length": f"length({name}) > {limit}"
        for name, limit in table.max_lengths.items()
    }
    overflow_rules = {
        f"{name.removesuffix('_kbd')}_overflow": f"{name} IS NOT NULL AND rounded_{name} IS NULL"
        for name in _reported_measures(table)
    }
    return {
        rule: F.expr(condition)
        for rule, condition in (length_rules | overflow_rules).items()
    }


def enforce_table_limits(screened_df: DataFrame, table: Table) -> DataFrame:
    """Round measures to the table's column types, and reject lines that exceed a length or precision limit."""
    measures = _reported_measures(table)
    validated_df = apply_reject_rules(
        with_rounded_measures(screened_df, table), build_limit_rules(table)
    )
    return validated_df.drop(*measures, *table.derived).withColumnsRenamed(
        {f"rounded_{name}": name for name in measures}
    )


def round_series_values(screened_df: DataFrame) -> DataFrame:
    """Round ``value`` to the type used by both series tables. Values within a feed's bounds never overflow."""
    return screened_df.withColumn("value", round_measure("value", "decimal(10,2)"))


def loadable_field_lines(lines: DataFrame) -> DataFrame:
    """Clean and round field lines for loading, and validate them against the field table's limits."""
    return enforce_table_limits(screen_field_lines(lines), PRODUCTION_BY_FIELD)


def loadable_quota_lines(lines: DataFrame) -> DataFrame:
    """Clean and round quota lines for loading, and validate them against the quota table's limits."""
    return enforce_table_limits(screen_quota_lines(lines), PRODUCTION_QUOTAS)


def loadable_series_lines(
    lines: DataFrame, feeds: Sequence[SeriesFeed] = SERIES_FEEDS
) -> DataFrame:
    """Validate and round series lines for loading."""
    return round_series_values(screen_series_lines(lines, feeds))


def raise_on_limit_violations(validated_df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` if any line was rejected for exceeding one of the table's limits."""
    violations_df = validated_df.filter(
        col("reject_reason").isin(list(build_limit_rules(table)))
    )
    _raise_on_violations(
        table, dict(violations_df.groupBy("reject_reason").count().collect())
    )


def count_violations_by_rule(rows: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each not-null, uniqueness, length and date ``rule`` of the table."""
    null_rules = _null_rules(table)
    rules = {"mid_month_date": f"count_if(day({table.month}) > 1)"}
    rules |= {
        f"{name}_length": f"count_if(length({name}) > {limit})"
        for name, limit in table.max_lengths.items()
    }
    key_count_df = (
        spread(rows.select(*table.key), table.key)
        .distinct()
        .selectExpr("count(*) AS keys")
    )
    return (
        _count_violations(rows, key_count_df, null_rules | rules)
        .unpivot(
            "row_count",
            [*null_rules, "repeated_key", *rules],
            "rule",
            "violation_count",
        )
        .selectExpr(
            f"'{table.name}' AS table_name", "rule", "row_count", "violation_count"
        )
    )


def refuse_null_or_repeated(rows: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` on duplicate keys or nulls in a non-nullable column."""
    key_count_df = count_distinct_series_months(
        rows, table.series_key, table.month, "keys"
    )
    _raise_on_violations(
        table,
        _count_violations(rows, key_count_df, _null_rules(table))
        .drop("row_count")
        .first()
        .asDict(),
    )


def _null_rules(table: Table) -> dict[str, str]:
    return {
        f"null_{name}": f"count_if({name} IS NULL)"
        for name in (*table.key, *table.not_null)
    }


def _count_violations(
    rows: DataFrame, key_count_df: DataFrame, count_exprs: dict[str, str]
) -> DataFrame:
    """Return one row with the given SQL aggregates, ``row_count`` and ``repeated_key`` (rows minus distinct keys)."""
    totals_df = rows.selectExpr(
        "count(*) AS row_count",
        *[f"{expr} AS {name}" for name, expr in count_exprs.items()],
    )
    return full_outer_join([totals_df, key_count_df], []).selectExpr(
        *totals_df.columns, "row_count - keys AS repeated_key"
    )


def _raise_on_violations(table: Table, violation_counts: dict[str, int]) -> None:
    violations = ", ".join(
        f"{rule} ({count})" for rule, count in sorted(violation_counts.items()) if count
    )
    if violations:
        raise ConstraintError(f"Rows break the rules of {table.name}: {violations}")


def _reported_measures(table: Table) -> list[str]:
    return [
        name
        for name, sql_type in table.columns.items()
        if "decimal" in sql_type and name not in table.derived
    ]
