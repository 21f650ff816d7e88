"""Control totals for verifying table contents and reconciling loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lag, lit, year

from barrelbook.operators.columns import row_hash, union_by_name
from barrelbook.operators.keyed import full_outer_join
from barrelbook.operators.series import count_distinct_series_months, month_order_window
from barrelbook.operators.tasks import spread
from barrelbook.sources.catalog import SHUT_IN_TOTALS, Table


def summarize_table(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with the table's row count, series count, month range and total shut-in."""
    shut_in_total_sql = "sum(shut_in_kbd)" if "shut_in_kbd" in table.columns else "NULL"
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        f"count(DISTINCT {table.series}) AS series_count",
        f"min({table.month}) AS first_month",
        f"max({table.month}) AS last_month",
        f"CAST({shut_in_total_sql} AS decimal(24,3)) AS shut_in_total",
    )


def find_missing_months(df: DataFrame, table: Table) -> DataFrame:
    """Return the ranges of missing months within each series. Assumes one row per series and month."""
    previous_month = lag(table.month).over(
        month_order_window([table.series], table.month)
    )
    gaps_df = df.withColumn("month_before", previous_month).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.series} AS series_key",
        "add_months(month_before, 1) AS gap_start",
        f"add_months({table.month}, -1) AS gap_end",
        f"int(months_between({table.month}, month_before)) - 1 AS months",
    )
    return gaps_df.filter("gap_start <= gap_end")


def count_load_records(
    screened_df: DataFrame, accepted_df: DataFrame, table: Table
) -> DataFrame:
    """Return one row with a load's received and rejected line counts and the row count of its merge batch."""
    line_counts_df = screened_df.selectExpr(
        "count(*) AS lines_received", "count(reject_reason) AS lines_rejected"
    )
    return full_outer_join([line_counts_df, _count_batch_rows(accepted_df, table)], [])


def compute_content_checksum(df: DataFrame) -> str:
    """Return a string with the row count and an order-independent checksum of all rows."""
    row_count, checksum = df.select(
        count("*"), F.sum(row_hash(df).cast("decimal(28,0)"))
    ).first()
    return f"{row_count} rows, checksum {checksum or 0}"


def reconcile_load_counts(
    before_df: DataFrame, accepted_df: DataFrame, after_df: DataFrame, table: Table
) -> DataFrame:
    """Return one row with the row counts before and after a load, and the counts of inserted and matched keys.

    Keys are looked up in the pre-load table independently of the merge, so the counts reconcile only if the merge
    was correct. Only stored keys in the batch's months can match, so the rest are filtered out before the shuffle.
    """
    key_cols = list(table.key)
    batch_months_df = broadcast(accepted_df.select(table.month).distinct())
    key_dfs = [
        accepted_df.select(*key_cols).distinct().withColumn("stored", lit(False)),
        before_df.select(*key_cols)
        .dropna()
        .join(batch_months_df, table.month, "semi")
        .withColumn("stored", lit(True)),
    ]
    key_matches_df = (
        spread(
            union_by_name(key_dfs),
            table.series_key,
            accepted_df.count() + before_df.count(),
        )
        .groupBy(*key_cols)
        .agg(expr("count_if(stored) AS known"), expr("bool_or(NOT stored) AS in_batch"))
        .filter("in_batch")
    )
    count_dfs = [
        before_df.selectExpr("count(*) AS rows_before"),
        key_matches_df.selectExpr(
            "count_if(known = 0) AS keys_inserted",
            "coalesce(sum(known), 0) AS keys_matched",
        ),
        after_df.selectExpr("count(*) AS rows_after", _measure_total_sql(table)),
    ]
    return full_outer_join(count_dfs, []).selectExpr(
        f"'{table.name}' AS table_name", "*"
    )


def compute_yearly_control_totals(
    df: DataFrame, table: Table, loaded_at: datetime
) -> DataFrame:
    """Return yearly counts of all rows, loaded rows and rows created at ``loaded_at``, plus the measure total."""
    return df.groupBy(
        lit(table.name).alias("table_name"), year(table.month).alias("year")
    ).agg(
        count("*").alias("row_count"),
        expr(f"count_if(source = '{table.source}') AS loaded_rows"),
        expr(
            f"count_if(created_at = TIMESTAMP_NTZ '{loaded_at.isoformat()}') AS new_rows"
        ),
        expr(_measure_total_sql(table)),
    )


def find_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the monthly shut-in totals that were added, removed or restated between two snapshots."""
    key_cols = list(SHUT_IN_TOTALS.key)
    values_sql = ", ".join(
        name for name in SHUT_IN_TOTALS.columns if name not in key_cols
    )
    old_df = before_df.selectExpr(*key_cols, f"struct({values_sql}) AS old")
    new_df = after_df.selectExpr(*key_cols, f"struct({values_sql}) AS new")
    changed_df = old_df.join(new_df, key_cols, "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changed_df.selectExpr(
        *key_cols,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'restated' END AS change",
        "old.total_shutin_kbd AS old_shutin_kbd",
        "new.*",
    )


def _count_batch_rows(accepted_df: DataFrame, table: Table) -> DataFrame:
    return count_distinct_series_months(
        accepted_df.dropna(subset=list(table.key)),
        table.series_key,
        table.month,
        "batch_rows",
    )


def _measure_total_sql(table: Table) -> str:
    return f"CAST(sum({table.measure}) AS decimal(24,3)) AS measure_total"
