"""Repartitioning helpers that scale the task count with the row count.

Adaptive query execution only coalesces the partitions of a sort or an aggregate, based on their compressed size.
Monthly rows are several times larger in memory, so such tasks grow with the table until they spill.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, posexplode_outer

from barrelbook.operators.columns import union_by_name

Shuffle = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 250_000

# Above this many partitions, Spark also sorts rows during the shuffle write. Let tasks grow before paying that cost.
UNSORTED_TASKS = 200
MAX_ROWS_PER_TASK = 2_000_000

# A group of series is not split as long as it fills at most this fraction of a task.
GROUP_SHARE = 0.1

# Number of consecutive array elements shuffled together as one chunk.
RUN_LENGTH = 256


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to sort or group ``row_count`` rows in memory, with at least one per core."""
    capped_tasks = min(ceil(row_count / ROWS_PER_TASK), UNSORTED_TASKS)
    return max(
        spark.sparkContext.defaultParallelism,
        capped_tasks,
        ceil(row_count / MAX_ROWS_PER_TASK),
    )


def spread(
    rows: DataFrame, key: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by a key whose groups are small. Triggers a count unless ``row_count`` provides an estimate.

    A window or aggregate on that key then needs no further shuffle, nor does a join on it of two DataFrames
    that were repartitioned with the same row count.
    """
    return rows.repartition(
        estimate_task_count(
            rows.sparkSession, rows.count() if row_count is None else row_count
        ),
        *key,
    )


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key has more than ``ROWS_PER_TASK`` rows."""
    return not rows.groupBy(*key).count().filter(f"count > {ROWS_PER_TASK}").isEmpty()


def posexplode_balanced(
    rows: DataFrame, array_col: str, index_col: str, element_col: str
) -> DataFrame:
    """``posexplode`` an array column, splitting long arrays across tasks. The other columns should form a unique key.

    Elements are shuffled in chunks, so the other columns are sent once per chunk and similar neighbours compress well.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    chunk_starts = f"sequence(1, nullif(array_size({array_col}), 0), {RUN_LENGTH})"
    chunks = expr(
        f"transform({chunk_starts}, start -> slice({array_col}, start, {RUN_LENGTH}))"
    )
    chunks_df = rows.select(
        *other_cols, posexplode_outer(chunks).alias("_run_no", "_run")
    ).hint("rebalance", *other_cols, "_run_no")
    exploded_df = chunks_df.select(
        *other_cols, "_run_no", posexplode("_run").alias(index_col, element_col)
    )
    return exploded_df.withColumn(
        index_col, col("_run_no") * RUN_LENGTH + col(index_col)
    ).drop("_run_no")


def build_yearly_shuffle(
    dfs: Sequence[DataFrame], month: str, series_cols: Sequence[str]
) -> Shuffle:
    """Return a function that repartitions rows of ``dfs`` evenly in year order, adding the partition id as ``_task``.

    A small year stays in one partition, and a large one is split by series. Each task therefore writes few files, and
    a series' months are co-located, which helps their repeated names compress.

    Series that differ only in their last key column, like a territory's fields, form a group. Only large groups are
    split, so a later aggregation by group and month is mostly completed map-side, in the task that reads the file.
    """
    group_hash = f"xxhash64({', '.join(series_cols[:-1]) or 0})"
    years_df = union_by_name(
        rows.selectExpr(f"year({month}) AS year", f"{group_hash} AS group_id")
        for rows in dfs
    )
    large_groups_agg = expr(
        f"collect_list(IF(count > {GROUP_SHARE * ROWS_PER_TASK}, group_id, NULL))"
    )
    group_counts_df = years_df.dropna().groupBy("year", "group_id").count()
    year_stats = (
        group_counts_df.groupBy("year").agg(F.sum("count"), large_groups_agg).collect()
    )
    year_sizes = {year: size for year, size, _ in year_stats} or {0: 0}
    large_group_ids = ", ".join(
        sorted(
            {f"{group_id}L" for _, _, group_ids in year_stats for group_id in group_ids}
        )
    )
    partition_hash = f"IF({group_hash} IN ({large_group_ids or 'NULL'}), xxhash64({', '.join(series_cols)}), {group_hash})"
    starts, spans, total_rows = [], [], 0
    for year, size in sorted(year_sizes.items()):
        span = size if size > ROWS_PER_TASK else 1
        starts.append(f"{year}, {total_rows + max(size - span, 0) // 2}L")
        spans.append(f"{year}, {span}L")
        total_rows += size
    num_partitions = estimate_task_count(years_df.sparkSession, total_rows)
    year_offset, year_span = (
        f"try_element_at(map({', '.join(entries)}), year({month}))"
        for entries in (starts, spans)
    )
    row_offset = f"{year_offset} + pmod({partition_hash}, {year_span})"
    partition_id = expr(
        f"int(coalesce({row_offset}, 0) div {total_rows // num_partitions + 1})"
    )
    return lambda rows: rows.withColumn("_task", partition_id).repartitionById(
        num_partitions, col("_task")
    )
