"""Key-based ranking, deduplication, upserts and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, first, lit, min_by, row_number

from barrelbook.operators.columns import union_by_name
from barrelbook.operators.tasks import Shuffle, spread


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank in ``position``.

    Spark applies the ``row_number`` limit within each task before the shuffle, so even a heavily skewed
    key shuffles at most ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit:d}")


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Unlike ``dropDuplicates``, this is independent of partitioning."""
    return top_per_key(df, key, order_by, 1).drop("position")


def merge(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    keep: Sequence[str] = (),
    newest_by: str | None = None,
    shuffle: Shuffle | None = None,
    prefer: Sequence[Column | str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``stored``: insert new keys, overwrite matched rows (even with nulls) and delete nothing.

    Both DataFrames must have the same columns and one row per key. The ``keep`` columns retain their stored values.
    If ``newest_by`` is set, a stored row with a higher value in that column than the batch row is not updated.
    With ``prefer``, the batch may have duplicate keys and extra columns; the first row per key in that order is used.

    Stored rows are joined only to the batch's keys, so they aren't shuffled if those are small enough to broadcast.
    If a shuffle is needed anyway, pass a ``shuffle`` that co-locates each key, and no other shuffle is performed. Any
    columns it adds must be derived from the key. They remain in the result, and partitions are sorted by them and the key.
    """
    if shuffle:
        return _merge_in_shuffle(stored, batch, key, keep, newest_by, shuffle, prefer)
    if prefer:
        batch = first_per_key(batch, key, *prefer).select(*stored.columns)
    stored_is_newer = (
        f"stored.{newest_by} > batch.{newest_by}" if newest_by else "false"
    )

    def build_merge_expr(name: str) -> str:
        if name in key:
            return name
        return f"IF({'stored.present' if name in keep else stored_is_newer}, stored.{name}, batch.{name}) AS {name}"

    batch_keys_df = batch.select(*key)
    upserts_df = batch
    if keep or newest_by:
        matched_df = (
            stored.join(batch_keys_df, list(key), "semi")
            .withColumn("present", lit(True))
            .alias("stored")
        )
        upserts_df = (
            batch.alias("batch")
            .join(matched_df, list(key), "left")
            .selectExpr(*map(build_merge_expr, stored.columns))
        )
    return (
        stored.join(batch_keys_df, list(key), "anti")
        .select(*stored.columns)
        .unionByName(upserts_df)
    )


def compact_batches(
    batches_df: DataFrame,
    sequence: str,
    key: Sequence[str],
    *,
    keep: Sequence[str] = (),
    newest_by: str | None = None,
) -> DataFrame:
    """Compact a few batches into one whose ``merge`` is equivalent to merging them in ``sequence`` order."""
    key_window = Window.partitionBy(*key)
    latest_first_window = key_window.orderBy(
        *[desc(name) for name in (newest_by, sequence) if name]
    )
    first_values = {name: min_by(name, sequence).over(key_window) for name in keep}
    ranked_df = batches_df.withColumns(
        {"position": row_number().over(latest_first_window), **first_values}
    )
    return ranked_df.filter("position = 1").drop("position", sequence)


def full_outer_join(
    dfs: Sequence[DataFrame], key: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. They must have one row per key and share no non-key columns.

    For large inputs, pass the approximate total ``row_count``. The rows are then repartitioned across enough tasks
    before aggregating, since map-side partial aggregation would hold them all in memory without combining any.
    """
    unioned_df = (
        union_by_name(dfs)
        if row_count is None
        else spread(union_by_name(dfs), key, row_count)
    )
    agg_exprs = [
        expr(f"max({name}) AS {name}") for name in unioned_df.columns if name not in key
    ]
    return unioned_df.groupBy(*key).agg(*agg_exprs)


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back onto ``df``, tolerating skewed join keys.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle
    introduced for the join. Rebalancing the aggregates, which are the smaller side, ensures this.
    """
    return df.join(aggregates_df.hint("rebalance"), list(key), how)


def _merge_in_shuffle(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    keep: Sequence[str],
    newest_by: str | None,
    shuffle: Shuffle,
    prefer: Sequence[Column | str],
) -> DataFrame:
    """Upsert the first batch row per key using window functions. As in a join, null keys never match."""
    target_df = stored.withColumn("_stored", lit(True))
    source_df = batch.withColumn("_stored", lit(False))
    shuffled_df = shuffle(
        target_df.unionByName(source_df, allowMissingColumns=bool(prefer))
    )
    shuffle_columns = [
        name
        for name in shuffled_df.columns
        if name not in (*target_df.columns, *source_df.columns)
    ]
    update_columns = [name for name in stored.columns if name not in (*key, *keep)]
    batch_first_window = Window.partitionBy(*shuffle_columns, *key).orderBy(
        "_stored", *prefer
    )
    full_window = batch_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
    batch_values = expr(
        f"IF(NOT _stored AND {key_not_null}, struct({', '.join(update_columns)}), NULL)"
    )
    annotated_df = shuffled_df.withColumns(
        {
            "_new": first(batch_values).over(full_window),
            "_known": F.max("_stored").over(full_window),
            "_wins": (
                row_number().over(batch_first_window) == 1 if prefer else lit(True)
            ),
        }
    )
    skip_update = (
        f"_new IS NULL OR {newest_by} > _new.{newest_by}"
        if newest_by
        else "_new IS NULL"
    )
    merge_exprs = [
        (
            f"IF({skip_update}, {name}, _new.{name}) AS {name}"
            if name in update_columns
            else name
        )
        for name in stored.columns
    ]
    return annotated_df.filter(
        "_stored OR (_wins AND (_new IS NULL OR NOT _known))"
    ).selectExpr(*merge_exprs, *shuffle_columns)
