"""Skew-tolerant row numbers, running totals and lagged values within groups of any size.

A window sends a whole group to one task. That suits a monthly series, which has at most one row per month, but not
the fields of a territory or the duplicates of a report. Here a large group is range-partitioned into slices by its
sort key. Window functions run within each slice, and one summary row per slice propagates results across slices.
Slice boundaries affect only task size: every row is kept and every result is exact.

The plan is the same at every size. The input is materialized once, to scratch space, and shuffled once. Groups are
split in proportion to their row counts, so that a slice is a fraction of an average shuffle partition. Defining a
view must not trigger a job, so views use a ``lazy`` plan, which recomputes the input at each step.
Spark prunes those steps when a query of the view doesn't use their result.

``order`` is always ascending with nulls first, so negate a value to sort descending. It must be unique within
a group, and the group columns must not be null. Without group columns, all rows are one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from barrelbook.operators.columns import with_column_no_pushdown
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.workspace import materialize, shuffle_partitions

# Slices are hash-partitioned, so each task needs several for task sizes to even out.
SLICES_PER_TASK = 4

# Rows sampled per boundary. This keeps slices within about a quarter of their target size.
_CANDIDATES_PER_SLICE = 16

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def with_position(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    scratch_dir: Folder | None = None,
    lazy: bool = False,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_running_totals(rows, group_cols, order, (), scratch_dir, lazy)


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    amount_cols: Sequence[str],
    scratch_dir: Folder | None = None,
    lazy: bool = False,
) -> DataFrame:
    """Add ``position``, plus a running total and a group total for each non-null amount column.

    ``running_<amount>`` sums the group's rows up to and including the current row; ``total_<amount>`` sums them all.
    """
    slices = SlicedFrame(rows, group_cols, order, scratch_dir, lazy)
    preceding_slices = slices.across.rowsBetween(_FIRST, -1)
    all_slices = slices.across.rowsBetween(_FIRST, _LAST)
    local = {"position": row_number().over(slices.within).cast("bigint")}
    carried = {"_before": F.sum("_rows").over(preceding_slices)}
    output_exprs = {"position": "position + coalesce(_before, 0)"}
    for name in amount_cols:
        local[f"running_{name}"] = F.sum(name).over(
            slices.within.rowsBetween(_FIRST, Window.currentRow)
        )
        local[f"total_{name}"] = F.sum(name).over(
            slices.within.rowsBetween(_FIRST, _LAST)
        )
        carried[f"_before_{name}"] = F.sum(name).over(preceding_slices)
        carried[f"_all_{name}"] = F.sum(name).over(all_slices)
        output_exprs[f"running_{name}"] = (
            f"running_{name} + coalesce(_before_{name}, 0)"
        )
        output_exprs[f"total_{name}"] = f"coalesce(_all_{name}, total_{name})"
    summary = [
        count("*").alias("_rows"),
        *[F.sum(name).alias(name) for name in amount_cols],
    ]
    return slices.evaluate(local, summary, carried, output_exprs)


def with_previous(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    column: str,
) -> DataFrame:
    """Add ``previous_<column>``, the column's value in the preceding row, or null in a group's first row."""
    output_col = f"previous_{column}"
    slices = SlicedFrame(rows, group_cols, order)
    return slices.evaluate(
        local={
            "_row": row_number().over(slices.within),
            output_col: lag(column).over(slices.within),
        },
        summary=[max_by(column, "_order").alias("_last")],
        carried={"_before": lag("_last").over(slices.across)},
        stitched={output_col: f"IF(_row = 1, _before, {output_col})"},
    )


class SlicedFrame:
    """A DataFrame split into ordered slices. ``rows`` has the sort key in ``_order`` and slice number in ``_slice``."""

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[Column | str],
        scratch_dir: Folder | None = None,
        lazy: bool = False,
    ) -> None:
        def maybe_materialize(df: DataFrame) -> DataFrame:
            return df if lazy else materialize(df, scratch_dir)

        keyed_df = maybe_materialize(
            rows if group_cols else rows.withColumn("_whole", lit(0))
        ).withColumn("_order", struct(*order))
        group_cols = list(group_cols) or ["_whole"]
        most_cuts = SLICES_PER_TASK * shuffle_partitions(rows.sparkSession)
        boundaries_df = maybe_materialize(
            _choose_slice_boundaries(
                keyed_df.select(*group_cols, "_order"), group_cols, most_cuts
            )
        )
        add_slice_number = _with_prunable_slice_number if lazy else with_slice_number
        self.rows = add_slice_number(
            keyed_df.join(broadcast(boundaries_df), group_cols, "left"), most_cuts
        )
        self._key = [*group_cols, "_slice"]
        self.within = Window.partitionBy(*self._key).orderBy(*order)
        self.across = Window.partitionBy(*group_cols).orderBy("_slice")

    def evaluate(
        self,
        local: Mapping[str, Column],
        summary: Sequence[Column],
        carried: Mapping[str, Column],
        stitched: Mapping[str, str],
    ) -> DataFrame:
        """Add the output columns defined by ``stitched``, SQL expressions over the ``local`` and ``carried`` columns.

        ``local`` columns are windows ``within`` a slice. ``carried`` columns are windows ``across`` the per-slice
        ``summary`` aggregates, and are null for unsplit groups, so at most two rows per boundary are broadcast.
        """
        summary_df = (
            self.rows.filter("_cuts IS NOT NULL").groupBy(*self._key).agg(*summary)
        )
        per_slice_df = summary_df.withColumns(dict(carried)).select(
            *self._key, *carried
        )
        return (
            self.rows.drop("_cuts", "_order")
            .withColumns(dict(local))
            .join(broadcast(per_slice_df), self._key, "left")
            .withColumns(
                {name: expr(expression) for name, expression in stitched.items()}
            )
            .drop("_whole", "_slice", *carried, *(local.keys() - stitched.keys()))
        )


def with_slice_number(rows: DataFrame, most_cuts: int) -> DataFrame:
    """Add ``_slice``, the count of sorted boundaries in ``_cuts`` at or before ``_order``, using binary search."""
    rows = rows.withColumn("_slice", lit(0))
    for bit in reversed(range(most_cuts.bit_length())):
        probe = f"_slice + {2**bit}"
        rows = rows.withColumn(
            "_slice", expr(f"IF(get(_cuts, {probe} - 1) <= _order, {probe}, _slice)")
        )
    # Stop the optimizer from inlining this join key through the search steps, which triples the expression at each.
    return with_column_no_pushdown(rows, "_slice", col("_slice"))


def _with_prunable_slice_number(rows: DataFrame, most_cuts: int) -> DataFrame:
    """Add ``_slice`` in a single expression. It skips codegen, but Spark prunes it and the boundaries if unused."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(most_cuts.bit_length())))
    merge_sql = "(passed, step) -> IF(get(_cuts, passed + step - 1) <= _order, passed + step, passed)"
    return rows.withColumn(
        "_slice",
        expr(f"IF(_cuts IS NULL, 0, aggregate(array({steps}), 0, {merge_sql}))"),
    )


def _choose_slice_boundaries(
    keys_df: DataFrame, group_cols: Sequence[str], most_cuts: int
) -> DataFrame:
    """Return sorted slice start keys for each large group. A group gets its share of ``most_cuts``, rounded down.

    Candidates are sampled by hash rather than at random, so boundaries are deterministic across retries.
    """
    slice_size = keys_df.selectExpr(f"count(*) div {most_cuts:d} + 1").scalar()
    counts_df = keys_df.groupBy(*group_cols).agg(count("*").alias("_rows"))
    large_groups_df = counts_df.withColumn(
        "_wanted", call_function("div", col("_rows") - 1, slice_size)
    ).filter("_wanted > 0")
    sample_df = keys_df.filter(
        pmod(xxhash64(*keys_df.columns), slice_size) < _CANDIDATES_PER_SLICE
    )
    candidates = sample_df.join(broadcast(large_groups_df), list(group_cols)).groupBy(
        *group_cols
    )
    sorted_df = candidates.agg(
        expr("sort_array(collect_list(_order)) AS _drawn"),
        expr("max(_wanted) AS _wanted"),
    )
    return sorted_df.selectExpr(
        *group_cols,
        "transform(sequence(1L, _wanted), cut -> _drawn[int(cut * size(_drawn) div (_wanted + 1))]) AS _cuts",
    )
