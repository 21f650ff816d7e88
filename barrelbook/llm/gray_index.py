"""Gray-order hierarchical index for finding 64-bit fingerprints within a small Hamming distance.

When sorted by Gray code rank, neighbouring fingerprints share many bits (Tang, Yu, Aref, Malluhi and Ouzzani, 2015).
Each node of a tree over that order stores the bits common to its descendants as two masks: ``ones`` for bits set in
all of them and ``zeros`` for bits set in none. A child's masks extend its parent's, so the lower bound on the distance
between two nodes never decreases with depth. Once it exceeds the threshold, all pairs between the two subtrees are
pruned. The search is exact.

The upper levels are DataFrames, traversed with joins down to pairs of bounded-size *pages*. The lower levels of each
page pair are traversed within a task. A dense cluster of similar fingerprints is simply split across more pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, col, expr, shiftright, shiftrightunsigned

from barrelbook.operators.columns import with_column_no_pushdown
from barrelbook.operators.components import min_reachable_nodes
from barrelbook.operators.ordered import with_position
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.workspace import materialize

PAGE_SIZE = 2**17

# Upper-level nodes have at most 2 ** _LEVEL_BITS children. A task tests at most _MAX_FRONTIER_SIZE node pairs at once.
_LEVEL_BITS = 4
_MAX_FRONTIER_SIZE = 2**16


def gray_rank(bits: Column) -> Column:
    """Return the rank of a 64-bit value in the reflected Gray code. Interpret the result as unsigned."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits


def build_pages(
    fingerprints_df: DataFrame,
    page_size: int = PAGE_SIZE,
    workspace: Folder | None = None,
) -> DataFrame:
    """Group the distinct ``fingerprint`` values into Gray-ordered pages of at most ``page_size`` ``members``.

    A page is identified by its ``cell`` (the leading bits of the rank) and ``run`` (its index within the cell).
    Cells average half a page, so most page boundaries coincide with the end of a long common prefix.
    """
    cell_bits = max(
        (2 * fingerprints_df.count() // page_size).bit_length(), _LEVEL_BITS
    )
    ranked_df = with_column_no_pushdown(
        fingerprints_df.select("fingerprint").distinct(),
        "rank",
        gray_rank(col("fingerprint")),
    )
    cells_df = ranked_df.withColumn("cell", shiftrightunsigned("rank", 64 - cell_bits))
    indexed_df = with_position(cells_df, ["cell"], ["rank"], workspace)
    pages_df = indexed_df.groupBy(
        "cell", expr(f"(position - 1) div {page_size:d} AS run")
    ).agg(
        expr("bit_and(fingerprint) AS ones"),
        expr("bit_and(~fingerprint) AS zeros"),
        expr("sort_array(collect_list(rank)) AS ranks"),
    )
    members = expr("transform(ranks, rank -> rank ^ shiftrightunsigned(rank, 1))")
    return materialize(pages_df.withColumn("members", members).drop("ranks"), workspace)


def find_candidate_page_pairs(pages_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each unordered page pair ``(a, b)`` that no index level prunes, with the members of both pages."""
    max_cell, max_run = pages_df.selectExpr(
        "coalesce(max(cell), 0)", "coalesce(max(run), 0)"
    ).first()
    numbered_df = pages_df.withColumn(
        "page", expr(f"shiftleft(cell, {max_run.bit_length()}) | run")
    )
    pairs_df = pages_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for shift in reversed(
        range(0, max_cell.bit_length() + max_run.bit_length() or 1, _LEVEL_BITS)
    ):
        nodes_df = numbered_df.groupBy(shiftright("page", shift).alias("node")).agg(
            bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
        )
        for side in "ab":
            children_df = nodes_df.selectExpr(
                f"shiftright(node, {_LEVEL_BITS}) AS {side}",
                f"struct(*) AS under_{side}",
            )
            pairs_df = pairs_df.join(children_df, side)
        min_distance_expr = (
            "bit_count(under_a.ones & under_b.zeros | under_a.zeros & under_b.ones)"
        )
        candidates_df = pairs_df.filter(
            f"under_a.node <= under_b.node AND {min_distance_expr} <= {max_distance:d}"
        )
        pairs_df = candidates_df.selectExpr("under_a.node AS a", "under_b.node AS b")
    for side in "ab":
        # Pages are large and the join keys are skewed, so use a sort-merge join instead of a broadcast.
        pairs_df = pairs_df.join(
            numbered_df.selectExpr(
                f"page AS {side}", f"members AS {side}_members"
            ).hint("merge"),
            side,
        )
    return pairs_df


def find_spanning_edges(pages_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    Each task reduces its matching pairs to at most one edge per fingerprint.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be from 0 to 63 bits, not {max_distance}")
    return find_candidate_page_pairs(pages_df, max_distance).mapInArrow(
        partial(_compute_page_edges, max_distance), "a bigint, b bigint"
    )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, same: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance``. In a self-join, set ``same`` to get each pair once."""
    depth = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, depth)
    right_levels = _build_tree_levels(right, depth)
    stack = [(depth, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level], right_levels[level]
        within_distance = (
            np.bitwise_count(a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b])
            <= max_distance
        )
        if same:
            within_distance &= a <= b if level else a < b
        a, b = a[within_distance], b[within_distance]
        if level:
            a = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1])
            b = np.concatenate([2 * b, 2 * b + 1] * 2)
            for start in range(0, len(a), _MAX_FRONTIER_SIZE):
                stack.append(
                    (
                        level - 1,
                        a[start : start + _MAX_FRONTIER_SIZE],
                        b[start : start + _MAX_FRONTIER_SIZE],
                    )
                )
        elif len(a):
            yield a, b


def _build_tree_levels(members: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build a binary tree's node masks, leaves first. Padding leaves set all bits in both masks, so never match."""
    leaves = np.full((2, 2**depth), -1, np.int64)
    leaves[:, : len(members)] = members, ~members
    levels = [leaves.view(np.uint64)]
    for _ in range(depth):
        levels.append(levels[-1][:, ::2] & levels[-1][:, 1::2])
    return levels


def _compute_page_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, a_members, b_members in zip(
            *batch.select(["a", "b", "a_members", "b_members"]).columns
        ):
            left = a_members.values.to_numpy()
            right = b_members.values.to_numpy()
            members = left if a == b else np.concatenate([left, right])
            roots = np.arange(len(members))
            for left_indices, right_indices in find_close_pairs(
                left, right, max_distance, same=a == b
            ):
                right_member_indices = right_indices + len(members) - len(right)
                roots = min_reachable_nodes(
                    roots[left_indices], roots[right_member_indices], len(members)
                )[roots]
            is_non_root = roots != np.arange(len(members))
            yield pa.record_batch(
                {"a": members[is_non_root], "b": members[roots[is_non_root]]}
            )
