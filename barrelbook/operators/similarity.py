"""Exact edit-distance search over names, without a cross join.

An edit inserts, deletes or replaces one character. Two names within k edits become equal once at most k
characters are deleted from each, so candidates are found by joining on deletion signatures (symmetric delete).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, length, levenshtein, xxhash64

from barrelbook.operators.keyed import join_aggregates
from barrelbook.sources.workspace import materialize, shuffle_partitions


def find_nearest_names(
    unknown_df: DataFrame,
    known_df: DataFrame,
    group_col: str,
    name_col: str,
    max_edits: int,
) -> DataFrame:
    """Match each unknown name to its group's nearest known name within ``max_edits``, dropping unmatched names.

    Returns ``group_col``, ``name_col``, ``suggested_name`` and ``distance``. Ties go to the name that sorts first.
    """
    return (
        generate_candidate_pairs(unknown_df, known_df, group_col, name_col, max_edits)
        .withColumn("distance", levenshtein(name_col, "suggested_name", max_edits))
        .filter("distance >= 0")
        .groupBy(group_col, name_col)
        .agg(expr("min(struct(distance, suggested_name)) AS best"))
        .select(group_col, name_col, "best.suggested_name", "best.distance")
    )


def generate_candidate_pairs(
    unknown_df: DataFrame,
    known_df: DataFrame,
    group_col: str,
    name_col: str,
    max_edits: int,
) -> DataFrame:
    """Pair each unknown name with known ``suggested_name`` candidates, which include its nearest match.

    The first edit between two names can be assumed to follow their common prefix, and the last to precede their common
    suffix. So those are tried only at *branch positions*, where a name diverges from others. Even long names have few.

    Known names with the same signature and deletion positions are equidistant from any name matched on that
    signature, so only the one that sorts first is paired. That keeps the output linear even with many similar names.
    """
    matchable_df = unknown_df.filter(
        length(name_col) - max_edits
        <= known_df.select(F.max(length(name_col))).scalar()
    )
    names_df = matchable_df.selectExpr(group_col, name_col, "false AS known").union(
        known_df.selectExpr(group_col, name_col, "true")
    )
    signatures_df = _generate_deletion_signatures(
        _repartition_for_explode(
            materialize(_with_branch_positions(names_df, group_col, name_col))
        ),
        name_col,
        max_edits,
    )
    index_df = (
        signatures_df.filter("known")
        .groupBy("signature", group_col, "places")
        .agg(F.min(name_col).alias("suggested_name"))
    )
    query_df = signatures_df.filter("NOT known").select(
        "signature", group_col, name_col
    )
    # Force a sort-merge join: Spark's size estimates don't grow with an explode, so it would broadcast one side.
    return query_df.join(index_df.hint("merge"), ["signature", group_col]).select(
        group_col, name_col, "suggested_name"
    )


def build_one_edit_edges(
    names_df: DataFrame, group_col: str, name_col: str, node_col: str
) -> DataFrame:
    """Return edges ``(a, b)`` between ``node_col`` ids, so that any two names one edit apart in a group are connected.

    Names that differ only at the same position are all one edit from each other, so each is linked to just one of
    them, or to the name that lacks that character if there is one. There is at most one edge per character.
    """
    variants_df = _repartition_for_explode(names_df).selectExpr(
        group_col,
        node_col,
        name_col,
        f"explode(sequence(0, length({name_col}))) AS place",
    )
    variants_df = variants_df.withColumn(
        name_col, expr(f"IF(place = 0, {name_col}, overlay({name_col}, '', place, 1))")
    )
    shorter_name_id = F.max(expr(f"IF(place = 0, {node_col}, NULL)")).over(
        Window.partitionBy(group_col, name_col)
    )
    representative_id = F.min(node_col).over(
        Window.partitionBy(group_col, name_col, "place")
    )
    return variants_df.select(
        F.col(node_col).alias("a"),
        coalesce(shorter_name_id, representative_id).alias("b"),
    ).filter("a <> b")


def _with_branch_positions(
    names_df: DataFrame, group_col: str, name_col: str
) -> DataFrame:
    """Add ``from_start`` and ``from_end``: where known and unknown names diverge from a shared prefix or suffix."""
    keyed_df = names_df.withColumn("id", xxhash64(group_col, name_col))
    prefixes_df = (
        _repartition_for_explode(keyed_df)
        .selectExpr(
            "*",
            f"stack(2, true, {name_col}, false, reverse({name_col})) AS (forward, text)",
        )
        .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS place")
        .selectExpr(
            "id",
            "known",
            "forward",
            "place",
            f"xxhash64({group_col}, forward, left(text, place - 1)) AS stem",
            "xxhash64(substring(text, place, 1)) AS next",
        )
    )
    is_branch = expr("min(next) <> max(next) AND min(known) <> max(known) AS parting")
    branches_df = join_aggregates(
        prefixes_df.hint("merge"),
        prefixes_df.groupBy("stem").agg(is_branch).filter("parting"),
        ["stem"],
    )
    positions_df = branches_df.groupBy("id").agg(
        expr("collect_set(IF(forward, place, NULL)) AS from_start"),
        expr("collect_set(IF(forward, NULL, place)) AS from_end"),
    )
    position_exprs = [
        f"coalesce({col}, array()) AS {col}" for col in ("from_start", "from_end")
    ]
    return keyed_df.join(positions_df.hint("merge"), "id", "left").selectExpr(
        *names_df.columns, *position_exprs
    )


def _generate_deletion_signatures(
    names_df: DataFrame, name_col: str, max_edits: int
) -> DataFrame:
    """Generate each ``signature`` left by deleting up to ``max_edits`` characters, with their positions in ``places``.

    Edits apply left to right, and each may delete nothing. The first is at a ``from_start`` branch position, and middle
    ones can be anywhere. The last is at a ``from_end`` branch position, or else ends a block of adjacent deletions.
    """
    last_positions = f"""array_union(transform(from_end, fork -> length({name_col}) + 1 - fork),
                           transform(from_start, fork -> fork + {max_edits - 1}))"""
    positions_per_edit = [
        "from_start",
        *[f"sequence(0, length({name_col}))"] * (max_edits - 2),
        last_positions,
    ][:max_edits]
    df = names_df.selectExpr("*", f"{name_col} AS signature", "array(0) AS places")
    for positions in positions_per_edit:
        remaining_positions = f"filter({positions}, place -> place > array_max(places) AND place <= length({name_col}))"
        df = df.selectExpr(
            "*", f"explode(array_append({remaining_positions}, 0)) AS place"
        ).selectExpr(
            *names_df.columns,
            "IF(place = 0, signature, overlay(signature, '', place + 1 - size(places), 1)) AS signature",
            "array_union(places, array(place)) AS places",
        )
    return df


def _repartition_for_explode(names_df: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark sizes tasks by their input, which is far smaller than the output."""
    return names_df.repartition(shuffle_partitions(names_df.sparkSession))
