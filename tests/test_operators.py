"""Test the general-purpose operators against brute-force reference implementations."""

import itertools
import statistics
from collections import defaultdict
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, negative, spark_partition_id

from barrelbook.operators.components import connected_components
from barrelbook.operators.keyed import first_per_key, merge, full_outer_join
from barrelbook.operators.ordered import (
    SlicedFrame,
    with_position,
    with_previous,
    with_running_totals,
)
from barrelbook.operators.series import with_rolling_correlation
from barrelbook.operators.similarity import (
    generate_candidate_pairs,
    find_nearest_names,
    build_one_edit_edges,
)
from tests.support import create_df, months, collect_rows, settings


def test_first_per_key_ignores_partitioning(spark):
    df = create_df(
        spark, [(number % 3, number) for number in range(60)], key="int", arrival="int"
    )
    for input_df in (df, df.repartition(7), df.orderBy(desc("arrival"))):
        assert collect_rows(first_per_key(input_df, ["key"], "arrival")) == [
            (0, 0),
            (1, 1),
            (2, 2),
        ]


def test_merge_overwrites_with_nulls_and_preserves_keep_columns(spark):
    columns = {"key": "int", "figure": "int", "created": "string"}
    stored_df = create_df(
        spark, [(1, 10, "old"), (2, 20, "old"), (3, 30, None)], **columns
    )
    batch_df = create_df(
        spark, [(2, None, "new"), (3, 31, "new"), (4, 40, "new")], **columns
    )
    merged_df = merge(stored_df, batch_df, ["key"], keep=["created"])
    assert collect_rows(merged_df) == [
        (1, 10, "old"),
        (2, None, "old"),
        (3, 31, None),
        (4, 40, "new"),
    ]


def test_merge_preserves_newer_stored_rows(spark):
    columns = {"key": "int", "line": "int", "side": "string"}
    stored_df = create_df(
        spark, [(1, 9, "stored"), (2, 1, "stored"), (3, None, "stored")], **columns
    )
    batch_df = create_df(spark, [(key, 5, "batch") for key in (1, 2, 3)], **columns)
    merged_df = merge(stored_df, batch_df, ["key"], newest_by="line")
    assert collect_rows(merged_df) == [
        (1, 9, "stored"),
        (2, 5, "batch"),
        (3, 5, "batch"),
    ]


def test_full_outer_join_matches_builtin_join(spark):
    left_df = create_df(spark, [(1, "a"), (2, None)], key="int", left="string")
    right_df = create_df(spark, [(2, -5), (3, 7)], key="int", right="int")
    assert collect_rows(full_outer_join([left_df, right_df], ["key"])) == collect_rows(
        left_df.join(right_df, "key", "full")
    )


def test_ungrouped_rolling_correlation_preserves_precision_for_large_values(spark):
    rng, periods = Random(1), months("2020-01", 40)
    x, y = ([rng.randrange(1000) for _ in periods] for _ in range(2))
    df = create_df(
        spark,
        [
            (period, Decimal(9_999_000_000 + a) / 1000, b)
            for period, a, b in zip(periods, x, y)
        ],
        production_month="date",
        x="decimal(10,3)",
        y="decimal(10,2)",
    )
    result = collect_rows(
        with_rolling_correlation(df, [], "x", "y"), "observation_no", "rolling_12m_corr"
    )
    expected = [
        round(statistics.correlation(x[:end][-12:], y[:end][-12:]), 4)
        for end in range(2, 41)
    ]
    assert [corr for _, corr in result] == [None, *expected]


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed (group, score, name, amount) rows with one hot key and many tied scores."""
    rng = Random(1)
    return [
        (
            rng.choice(["hot"] * 8 + list("abcd")),
            rng.choice([None, 1, 5, 5, 5, 9]),
            f"n{n}",
            rng.randrange(-9, 9),
        )
        for n in range(3000)
    ]


def sort_and_group_rows(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is not None, -(row[1] or 0), row[2])
    )
    return [
        list(group_rows)
        for _, group_rows in itertools.groupby(sorted_rows, lambda row: row[0])
    ]


def create_skewed_df(spark, rows: list[tuple]):
    return create_df(
        spark, rows, team="string", score="int", name="string", amount="int"
    ).repartition(5)


@pytest.fixture(params=[1, 8, 100])
def any_number_of_tasks(spark, request):
    with settings(spark, {"spark.sql.shuffle.partitions": str(request.param)}):
        yield


def test_running_totals_are_independent_of_partition_count(
    spark, lopsided, any_number_of_tasks
):
    expected = [
        (row[2], position, running_total, sum(r[3] for r in group_rows))
        for group_rows in sort_and_group_rows(lopsided)
        for position, (row, running_total) in enumerate(
            zip(group_rows, itertools.accumulate(r[3] for r in group_rows)), 1
        )
    ]
    order_by = [negative("score"), "name"]
    totals_df = with_running_totals(
        create_skewed_df(spark, lopsided), ["team"], order_by, ["amount"]
    )
    assert collect_rows(
        totals_df, "name", "position", "running_amount", "total_amount"
    ) == sorted(expected)


def test_with_previous_lags_across_slice_boundaries(
    spark, lopsided, any_number_of_tasks
):
    rows = [(*row[:3], row[3] if row[3] % 3 else None) for row in lopsided]
    expected = {
        row[2]: previous_row[3] if previous_row else None
        for group_rows in sort_and_group_rows(rows)
        for previous_row, row in zip([None, *group_rows], group_rows)
    }
    lagged_df = with_previous(
        create_skewed_df(spark, rows), ["team"], [negative("score"), "name"], "amount"
    )
    assert dict(collect_rows(lagged_df, "name", "previous_amount")) == expected


def test_hot_key_in_one_input_partition_is_split_across_partitions(spark, lopsided):
    partitioned_df = create_skewed_df(spark, lopsided).repartition("team")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_position(partitioned_df, ["team"], ["score", "name"])
        partition_sizes_df = ranked_df.groupBy(spark_partition_id()).agg(
            expr("count_if(position > 0) AS rows")
        )
        assert max(row.rows for row in partition_sizes_df.collect()) < len(lopsided) / 3


def test_slice_count_is_proportional_to_group_size(spark):
    df = spark.range(32_000).selectExpr(
        "id", "IF(id < 20000, id div 16000, id) AS team"
    )
    slice_sizes_df = (
        SlicedFrame(df, ["team"], ["id"]).rows.groupBy("team", "_slice").count()
    )
    team_stats_df = slice_sizes_df.groupBy("team").agg(
        count("*").alias("slices"), F.max("count") < 2_000
    )
    assert collect_rows(team_stats_df.filter("slices > 1")) == [
        (0, 16, True),
        (1, 4, True),
    ]


def test_with_position_numbers_all_rows_without_group_columns(spark):
    ranked_df = with_position(spark.range(50_000), [], ["id"])
    assert (
        ranked_df.columns == ["id", "position"]
        and ranked_df.filter("position = id + 1").count() == 50_000
    )


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def generate_misspelled_names(seed: int) -> list[tuple[str, str]]:
    """Generate (group, name) pairs by applying up to three random edits to short and very long base names."""
    rng, alphabet = Random(seed), "aAé \U00010400"
    base_names = [
        "".join(Random(length).choices(alphabet, k=length))
        for length in (1, 2, 4, 7, 127, 129, 200)
    ]
    names = set()
    for name in [*base_names, "a" * 30] * 5:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randrange(2) :]
            )
        names.add((rng.choice("ggh"), name or "a"))
    return sorted(names)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_find_nearest_names_matches_brute_force(spark, edits):
    unknown_names = generate_misspelled_names(1)
    known_names = generate_misspelled_names(2)
    expected = []
    for group, name in unknown_names:
        candidates = [
            other
            for other_group, other in known_names
            if other_group == group and abs(len(other) - len(name)) <= edits
        ]
        distance, best_match = min(
            [(edit_distance(name, other), other) for other in candidates],
            default=(edits + 1, None),
        )
        if distance <= edits:
            expected.append((group, name, best_match, distance))
    dfs = [
        create_df(spark, names, team="string", name="string")
        for names in (unknown_names, known_names)
    ]
    assert any(len(name) > 130 for _, name, _, _ in expected)
    assert collect_rows(find_nearest_names(*dfs, "team", "name", edits)) == expected


def test_find_nearest_names_matches_brute_force_for_isolated_pairs(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in itertools.product("ab", repeat=length)
    ]
    pairs = {
        f"{first} {second}": (first, second)
        for first, second in itertools.permutations(words, 2)
    }
    dfs = [
        create_df(
            spark,
            [(team, pair[side]) for team, pair in pairs.items()],
            team="string",
            name="string",
        )
        for side in (0, 1)
    ]
    distances = [(team, *pair, edit_distance(*pair)) for team, pair in pairs.items()]
    assert collect_rows(find_nearest_names(*dfs, "team", "name", 2)) == sorted(
        row for row in distances if row[3] <= 2
    )


def test_candidate_pairs_scale_linearly_for_names_with_long_common_prefix(spark):
    def count_candidate_pairs(name_count: int) -> int:
        suffixes = [
            "".join(Random(seed).choices("abcdefghijklmnop", k=12))
            for seed in range(name_count)
        ]
        known_names = [("T", "Common prefix " * 12 + suffix) for suffix in suffixes]
        unknown_names = [
            (team, f"{name[:-5]}X{name[-4:]}") for team, name in known_names
        ]
        dfs = [
            create_df(spark, names, team="string", name="string")
            for names in (unknown_names, known_names)
        ]
        return generate_candidate_pairs(*dfs, "team", "name", 2).count()

    small_count = count_candidate_pairs(200)
    large_count = count_candidate_pairs(400)
    assert 200 <= small_count < 200 * 10 and large_count < 2.5 * small_count


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_one_edit_edges_produce_same_components_as_brute_force(spark):
    names = [
        (node, *name)
        for node, name in enumerate(
            sorted({*generate_misspelled_names(3), ("k", "ab"), ("k", "ba")})
        )
    ]
    brute_force_edges = [
        (a, b)
        for (a, group, first), (b, other_group, second) in itertools.combinations(
            names, 2
        )
        if group == other_group
        and abs(len(first) - len(second)) <= 1
        and edit_distance(first, second) == 1
    ]
    edges_df = build_one_edit_edges(
        create_df(spark, names, node="bigint", team="string", name="string"),
        "team",
        "name",
        "node",
    )
    assert find_connected_components(
        collect_rows(edges_df)
    ) == find_connected_components(brute_force_edges)


def test_one_edit_edge_count_is_linear_for_clique(spark):
    names = [
        (code_point, "g", f"Well {chr(code_point)}")
        for code_point in range(0x4E00, 0x4E00 + 300)
    ]
    edges_df = build_one_edit_edges(
        create_df(spark, names, node="bigint", team="string", name="string"),
        "team",
        "name",
        "node",
    )
    assert edges_df.count() == len(names) - 1


@pytest.mark.parametrize(
    ("node_type", "label", "edges_at_once"),
    [("bigint", int, 40), ("string", str, 10_000)],
)
def test_connected_components(spark, node_type, label, edges_at_once):
    rng = Random(1)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)
    ]
    edges = [
        (label(a), label(b))
        for a, b in [
            *chain_edges,
            *star_edges,
            *random_edges,
            *random_edges,
            (5000, 5000),
        ]
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_at_once)}
    ):
        result = collect_rows(
            connected_components(
                create_df(spark, edges, a=node_type, b=node_type), batches_at_once=1
            )
        )
    nodes_by_component = defaultdict(set)
    for node, component in result:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(result) == sum(map(len, nodes_by_component.values()))


def test_connected_components_cleans_up_intermediate_checkpoints(spark, tmp_path):
    edges_df = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    small_batch_conf = {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
    }
    with settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ), settings(spark, small_batch_conf):
        components_df = connected_components(edges_df, batches_at_once=1)
    assert len(list(tmp_path.iterdir())) == 1
    assert collect_rows(components_df.groupBy("component").count(), "count") == [(61,)]
