"""Tests for SimHash and the Gray code index against brute-force reference implementations."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from barrelbook.llm.gray_index import (
    build_pages,
    find_close_pairs,
    gray_rank,
    find_candidate_page_pairs,
    find_spanning_edges,
)
from barrelbook.llm.jobs import near_duplicate_groups
from barrelbook.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import create_df, collect_rows


def reference_simhash(text, shingle_words=3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + shingle_words])
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(values) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def brute_force_close_pairs(left, right, max_distance) -> set[tuple]:
    return set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            ).tolist(),
        )
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return set(map(frozenset, component_by_node.values()))


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, about a third in one large cluster and the rest in small clusters."""
    rng = random.Random(count)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(count // 5)]]
    fingerprints = set()
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        fingerprints.add(
            (centres[2] if rng.random() < 1 / 3 else rng.choice(centres)) ^ flip_mask
        )
    return to_signed_int64(sorted(fingerprints))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "one",
        "One\tTWO",
        "a b c",
        "a b c d",
        "É é\u00a0x \x1c y\vz",
        "same " * 600,
        generate_text(1, 900),
    ]
    corpus_df = create_documents_df(
        spark, list(enumerate(texts)) + EDGE_CASE_ROWS
    ).coalesce(1)
    for text, *fingerprints in corpus_df.select(
        "text", simhash(), simhash(shingle_words=5)
    ).collect():
        assert [value % 2**64 for value in fingerprints] == [
            reference_simhash(text),
            reference_simhash(text, 5),
        ]


def test_gray_rank_inverts_gray_code(spark):
    codes_df = spark.range(-50, 50).selectExpr(
        "id", "id ^ shiftrightunsigned(id, 1) AS code"
    )
    assert codes_df.filter(gray_rank(col("code")) != col("id")).isEmpty()


@pytest.mark.parametrize("distance", [0, 1, 2, 5, 63])
def test_find_close_pairs_matches_brute_force(distance):
    left = generate_clustered_fingerprints(301)
    right = generate_clustered_fingerprints(301)[::3]

    def get_sorted_pairs(other, is_self_join):
        return sorted(
            pair
            for a, b in find_close_pairs(left, other, distance, is_self_join)
            for pair in zip(a.tolist(), b.tolist())
        )

    assert get_sorted_pairs(right, False) == sorted(
        brute_force_close_pairs(left, right, distance)
    )
    assert get_sorted_pairs(left, True) == sorted(
        (a, b) for a, b in brute_force_close_pairs(left, left, distance) if a < b
    )


def test_index_splits_large_cluster_prunes_page_pairs_and_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(3_000)
    pages_df = build_pages(
        create_df(
            spark, [(value,) for value in fingerprints.tolist()], fingerprint="bigint"
        ),
        page_size=32,
    )
    page_sizes = [len(row.members) for row in pages_df.collect()]
    assert max(page_sizes) == 32 and sum(page_sizes) == len(fingerprints)
    assert find_candidate_page_pairs(pages_df, 2).count() < len(page_sizes) ** 2 / 2 / 4
    expected_edges = [
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_close_pairs(fingerprints, fingerprints, 2)
    ]
    assert reference_components(
        fingerprints, find_spanning_edges(pages_df, 2).collect()
    ) == reference_components(fingerprints, expected_edges)


def test_job_matches_brute_force_on_sample_and_incrementally_extended_text(
    spark, larger_sample_dir, tmp_path
):
    rows = (
        spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows += [
        (10**6 + num_words, generate_text("growing", num_words))
        for num_words in range(500, 700, 2)
    ]
    ids, texts = zip(*rows)
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_components(
        ids,
        [
            (ids[a], ids[b])
            for a, b in brute_force_close_pairs(
                to_signed_int64(fingerprints), to_signed_int64(fingerprints), 2
            )
        ],
    )
    component_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    )
    assert len(components) < len(set(fingerprints)) < len(ids)
    assert (
        collect_rows(
            near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows))
        )
        == expected
    )


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (7, "another TEXT under that id"), (None, "")]
    corpus_df = create_documents_df(
        spark, rows, "fingerprint", "member", "row", "id_hash"
    )
    groups = collect_rows(group_near_duplicates(corpus_df), "doc_id", "component_id")
    assert groups[:6] == [
        (None, None),
        (None, 901),
        (7, 7),
        (901, 901),
        (902, 901),
        (903, 901),
    ]
    assert groups[6:] == [(904, 904), (905, 905), (906, 7), (906, 906), (906, 906)]
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        rows[i] for i in (8, 9, 0, 3, 4, 5)
    ]


def test_handles_empty_input(spark, tmp_path):
    assert near_duplicate_groups(spark, write_corpus(tmp_path)).count() == 0
