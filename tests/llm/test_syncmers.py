"""Tests for closed syncmer fingerprints against the definition of a closed syncmer."""

import numpy as np
import pytest

from barrelbook.llm.syncmers import (
    K,
    S,
    extract_anchors,
    compare_fingerprints,
    hash_substrings,
    with_fingerprint,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_single_pass,
    collect_by_text,
    create_documents_df,
    generate_text,
)
from tests.support import create_df


def collect_anchors(spark, texts, **syncmer_params) -> dict:
    fingerprinted_df = with_fingerprint(
        create_documents_df(spark, list(enumerate(texts))).coalesce(1), **syncmer_params
    )
    return dict(
        fingerprinted_df.select("text", extract_anchors("fingerprint")).collect()
    )


def compare_text_pairs(spark, pairs) -> list:
    pairs_df = create_df(spark, pairs, a="string", b="string").coalesce(1)
    fingerprinted_df = with_fingerprint(with_fingerprint(pairs_df, "a", "a"), "b", "b")
    return [
        row[0]
        for row in fingerprinted_df.select(compare_fingerprints("a", "b")).collect()
    ]


@pytest.mark.parametrize("k, s", [(K, S), (9, 2), (4, 3)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    texts = [
        generate_text(1, 200),
        "é🙂" + generate_text(2),
        "a" * 70,
        "ab" * 40,
        *[generate_text(3)[:size] for size in range(1, 45, 3)],
    ]
    hash_by_kmer = {}
    for text, anchors in collect_anchors(spark, texts, k=k, s=s).items():
        expected = []
        for start in range(len(text) - k + 1):
            smer_hashes = hash_substrings(
                np.array([*map(ord, text[start : start + k])], np.uint32), s
            )
            expected += (
                [start]
                if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])
                else []
            )
        assert [anchor.position for anchor in anchors] == (expected or [0])
        for start, anchor in zip(expected, anchors):
            assert (
                hash_by_kmer.setdefault(text[start : start + k], anchor.hash)
                == anchor.hash
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_anchors_cover_long_text_at_expected_density(spark):
    positions = [
        anchor.position for anchor in collect_anchors(spark, [LONG_TEXT])[LONG_TEXT]
    ]
    assert np.diff([0, *positions, len(LONG_TEXT) - K]).max() <= K - S
    assert len(positions) / len(LONG_TEXT) == pytest.approx(2 / (K - S + 1), rel=0.1)


def test_locates_reordered_passages_in_both_texts(spark):
    first = generate_text("first")
    second = generate_text("second")
    text = f"{first} {generate_text(1)} {second}"
    other_text = f"🙂 {second} {generate_text(2)} {first}"
    (result,) = compare_text_pairs(spark, [(text, other_text)])
    assert [passage.other_start - passage.start for passage in result.passages] == [
        other_text.index(part) - text.index(part) for part in (first, second)
    ]
    for passage in result.passages:
        assert other_text[passage.other_start :].startswith(
            text[passage.start : passage.last + K]
        )
    assert 0.5 < result.likeness < 0.75


def test_similarity_of_identical_unrelated_repetitive_and_null_texts(spark):
    matching_pairs = [
        (LONG_TEXT, LONG_TEXT),
        ("a", "a"),
        ("ab" * 50_000, "ab" * 50_000),
        ("", None),
    ]
    unrelated_pairs = [
        (generate_text(1), generate_text(2)),
        ("a", "b"),
        ("", generate_text(1)),
        (generate_text(1), None),
    ]
    partial_match_pairs = [("a" * (K + 99), "a" * (K + 299))]
    assert [
        row.likeness
        for row in compare_text_pairs(
            spark, matching_pairs + unrelated_pairs + partial_match_pairs
        )
    ] == [1] * 4 + [0] * 4 + [0.5]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    fingerprinted_df = with_fingerprint(
        create_documents_df(spark, EDGE_CASE_ROWS, "fingerprint")
    )
    assert fingerprinted_df.count() == len(EDGE_CASE_ROWS)
    assert {
        text
        for text, row in collect_by_text(fingerprinted_df).items()
        if row.fingerprint == ""
    } == {None, ""}
    assert_single_pass(fingerprinted_df)
    assert with_fingerprint(create_documents_df(spark, [])).count() == 0
    assert compare_text_pairs(spark, [(None, None)])[0] == (1.0, [])
