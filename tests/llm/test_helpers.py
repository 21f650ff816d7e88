"""Tests for the batch slicing, tokenization, hashing, fold assignment and sampling helpers."""

import re
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from barrelbook.llm.kernels import iter_slices, unique_column_name, text_of
from barrelbook.llm.ragged import (
    to_binary_array,
    code_points,
    hash_spans,
    raw_bytes,
    tokenize_words,
)
from barrelbook.llm.samples import (
    Fold,
    take_bounded_sample,
    fetch_texts,
    get_known_labels,
)
from tests.llm.support import create_documents_df
from tests.support import create_df, collect_rows


def test_slices_cover_all_rows_within_limit_and_isolate_oversized_rows():
    texts = pa.array(["aa", None, "bb", "c" * 9, "", "dddd", "e"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, 4)
    ] == [(0, 3), (3, 4), (4, 6), (6, 7)]


@given(st.lists(st.text("aBé🙂 ,", max_size=12), max_size=6))
def test_words_do_not_cross_document_boundaries(texts):
    array = pa.array(["left out", *texts])[1:]
    padded_words, words = tokenize_words(array, b" ,")
    tokens = to_binary_array(*padded_words).to_pylist()
    lowercase_bytes = raw_bytes(array).values.tobytes().lower()
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert tokens[start:end] == [
            word + b" " for word in re.findall(b"[^ ,]+", text.encode().lower())
        ]
    assert [
        lowercase_bytes[start:end] + b" "
        for start, end in zip(words.starts, words.ends)
    ] == tokens


@given(st.text("ab\0", min_size=1, max_size=12))
def test_span_hashes_match_iff_substrings_match(text):
    starts, ends = np.triu_indices(len(text) + 1)
    hashes = hash_spans(code_points(pa.array([text])).values, starts, ends).tolist()
    substrings = [text[start:end] for start, end in zip(starts, ends)]
    assert len(set(zip(hashes, substrings))) == len(set(hashes)) == len(set(substrings))


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        invalid_df.select(text_of("text").cast("binary")).first()[0]
        == "a\ufffdb".encode()
    )


def test_unique_column_name_avoids_case_insensitive_collisions(spark):
    assert (
        unique_column_name(
            create_documents_df(spark, [], "_RECORD0", "_record1"), "record"
        )
        == "_record2"
    )


def test_fold_assignment_uses_crc32_of_id_string(spark):
    doc_ids = [*range(-3, 40), None]
    membership_df = create_documents_df(
        spark, [(doc_id, "") for doc_id in doc_ids]
    ).select("doc_id", Fold(1, of=3).holds())
    assert dict(membership_df.collect()) == {
        n: n is not None and zlib.crc32(str(n).encode()) % 3 == 1 for n in doc_ids
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_rows(
            take_bounded_sample(
                spark.range(5_000, numPartitions=n_partitions), 50, "id"
            )
        )
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert take_bounded_sample(spark.range(10), 50, "id").count() == 10


def test_returns_one_example_per_labelled_document(spark):
    docs_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
        doc_id="bigint",
        good="int",
    )
    examples_df = fetch_texts(
        docs_df, get_known_labels(docs_df, labels_df, "good"), "doc_id", "text"
    )
    assert collect_rows(examples_df, "id", "label", "text") == [(1, 1, "a"), (2, 0, "")]
