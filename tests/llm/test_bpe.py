"""Tests for byte-pair encoding, validated against tiktoken and the pre-tokenization regex."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from barrelbook.errors import InputError
from barrelbook.llm.bpe import decode, encode, token_ids_to_bytes, read_ranks
from barrelbook.llm.jobs import token_round_trip
from barrelbook.llm.pretokens import PATTERN, Splitter
from barrelbook.llm.ragged import code_points
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_single_pass,
    create_documents_df,
    write_corpus,
)

SPLITTER = Splitter()
TEXT_FRAGMENTS = [
    *"'''   strevmldS\n\t\u00a0\x1c7½é山!🙂\u0301",
    "'ll",
    "'re",
    "aaaaaaaaa",
    "       ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


def split(text: str) -> np.ndarray:
    return SPLITTER.piece_starts(code_points(pa.array([text])))


@settings(max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_pretoken_boundaries_match_regex(texts):
    codepoints = code_points(pa.array(texts))
    expected = [
        offset + match.start()
        for text, offset in zip(texts, codepoints.bounds)
        for match in regex.finditer(PATTERN, text)
    ]
    assert np.flatnonzero(SPLITTER.piece_starts(codepoints)).tolist() == expected


@settings(max_examples=400)
@given(TEXTS.filter(len), st.integers(1, 12), st.integers(1, 8))
def test_chunked_split_matches_unchunked_split(text, chunk_size, overlap):
    chunk_masks = [
        split(text[start : start + chunk_size + min(overlap, chunk_size)])
        for start in range(0, len(text), chunk_size)
    ]
    assert (
        SPLITTER.stitch(
            code_points(pa.array([text])).values, chunk_masks, chunk_size
        ).tolist()
        == split(text).tolist()
    )


@pytest.mark.parametrize(
    "chunking", [{"chunk_chars": 40, "overlap_chars": 6}, {"chunk_chars": None}]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, tokenizer, chunking):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 150))) for _ in range(200)
    ]
    texts += ["a" * 5_000 + " b", " " * 3_000 + "x", "山" * 30, texts[0]]
    texts += ["a".join(map(chr, range(0x10000, 0x34000, 7)))]
    docs_df = create_documents_df(
        spark,
        list(enumerate(texts)) + EDGE_CASE_ROWS,
        "token_ids",
        "key",
        "_scans0",
        "_digest0",
    )
    rows = (
        encode(docs_df, ranks, **chunking)
        .withColumn("decoded", decode("token_ids", ranks))
        .collect()
    )
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == tokenizer.encode_ordinary(row.text or "")
        assert (row.decoded, row["_scans0"]) == ((row.text or "").encode(), "given")


def test_unchunked_encoding_does_not_shuffle(spark, ranks):
    assert_single_pass(
        encode(create_documents_df(spark, EDGE_CASE_ROWS), ranks, chunk_chars=None)
    )


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, ranks):
    byte_token_id = ranks[b"\xc3"]
    ids_df = spark.sql(
        f"SELECT explode(array(NULL, array(), array(-1, {byte_token_id}, NULL, 50256, 99999))) AS ids"
    )
    assert [row[0] for row in ids_df.select(decode("ids", ranks)).collect()] == [
        b"",
        b"",
        b"\xc3",
    ]
    with pytest.raises(Exception, match="don't fit in 2 bytes"):
        ids_df.select(token_ids_to_bytes("ids", 2)).collect()


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(InputError):
        read_ranks(str(tmp_path / "few.tiktoken"))


def test_round_trip_job_digests_match_tiktoken(spark, tokenizer, sample_dir, tmp_path):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
        + EDGE_CASE_ROWS[:5]
    )
    rows.append((1_000, "a🙂" * 40_000))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(tokenizer.encode_ordinary(text or ""), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, (text or "").encode())
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(
        token_round_trip(
            spark, write_corpus(tmp_path / "odd", documents=rows)
        ).collect()
    ) == sorted(expected)
    assert token_round_trip(spark, write_corpus(tmp_path / "empty")).count() == 0
