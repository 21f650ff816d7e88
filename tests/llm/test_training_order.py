"""Tests for the Feistel permutation and training shards against packing and shuffling in plain Python."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barrelbook.errors import InputError
from barrelbook.llm.feistel import permute
from barrelbook.llm.jobs import training_shards
from barrelbook.llm.shards import read_sequences, stream_sequences
from barrelbook.llm.training_order import write_shards
from tests.llm.support import EDGE_CASE_ROWS, write_corpus
from tests.support import collect_rows, settings

SEPARATOR = 65_535
SETTINGS = {
    "separator": SEPARATOR,
    "key": "k",
    "sequence_length": 16,
    "shard_sequences": 10,
}

# In token stream order: a null ID, null and empty lists, a duplicate row, then documents of varying lengths.
ROWS = [(None, [5]), (-2, None), (-1, []), (0, [1, 2]), (0, [1, 2])]
ROWS += [
    (doc_id, list(range(doc_id, doc_id + doc_id**3 % 97))) for doc_id in range(1, 60)
] + [(60, [7] * 700)]


def create_tokenised_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, token_ids array<int>"
    ).selectExpr("*", "1 AS size", "2 AS id")


def read_shards(shard_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(shard_dir.glob("shard-*"))}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("shards") / "with space"
    write_shards(create_tokenised_df(spark, ROWS), str(path), **SETTINGS)
    return path


@pytest.fixture(scope="module")
def sequences() -> np.ndarray:
    stream = [token for _, tokens in ROWS for token in [*(tokens or []), SEPARATOR]]
    return np.array(stream + [SEPARATOR] * (-len(stream) % 16), "<u2").reshape(-1, 16)


@given(st.integers(0, 1_100), st.text(max_size=3))
def test_permute_is_bijective_and_round_trips(size, key):
    slots = permute(np.arange(size), size, key)
    assert (
        sorted(slots)
        == permute(slots, size, key, inverse=True).tolist()
        == list(range(size))
    )


def test_permute_is_uncorrelated_key_dependent_and_scales_to_large_domains():
    indices, size = np.arange(20_000), 10**13 + 7
    slots_a = permute(indices, size, "a")
    slots_b = permute(indices, size, "b")
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b]) - np.eye(4)
        ).max()
        < 0.03
    )
    assert np.histogram(slots_a, 10, (0, size))[0].min() > 1_800
    with pytest.raises(ValueError):
        permute(np.array([-1]), 5, "a")


def test_shards_store_sequences_in_permuted_order_at_fixed_stride(folder, sequences):
    shuffled = np.empty_like(sequences)
    shuffled[permute(np.arange(len(sequences)), len(sequences), "k")] = sequences
    shards = list(read_shards(folder).values())
    assert b"".join(shards) == shuffled.tobytes()
    assert len(shards) > 8 and {len(shard) for shard in shards[:-1]} == {10 * 16 * 2}


def test_shard_bytes_are_independent_of_row_order_and_partitioning(spark, tmp_path):
    rows = ROWS + [(3, [9, 9]), (3, [8])]
    write_shards(create_tokenised_df(spark, rows), str(tmp_path / "one"), **SETTINGS)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_shards(
            create_tokenised_df(spark, rows[::-1]).coalesce(1),
            str(tmp_path / "other"),
            **SETTINGS,
        )
    assert read_shards(tmp_path / "one") == read_shards(tmp_path / "other")


@pytest.mark.parametrize("first_slot", [0, 10, 37, 10_000])
def test_reading_resumes_at_any_slot(spark, folder, sequences, first_slot):
    rows = collect_rows(read_sequences(spark, str(folder), first_slot))
    assert [row[0] for row in rows] == list(range(first_slot, len(sequences)))
    for slot, sequence_index, shard, byte_offset, tokens in rows:
        assert (shard, byte_offset, tokens) == (
            slot // 10,
            slot % 10 * 32,
            sequences[sequence_index].tobytes(),
        )
    streamed = [
        (slot, tokens.tobytes())
        for slot, tokens in stream_sequences(folder.as_uri(), first_slot)
    ]
    assert streamed == [(row[0], row[-1]) for row in rows]


def test_rejects_existing_output_incomplete_writes_and_truncated_shards(
    spark, folder, tmp_path
):
    with pytest.raises(InputError):
        write_shards(create_tokenised_df(spark, ROWS), str(folder), **SETTINGS)
    (tmp_path / "shard-000000.bin").write_bytes(b"cut off")
    with pytest.raises(InputError):
        read_sequences(spark, str(tmp_path))
    (tmp_path / "layout.json").write_text((folder / "layout.json").read_text())
    with pytest.raises(OSError, match="instead of"):
        next(stream_sequences(tmp_path.as_uri()))


def test_supports_four_byte_tokens_for_large_vocabularies(spark, tmp_path):
    corpus_df = create_tokenised_df(spark, [(1, [70_000])])
    write_shards(
        corpus_df, str(tmp_path), separator=0, key="", sequence_length=3, token_bytes=4
    )
    assert [tokens.tolist() for _, tokens in stream_sequences(tmp_path.as_uri())] == [
        [70_000, 0, 0]
    ]


def test_job_round_trips_all_texts(spark, tokenizer, tmp_path):
    data_dir = write_corpus(tmp_path / "input", documents=EDGE_CASE_ROWS[:7])
    shard_dir = tmp_path / "shards"
    sequence_by_slot = dict(
        collect_rows(
            training_shards(spark, data_dir, str(shard_dir)), "slot", "sequence"
        )
    )
    unshuffled = sorted(
        stream_sequences(shard_dir.as_uri()), key=lambda pair: sequence_by_slot[pair[0]]
    )
    stream = np.concatenate([tokens for _, tokens in unshuffled])
    documents = np.split(stream, np.flatnonzero(stream == 50_256) + 1)[:7]
    assert [tokenizer.decode(document[:-1].tolist()) for document in documents] == [
        text or "" for _, text in EDGE_CASE_ROWS[:7]
    ]
    assert training_shards(spark, write_corpus(tmp_path / "empty")).count() == 0
