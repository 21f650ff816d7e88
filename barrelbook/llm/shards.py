"""Training shard format: fixed-length token sequences stored in training order at a fixed stride.

A folder contains ``shard-000000.bin`` onwards, which hold raw little-endian token ids, and ``layout.json``,
which is written last. The sequence in slot ``n`` is stored in shard ``n // shard_sequences`` at byte offset
``n % shard_sequences * stride``, so a reader needs only the slot number to resume. Tasks access the files through
Arrow file systems: a mounted disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from barrelbook.errors import InputError
from barrelbook.llm.feistel import permute
from barrelbook.llm.ragged import to_binary_array
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.workspace import shuffle_partitions

LAYOUT_FILE = "layout.json"

_READ_BYTES = 2**23


@dataclass(frozen=True)
class ShardLayout:
    """Describes how a stream of ``tokens`` is split into sequences, shuffled by ``key`` and assigned to shards."""

    tokens: int
    token_bytes: int
    separator: int
    sequence_length: int
    shard_sequences: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def dtype(self) -> str:
        return f"<u{self.token_bytes}"

    def slots(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.sequences),
        )


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def shard_uri(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/shard-{shard:06d}.bin"


def stream_sequences(
    folder_uri: str, first_slot: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each slot and its token ids in order from ``first_slot``. Meant for trainers; does not require Spark."""
    fs, path = resolve_uri(f"{folder_uri}/{LAYOUT_FILE}")
    with fs.open_input_stream(path) as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        for slots, tokens in _read_shard(folder_uri, layout, shard, first_slot):
            yield from zip(slots.tolist(), tokens.reshape(len(slots), -1))


def read_sequences(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read one row per ``slot``, starting at ``first_slot``, with its ``shard``, ``byte_offset`` and ``tokens``.

    The ``sequence`` column is the sequence's index in the token stream before shuffling.
    """
    folder = Folder(spark, path)
    if not folder.has(LAYOUT_FILE):
        raise InputError(f"{path} holds no finished set of shards")
    layout = ShardLayout(**json.loads(folder.read_text(LAYOUT_FILE)))
    num_partitions = max(min(layout.shards, shuffle_partitions(spark)), 1)
    shards_df = spark.range(
        first_slot // layout.shard_sequences,
        layout.shards,
        numPartitions=num_partitions,
    )
    schema = (
        "slot bigint, sequence bigint, shard bigint, byte_offset bigint, tokens binary"
    )
    return shards_df.mapInArrow(
        partial(_read_rows, folder.uri, layout, first_slot), schema
    )


def _read_rows(
    folder_uri: str,
    layout: ShardLayout,
    first_slot: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        for slots, tokens in _read_shard(folder_uri, layout, shard, first_slot):
            columns = {
                "slot": slots,
                "sequence": permute(slots, layout.sequences, layout.key, inverse=True),
                "shard": slots // layout.shard_sequences,
                "byte_offset": slots % layout.shard_sequences * layout.stride,
                "tokens": to_binary_array(
                    tokens, np.arange(len(slots) + 1) * layout.sequence_length
                ),
            }
            yield pa.record_batch(columns)


def _read_shard(
    folder_uri: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of slots and their concatenated tokens, reading sequentially after a single seek."""
    slots = layout.slots(shard)
    batch_size = _READ_BYTES // layout.stride + 1
    start_slot = min(max(first_slot, slots.start), slots.stop)
    fs, path = resolve_uri(shard_uri(folder_uri, shard))
    with fs.open_input_file(path) as file:
        if file.size() != len(slots) * layout.stride:
            raise OSError(
                f"{path} has {file.size()} bytes instead of {len(slots) * layout.stride}"
            )
        file.seek((start_slot - slots.start) * layout.stride)
        for batch_start in range(start_slot, slots.stop, batch_size):
            batch_slots = np.arange(
                batch_start, min(batch_start + batch_size, slots.stop)
            )
            yield batch_slots, np.frombuffer(
                file.read(len(batch_slots) * layout.stride), layout.dtype
            )
