"""Write tokenised documents as ``shards`` that are already in training order.

Documents are ordered by id, terminated with a separator and concatenated into one token stream, which is split into
fixed-length sequences. The keyed ``feistel`` permutation assigns each sequence a slot, and each task writes the
shards for one range of slots. The output depends only on the documents and settings, never on the partitioning.

Tokens are computed once and shuffled once. Only document metadata is sorted. The resulting stream offsets are then
grouped by the scratch file that holds the tokens, which avoids shuffling the tokens for a join.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from barrelbook.errors import InputError
from barrelbook.llm.bpe import token_ids_to_bytes
from barrelbook.llm.feistel import permute
from barrelbook.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_row_ids,
    raw_bytes,
)
from barrelbook.llm.shards import LAYOUT_FILE, ShardLayout, resolve_uri, shard_uri
from barrelbook.operators.ordered import with_running_totals
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.workspace import materialize, scratch_space, shuffle_partitions

_DOCUMENT_BATCH_SIZE = 4_096

# Spark's shuffle codec compresses token ids poorly, and Arrow's default zstd level misses their short repeats.
_ZSTD_LEVEL = 3

# A chunk sent from one task to one shard: sequence fragments, compressed together, and their offsets in the shard.
_SHARD_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "places": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)


def write_shards(
    documents: DataFrame,
    path: str,
    *,
    separator: int,
    key: str,
    sequence_length: int = 2_048,
    shard_sequences: int = 8_192,
    token_bytes: int = 2,
    id_column: str = "doc_id",
    token_ids: str = "token_ids",
) -> ShardLayout:
    """Write the documents' tokens to the new or empty folder ``path``, shuffled by ``key``.

    No tokens are dropped: long documents span sequences, and the last sequence is padded with separators. A null or
    empty token list produces only the separator, and duplicate rows are all written. Null document ids sort first,
    and ties are broken by the hash of the tokens. Other columns are ignored. Empty input produces a layout but no
    shards. All token ids must fit in ``token_bytes``. Each task holds one shard in memory at a time.
    """
    if (
        token_bytes not in (2, 4)
        or not 0 <= separator < 256**token_bytes
        or min(sequence_length, shard_sequences) < 1
    ):
        raise ValueError(
            "Tokens take 2 or 4 bytes, which the separator must fit, and sizes must be positive"
        )
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise InputError(f"{path} is not empty")
    folder.make_folder("")

    terminated_tokens = concat(
        token_ids_to_bytes(token_ids, token_bytes),
        lit(separator.to_bytes(token_bytes, "little")),
    )
    tokens_df = documents.select(
        col(id_column).alias("id"), terminated_tokens.alias("tokens")
    )
    with_metadata_df = tokens_df.selectExpr(
        "*",
        f"length(tokens) div {token_bytes:d} AS size",
        "xxhash64(tokens) AS content",
    )
    with scratch_space(spark) as scratch_dir:
        staged_df = materialize(with_metadata_df, scratch_dir, "zstd")
        total_tokens = staged_df.agg(F.sum("size")).first()[0] or 0
        layout = ShardLayout(
            total_tokens, token_bytes, separator, sequence_length, shard_sequences, key
        )
        tokens_written = (
            _shuffle_and_write(staged_df, layout, folder, scratch_dir)
            if total_tokens
            else 0
        )
    if tokens_written != total_tokens:
        raise RuntimeError(
            f"{tokens_written} of {total_tokens} tokens reached the shards in {path}"
        )
    folder.publish_text(LAYOUT_FILE, json.dumps(asdict(layout), indent=1))
    return layout


def _shuffle_and_write(
    staged_df: DataFrame, layout: ShardLayout, folder: Folder, scratch_dir: Folder
) -> int:
    """Shuffle the staged tokens into their shards and return the number of tokens written."""

    def pack_group(documents: pa.Table) -> pa.Table:
        return _pack_file(layout, documents)

    num_partitions = shuffle_partitions(staged_df.sparkSession)
    index_df = staged_df.selectExpr(
        "id",
        "content",
        "size",
        "_metadata.file_path AS file",
        "_metadata.row_index AS row",
    )
    running_totals_df = with_running_totals(
        index_df, [], ["id", "content", "file", "row"], ["size"], scratch_dir
    )
    offsets_df = running_totals_df.selectExpr(
        "file", "row", "running_size - size AS start"
    ).repartition(num_partitions, "file")
    chunks_df = offsets_df.groupBy("file").applyInArrow(
        pack_group, from_arrow_schema(_SHARD_CHUNK_SCHEMA)
    )
    # Slots are dense, so equal-width ranges give balanced partitions without sampling for range boundaries.
    num_ranges = min(num_partitions, layout.shards)
    partitioned_df = chunks_df.repartitionById(
        num_ranges, expr(f"int(shard * {num_ranges} div {layout.shards})")
    )
    write_counts_df = partitioned_df.sortWithinPartitions("shard").mapInArrow(
        partial(_write, folder.uri, layout), "tokens bigint"
    )
    return write_counts_df.agg(F.sum("tokens")).first()[0]


def _pack_file(layout: ShardLayout, documents: pa.Table) -> pa.Table:
    """Build the shard chunks for one scratch file, given each row's ``start`` offset in the token stream."""
    starts = documents.sort_by("row")["start"].to_numpy()
    fs, path = resolve_uri(documents["file"][0].as_py())
    chunks, rows_read = [], 0
    with pq.ParquetFile(path, filesystem=fs) as file:
        for batch in file.iter_batches(
            _DOCUMENT_BATCH_SIZE, columns=["tokens"], use_threads=False
        ):
            chunks += _pack(
                layout, batch["tokens"], starts[rows_read : rows_read + len(batch)]
            )
            rows_read += len(batch)
    return pa.Table.from_pylist(chunks, _SHARD_CHUNK_SCHEMA)


def _pack(
    layout: ShardLayout, documents: pa.Array, starts: np.ndarray
) -> Iterator[dict]:
    data, bounds = raw_bytes(documents)
    seq_length = layout.sequence_length
    ends = starts + np.diff(bounds) // layout.token_bytes
    fragment_bounds = lengths_to_bounds(
        (ends - 1) // seq_length - starts // seq_length + 1
    )
    row_ids = bounds_to_row_ids(fragment_bounds)
    sequence_ids = (
        starts[row_ids] // seq_length
        + np.arange(len(row_ids))
        - fragment_bounds[row_ids]
    )
    fragment_starts = np.maximum(starts[row_ids], sequence_ids * seq_length)
    sizes = np.minimum(ends[row_ids], (sequence_ids + 1) * seq_length) - fragment_starts
    target_offsets = (
        permute(sequence_ids, layout.sequences, layout.key) * seq_length
        + fragment_starts % seq_length
    )

    order = np.argsort(target_offsets)
    data, bounds = raw_bytes(
        to_binary_array(data, lengths_to_bounds(sizes) * layout.token_bytes).take(order)
    )
    (shards, offsets), sizes = (
        np.divmod(target_offsets[order], layout.shard_sequences * seq_length),
        sizes[order],
    )
    shard_bounds = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    for start, end in zip(shard_bounds, shard_bounds[1:]):
        tokens = pa.Codec("zstd", _ZSTD_LEVEL).compress(
            data[bounds[start] : bounds[end]], asbytes=True
        )
        yield {
            "shard": shards[start],
            "places": offsets[start:end],
            "sizes": sizes[start:end],
            "tokens": tokens,
        }


def _write(
    folder_uri: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_struct_array())
    for shard, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"].as_py()):
        shard_buffer = np.full(
            len(layout.slots(shard)) * layout.sequence_length,
            layout.separator,
            layout.dtype,
        )
        tokens_written = 0
        for chunk in shard_chunks:
            offsets = chunk["places"].values.to_numpy()
            sizes = chunk["sizes"].values.to_numpy()
            bounds = lengths_to_bounds(sizes)
            tokens = pa.decompress(
                chunk["tokens"].as_buffer(), bounds[-1] * layout.token_bytes, "zstd"
            )
            target_offsets = np.arange(bounds[-1]) + np.repeat(
                offsets - bounds[:-1], sizes
            )
            shard_buffer[target_offsets] = np.frombuffer(tokens, layout.dtype)
            tokens_written += int(bounds[-1])
        # Publish atomically via a temporary file. Task retries are idempotent because they write the same bytes.
        fs, path = resolve_uri(shard_uri(folder_uri, shard))
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(shard_buffer)
        fs.move(temp_path, path)
        yield pa.record_batch({"tokens": [tokens_written]})
