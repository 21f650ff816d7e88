"""Byte-level byte-pair encoding (BPE) over overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are pre-tokenised into pieces in parallel and stitched together
where their piece boundaries align. Each piece is then encoded separately. The token ids are identical to those from
encoding the whole text. A single-chunk text needs no stitching, so it is encoded without a shuffle.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
)

from barrelbook.errors import InputError
from barrelbook.llm.kernels import (
    make_kernel_udf,
    to_list_array,
    make_per_task_kernel_udf,
    to_struct_array,
    unique_column_name,
    text_of,
    with_struct_fields,
)
from barrelbook.llm.pretokens import Splitter
from barrelbook.llm.ragged import (
    Ragged,
    to_binary_array,
    lengths_to_bounds,
    code_points,
    raw_bytes,
)
from barrelbook.operators.keyed import join_aggregates
from barrelbook.sources.workspace import materialize

Ranks = Mapping[bytes, int]

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 128

# The piece cache is per task. Slices are larger than the default so that more pieces are deduplicated before lookup.
_CACHED_PIECES, _SLICE_BYTES = 2**18, 2**20


def read_ranks(path: str | None = None) -> Ranks:
    """Read token ranks from a ``.tiktoken`` file, defaulting to ``DEFAULT_RANK_FILE`` in $TOKENIZER_DIR."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Give the path of a rank file, or set TOKENIZER_DIR")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise InputError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def encode(
    documents: DataFrame,
    ranks: Ranks,
    *,
    chunk_chars: int | None = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    text: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column that matches tiktoken's output with these ranks and no special tokens.

    Null or empty text yields no tokens. Only texts longer than a chunk are shuffled, and their duplicates are
    pre-tokenised once. ``chunk_chars=None`` disables chunking, so the documents are read once and never shuffled.
    """
    encode_udf = make_per_task_kernel_udf(
        partial(_Encoder, ranks, chunk_chars), "token_ids array<int>", _SLICE_BYTES
    )
    null_scans = lit(None).cast("array<binary>")
    if chunk_chars is None:
        return with_struct_fields(documents, encode_udf(text_of(text), null_scans))
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError(
            f"Chunks of {chunk_chars} characters can't overlap by {overlap_chars}"
        )

    join_key = unique_column_name(documents, "digest")
    scans_col = unique_column_name(documents, "scans")
    is_long = coalesce(octet_length(col(text).cast("string")), lit(0)) > chunk_chars
    long_docs_df = materialize(
        documents.filter(is_long).withColumn(join_key, sha2(text_of(text), 256))
    )
    scans_df = _scan_chunks(
        long_docs_df.select(join_key, text_of(text)).toDF("key", "text"),
        chunk_chars,
        overlap_chars,
    )
    joined_df = join_aggregates(
        long_docs_df, scans_df.toDF(join_key, scans_col), [join_key]
    ).drop(join_key)
    all_docs_df = joined_df.unionByName(
        documents.filter(~is_long).withColumn(scans_col, null_scans)
    )
    return with_struct_fields(all_docs_df, encode_udf(text_of(text), scans_col)).drop(
        scans_col
    )


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to concatenated bytes, so a character may span tokens. Null and unknown ids are skipped."""
    tokens = [b""] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return make_kernel_udf(
        partial(_decode, pa.array(tokens, pa.large_binary())), "binary"
    )(token_ids)


def token_ids_to_bytes(token_ids: Column | str, width: int = 4) -> Column:
    """Serialise ids as unsigned little-endian integers, skipping nulls. Each id must fit in ``width`` bytes."""
    return make_kernel_udf(partial(_token_ids_to_bytes, width), "binary")(token_ids)


def _scan_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into chunks and return their piece-start masks per ``key``, in chunk order."""
    # Use a possessive quantifier, otherwise Java's regex engine recurses at every change in character width.
    parts_df = texts_df.select(
        "key",
        regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars:d}}}+"), 0).alias(
            "parts"
        ),
    )
    chunks_expr = f"transform(parts, (part, i) -> concat_ws('', part, left(get(parts, i + 1), {overlap_chars:d})))"
    # The shuffle that deduplicates chunks of repeated texts also distributes each text across the cluster.
    chunks = parts_df.selectExpr(
        "key", f"posexplode({chunks_expr}) AS (number, chunk)"
    ).distinct()
    scan_udf = make_per_task_kernel_udf(lambda: partial(_scan, Splitter()), "binary")
    scans_df = chunks.select(
        "key", struct("number", scan_udf("chunk").alias("starts")).alias("scan")
    )
    return scans_df.groupBy("key").agg(sort_array(collect_list("scan"))["starts"])


def _scan(splitter: Splitter, chunks: pa.Array) -> pa.Array:
    chunk_code_points = code_points(chunks)
    return to_binary_array(
        splitter.piece_starts(chunk_code_points), chunk_code_points.bounds
    )


class _Encoder:
    """Kernel that encodes texts to token ids, using precomputed piece-start masks for multi-chunk texts."""

    def __init__(self, ranks: Ranks, chunk_chars: int | None) -> None:
        # The pattern matches the entire input, so tiktoken only applies BPE merges within a single piece.
        encoding = tiktoken.Encoding(
            "one piece",
            pat_str="(?s).+",
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        self._merge = lru_cache(_CACHED_PIECES)(
            partial(_merge, encoding.encode_ordinary)
        )
        self._splitter = Splitter()
        self._chunk_chars = chunk_chars

    def __call__(self, texts: pa.Array, scans: pa.Array) -> pa.Array:
        data, text_bounds = raw_bytes(texts)
        starts = np.flatnonzero(data & 0xC0 != 0x80)[self._piece_starts(texts, scans)]
        pieces = (
            to_binary_array(data, np.append(starts, len(data)))
            .view(pa.string())
            .dictionary_encode()
        )
        encoded_pieces = pa.array(
            map(self._merge, pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, piece_bounds = raw_bytes(encoded_pieces.take(pieces.indices))
        return to_struct_array(
            token_ids=to_list_array(
                piece_bounds[np.searchsorted(starts, text_bounds)] // 4,
                ids.view(np.int32),
            )
        )

    def _piece_starts(self, texts: pa.Array, scans: pa.Array) -> np.ndarray:
        if scans.null_count == len(scans):
            return self._splitter.piece_starts(code_points(texts))
        if len(texts) > 1:
            row_slices = [slice(i, i + 1) for i in range(len(texts))]
            return np.concatenate(
                [self._piece_starts(texts[row], scans[row]) for row in row_slices]
            )
        chunk_masks = (np.frombuffer(scan, bool) for scan in scans[0].as_py())
        return self._splitter.stitch(
            code_points(texts).values, chunk_masks, self._chunk_chars
        )


def _merge(encode_piece: Callable[[str], list[int]], piece: str) -> bytes:
    return array("i", encode_piece(piece)).tobytes()


def _to_ragged_ids(token_ids: pa.Array) -> Ragged:
    ids = token_ids.flatten()
    bounds = lengths_to_bounds(pc.list_value_length(token_ids).fill_null(0).to_numpy())
    if ids.null_count:
        ids, bounds = (
            ids.drop_null(),
            lengths_to_bounds(ids.is_valid().to_numpy(zero_copy_only=False))[bounds],
        )
    return Ragged(ids.to_numpy(), bounds)


def _decode(tokens: pa.Array, token_ids: pa.Array) -> pa.Array:
    ids, bounds = _to_ragged_ids(token_ids)
    unknown_id = len(tokens) - 1
    data, token_bounds = raw_bytes(
        tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return to_binary_array(data, token_bounds[bounds])


def _token_ids_to_bytes(width: int, token_ids: pa.Array) -> pa.Array:
    ids, bounds = _to_ragged_ids(token_ids)
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 256**width:
        raise ValueError(
            f"Token ids from {ids.min()} to {ids.max()} don't fit in {width} bytes"
        )
    return to_binary_array(ids.astype(f"<u{width}"), bounds)
