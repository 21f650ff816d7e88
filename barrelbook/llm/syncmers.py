"""Document fingerprinting with closed syncmers (Edgar, 2021), and position-aware fingerprint comparison.

A k-mer (``k`` consecutive characters) is a closed syncmer if its first or last substring of length ``s`` has the
minimum hash of all such substrings. This depends only on the k-mer, so a passage has the same *anchors* in every text
that contains it. About 2 in ``k - s + 1`` k-mers are anchors, and consecutive anchors are at most ``k - s`` apart.

A fingerprint lists a text's anchors in order. Each stores 40 bits of the k-mer's hash and an 8-bit position delta from
the previous anchor, encoded as eight Base64 characters.
"""

from __future__ import annotations

import base64
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from barrelbook.llm.kernels import (
    make_kernel_udf,
    to_list_array,
    to_struct_array,
    text_of,
    with_struct_fields,
)
from barrelbook.llm.ragged import (
    Spans,
    to_binary_array,
    lengths_to_bounds,
    code_points,
    hash_spans,
    bounds_to_row_ids,
    raw_bytes,
)

K, S = 32, 6

_ANCHOR_BYTES = 6
_ANCHOR_CHARACTERS = 8
_HASH_BITS = 40
_STEP_BITS = 8


def syncmer_fingerprint(text: str = "text", k: int = K, s: int = S) -> Column:
    """Compute the fingerprint of a full text of any length.

    Identical texts have identical fingerprints. If the minimum hash is tied, a k-mer is an anchor if either end has it.
    A text too short to contain an anchor becomes a single anchor. A null or empty text has an empty fingerprint.
    """
    if not 0 < s < k < s + 2**_STEP_BITS:
        raise ValueError(
            f"s must be at least 1, and k from 1 to {2**_STEP_BITS - 1} more; they are {s} and {k}"
        )
    return make_kernel_udf(partial(_compute_fingerprints, k, s), "string")(
        text_of(text)
    )


def with_fingerprint(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    k: int = K,
    s: int = S,
) -> DataFrame:
    """Add each text's ``syncmer_fingerprint`` as the column ``name``. Does not trigger a shuffle."""
    return with_struct_fields(
        documents, struct(syncmer_fingerprint(text, k, s).alias(name))
    )


def extract_anchors(fingerprint_column: str) -> Column:
    """Decode a fingerprint into anchors with a ``hash`` and a code point ``position``. Null gives an empty array."""
    return make_kernel_udf(
        _list_anchors, "array<struct<hash: bigint, position: bigint>>"
    )(text_of(fingerprint_column))


def compare_fingerprints(fingerprint_column: str, other_column: str) -> Column:
    """Return the similarity of two fingerprints (``likeness``, from 0 to 1) and the ``passages`` their texts share.

    Anchors are matched by hash, with duplicates paired in order. A passage is a run of matches with the same offset;
    it records the position of its first anchor in both texts and of its last anchor in the first text. An isolated
    match is ignored as coincidental unless its offset is zero. Similarity is the fraction of both texts' anchors in
    passages. It is 1 for identical fingerprints, including when both are empty or null, and 0 if only one is.
    """
    passage_type = (
        "struct<start: bigint, other_start: bigint, last: bigint, anchors: bigint>"
    )
    compare_udf = make_kernel_udf(
        _compare, f"likeness double, passages array<{passage_type}>"
    )
    return compare_udf(text_of(fingerprint_column), text_of(other_column))


def hash_substrings(codepoints: np.ndarray, s: int) -> np.ndarray:
    """Hash each sliding window of ``s`` code points."""
    num_windows = max(len(codepoints) - s + 1, 0)
    hashes = np.zeros(num_windows, np.uint32)
    for offset in range(s):
        hashes += codepoints[offset : offset + num_windows]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _find_syncmers(codepoints: np.ndarray, bounds: np.ndarray, k: int, s: int) -> Spans:
    hashes = hash_substrings(codepoints, s)
    num_kmers = max(len(codepoints) - k + 1, 0)
    min_hashes, window_size = hashes, 1
    while window_size < k - s + 1:
        step = min(window_size, k - s + 1 - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    starts = np.flatnonzero(
        np.minimum(hashes[:num_kmers], hashes[k - s :]) == min_hashes
    )
    starts = starts[
        starts + k <= bounds[1:][bounds_to_row_ids(np.searchsorted(starts, bounds))]
    ]

    anchor_bounds = np.searchsorted(starts, bounds)
    short_rows = np.flatnonzero((np.diff(anchor_bounds) == 0) & (np.diff(bounds) > 0))
    starts, ends = np.insert(
        starts, anchor_bounds[short_rows], bounds[short_rows]
    ), np.insert(starts + k, anchor_bounds[short_rows], bounds[short_rows + 1])
    return Spans(starts, ends, np.searchsorted(starts, bounds))


def _compute_fingerprints(k: int, s: int, texts: pa.Array) -> pa.Array:
    codepoints, bounds = code_points(texts)
    anchors = _find_syncmers(codepoints, bounds, k, s)
    previous_starts = np.maximum(
        np.append(0, anchors.starts)[:-1], bounds[bounds_to_row_ids(anchors.bounds)]
    )
    hashes = hash_spans(codepoints, anchors.starts, anchors.ends) >> (64 - _HASH_BITS)
    packed_anchors = (
        hashes << _STEP_BITS | (anchors.starts - previous_starts).astype(np.uint64)
    ).astype("<u8")
    encoded = base64.b64encode(
        packed_anchors.view(np.uint8).reshape(-1, 8)[:, :_ANCHOR_BYTES].tobytes()
    )
    return to_binary_array(
        np.frombuffer(encoded, np.uint8), anchors.bounds * _ANCHOR_CHARACTERS
    ).view(pa.string())


def _decode(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode fingerprints into anchor hashes, anchor positions and per-fingerprint bounds."""
    encoded, bounds = raw_bytes(fingerprints)
    bounds = bounds // _ANCHOR_CHARACTERS
    padded = np.zeros((bounds[-1], 8), np.uint8)
    padded[:, :_ANCHOR_BYTES] = np.frombuffer(
        base64.b64decode(encoded), np.uint8
    ).reshape(-1, _ANCHOR_BYTES)
    packed_anchors = padded.view("<i8").ravel()
    cumulative_deltas = lengths_to_bounds(packed_anchors & (2**_STEP_BITS - 1))
    return (
        packed_anchors >> _STEP_BITS,
        cumulative_deltas[1:]
        - np.repeat(cumulative_deltas[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def _list_anchors(fingerprints: pa.Array) -> pa.Array:
    hashes, positions, bounds = _decode(fingerprints)
    return to_list_array(bounds, to_struct_array(hash=hashes, position=positions))


def _compare(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
    (hashes, positions, bounds), (other_hashes, other_positions, other_bounds) = (
        _decode(fingerprints),
        _decode(others),
    )
    row_ids = bounds_to_row_ids(bounds)
    indices, other_indices = _match_keys(
        row_ids << _HASH_BITS | hashes,
        bounds_to_row_ids(other_bounds) << _HASH_BITS | other_hashes,
    )
    row_ids = row_ids[indices]
    positions = positions[indices]
    other_positions = other_positions[other_indices]

    offsets = other_positions - positions
    run_starts = np.flatnonzero(
        (np.diff(row_ids, prepend=-1) != 0) | (np.diff(offsets, prepend=0) != 0)
    )
    run_lengths = np.diff(run_starts, append=len(row_ids))
    is_passage = (run_lengths > 1) | (offsets[run_starts] == 0)
    run_starts = run_starts[is_passage]
    run_lengths = run_lengths[is_passage]
    passages = to_struct_array(
        start=positions[run_starts],
        other_start=other_positions[run_starts],
        last=positions[run_starts + run_lengths - 1],
        anchors=run_lengths,
    )
    shared_counts = np.bincount(row_ids[run_starts], run_lengths, len(fingerprints))
    total_counts = np.diff(bounds) + np.diff(other_bounds)
    return to_struct_array(
        likeness=np.where(
            total_counts, 2 * shared_counts / np.maximum(total_counts, 1), 1.0
        ),
        passages=to_list_array(
            np.searchsorted(row_ids[run_starts], np.arange(len(bounds))), passages
        ),
    )


def _match_keys(
    keys: np.ndarray, other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in ``keys`` order, pairing the n-th occurrence of a key on each side."""
    order = np.argsort(keys, kind="stable")
    other_order = np.argsort(other_keys, kind="stable")
    sorted_keys = keys[order]
    other_sorted_keys = np.append(other_keys[other_order], np.iinfo(np.int64).max)
    indices = np.arange(len(keys))
    occurrence_ranks = indices - np.maximum.accumulate(
        np.where(np.diff(sorted_keys, prepend=-1), indices, 0)
    )
    candidates = np.minimum(
        np.searchsorted(other_sorted_keys, sorted_keys) + occurrence_ranks,
        len(other_keys),
    )
    is_match = other_sorted_keys[candidates] == sorted_keys
    match_indices = np.full(len(keys), -1)
    match_indices[order[is_match]] = other_order[candidates[is_match]]
    return np.flatnonzero(match_indices >= 0), match_indices[match_indices >= 0]
