"""Ragged arrays that store many texts in one flat NumPy array, avoiding Python loops over characters or words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


class Ragged(NamedTuple):
    """Variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Ordered index ranges into ``Ragged.values``. Row ``i`` has the spans from ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def raw_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of a string or binary array, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row into one Arrow binary value. This is the inverse of ``raw_bytes``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the code points of a string array, which must not contain nulls."""
    joined = str(raw_bytes(texts).values, "utf-8")
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        lengths_to_bounds(pc.utf8_length(texts).to_numpy()),
    )


def classify_code_points(
    points: np.ndarray, classifier: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Map ``classifier`` over code points using a lookup table, calling it once per distinct character."""
    is_present = np.bincount(points[points >= 128], minlength=128) > 0
    is_present[:128] = True
    lookup_table = np.zeros(len(is_present), dtype)
    lookup_table[is_present] = [
        classifier(chr(point)) for point in np.flatnonzero(is_present)
    ]
    return lookup_table.take(points)


def folded(character: str) -> int:
    """Return the lower-case code point of a letter, combining mark or digit, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def find_runs(classes: np.ndarray, bounds: np.ndarray) -> Spans:
    """Find the maximal runs of a single class within each row, excluding class 0."""
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[nonzero_runs]
    return Spans(starts, run_bounds[nonzero_runs + 1], np.searchsorted(starts, bounds))


def tokenize_words(texts: pa.Array, separators: bytes) -> tuple[Ragged, Spans]:
    """Split on ASCII ``separators`` and return the UTF-8 words, with A-Z lower-cased, and their ``raw_bytes`` spans.

    Each word is a row with one trailing space, so consecutive rows concatenate to normalised text.
    """
    data, bounds = raw_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    words = find_runs(normalised != ord(" "), bounds)
    padded = np.insert(normalised, bounds[1:], ord(" "))
    keep_mask = padded != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    return (
        Ragged(padded[keep_mask], lengths_to_bounds(words.ends - words.starts + 1)),
        words,
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds (cumulative offsets)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Gather spans of ``values`` into a ragged array with one row per span."""
    bounds = lengths_to_bounds(ends - starts)
    return Ragged(
        values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)],
        bounds,
    )


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row as float64. Empty rows sum to 0."""
    return np.bincount(bounds_to_row_ids(bounds), values, len(bounds) - 1).astype(float)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span's content. Running time is independent of span overlap."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, _GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(powers[:size] * values, out=prefix_sums[1:])
    # Multiply by the remaining power and the modular inverse of the full power to make the hash position-independent.
    polynomial = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * np.uint64(pow(_GOLDEN_GAMMA, -size, 2**64))
    )
    return mix64(polynomial + (ends - starts).astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIXER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIXER)
    return values ^ (values >> 31)
