"""Statistical tests of whether a token was sampled uniformly from its encoding's alphabet.

Generated keys pass. Words, identifiers and sequential values fail because of skewed symbol or character class
frequencies, long runs of one class, or serial correlation. The p-values use large-sample approximations.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barrelbook.llm.ragged import (
    Ragged,
    code_points,
    gather,
    hash_spans,
    bounds_to_row_ids,
    row_sums,
)

MIN_TOKEN_LENGTH = 16

# Alphabets of common encodings, smallest first. A token is assigned the first one that contains all its symbols.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper-case hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper-case base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Per ASCII character: a bitmask of the encodings that contain it, and its class (1 upper case, 2 lower case, else 0).
_ENCODING_MASKS = np.array(
    [
        sum(
            (chr(code) in alphabet) << bit
            for bit, alphabet in enumerate(ENCODINGS.values())
        )
        for code in range(128)
    ],
    np.uint8,
)
_CHAR_CLASSES = np.array(
    [chr(code).isupper() + 2 * chr(code).islower() for code in range(128)]
)
# Pools are the character classes plus a separate one for the letters most common in words.
_CHAR_POOLS = _CHAR_CLASSES + [chr(code) in "etaoinsrl" for code in range(128)]
_ALPHANUMERIC_MASK = 1 << list(ENCODINGS).index("base62")


class Tokens(NamedTuple):
    """Per-token test results: source row, code point offsets, hash, encoding index and p-value."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    encodings: np.ndarray
    p_values: np.ndarray


def run_randomness_tests(texts: pa.Array) -> Tokens:
    """Test every long run of an encoding's symbols, skipping single-class runs such as plain words and numbers.

    A run that contains punctuation, such as a path, is tested both as a whole and segment by segment.
    """
    points, bounds = code_points(texts)
    # Append a zero sentinel to each text so that runs can't cross text boundaries.
    symbols = np.insert(np.minimum(points, 127).astype(np.uint8), bounds[1:], 0)
    bounds = bounds + range(len(bounds))
    symbol_masks = _ENCODING_MASKS.take(symbols)
    spans = np.concatenate(
        [
            _find_long_runs(symbol_masks != 0),
            _find_long_runs(symbol_masks & _ALPHANUMERIC_MASK != 0),
        ]
    )
    starts, ends = np.unique(spans, axis=0).T
    token_chars, token_bounds = gather(symbols, starts, ends)
    encoding_masks = np.bitwise_and.reduceat(
        _ENCODING_MASKS[token_chars], token_bounds[:-1]
    )
    has_mixed_classes = (
        np.bitwise_count(
            np.bitwise_or.reduceat(1 << _CHAR_CLASSES[token_chars], token_bounds[:-1])
        )
        > 1
    )
    is_valid = has_mixed_classes & (encoding_masks != 0)
    hashes = hash_spans(token_chars, token_bounds[:-1], token_bounds[1:])[is_valid]
    starts = starts[is_valid]
    ends = ends[is_valid]
    encodings = np.bitwise_count(
        ~encoding_masks[is_valid] & (encoding_masks[is_valid] - 1)
    ).astype(np.int64)

    p_values = np.empty(len(starts))
    alphabets = list(ENCODINGS.values())
    for encoding in np.unique(encodings):
        in_encoding = encodings == encoding
        p_values[in_encoding] = compute_combined_p_values(
            gather(symbols, starts[in_encoding], ends[in_encoding]), alphabets[encoding]
        )
    row_ids = np.searchsorted(bounds, starts, "right") - 1
    return Tokens(
        row_ids,
        starts - bounds[row_ids],
        ends - bounds[row_ids],
        hashes,
        encodings,
        p_values,
    )


def compute_combined_p_values(tokens: Ragged, alphabet: str) -> np.ndarray:
    """Run all four tests on each token of ASCII codes and combine the p-values using Fisher's method."""
    alphabet_codes = np.frombuffer(alphabet.encode(), np.uint8)
    tests = (symbol_uniformity, pooled_uniformity, kind_runs, serial_correlation)
    half_statistic = -sum(
        np.log(np.maximum(test(tokens, alphabet_codes), 1e-100)) for test in tests
    )
    return np.minimum(
        np.exp(-half_statistic)
        * sum(half_statistic**k / math.factorial(k) for k in range(len(tests))),
        1,
    )


def symbol_uniformity(tokens: Ragged, alphabet: np.ndarray) -> np.ndarray:
    """Chi-squared test that all symbols are equally frequent."""
    lengths = np.diff(tokens.bounds)
    cells, counts = np.unique(
        bounds_to_row_ids(tokens.bounds) << 7 | tokens.values, return_counts=True
    )
    sum_of_squares = np.bincount(cells >> 7, counts.astype(float) ** 2, len(lengths))
    return _chi_squared_tail(
        sum_of_squares * len(alphabet) / lengths - lengths, len(alphabet) - 1
    )


def pooled_uniformity(tokens: Ragged, alphabet: np.ndarray) -> np.ndarray:
    """Chi-squared test over four symbol pools, which retains power for tokens shorter than their alphabet."""
    pool_probs = np.bincount(_CHAR_POOLS[alphabet], minlength=4) / len(alphabet)
    lengths = np.diff(tokens.bounds)
    observed = np.bincount(
        4 * bounds_to_row_ids(tokens.bounds) + _CHAR_POOLS[tokens.values],
        minlength=4 * len(lengths),
    ).reshape(-1, 4)
    expected = lengths[:, None] * pool_probs[pool_probs > 0]
    return _chi_squared_tail(
        ((observed[:, pool_probs > 0] - expected) ** 2 / expected).sum(axis=1),
        expected.shape[1] - 1,
    )


def kind_runs(tokens: Ragged, alphabet: np.ndarray) -> np.ndarray:
    """Two-sided runs test on the number of character class changes."""
    class_probs = np.bincount(_CHAR_CLASSES[alphabet]) / len(alphabet)
    num_pairs = np.diff(tokens.bounds) - 1
    classes = _CHAR_CLASSES[tokens.values]
    p_same_pair = (class_probs**2).sum()
    p_same_triple = (class_probs**3).sum()
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    num_changes = _sum_over_transitions(classes != np.roll(classes, 1), tokens.bounds)
    return 2 * _normal_tail(
        np.abs(num_changes - num_pairs * (1 - p_same_pair)) / np.sqrt(variance)
    )


def serial_correlation(tokens: Ragged, alphabet: np.ndarray) -> np.ndarray:
    """Two-sided test for lag-1 autocorrelation of the symbols' alphabet indices."""
    indices = np.arange(len(alphabet))
    standardised = np.zeros(128)
    standardised[alphabet] = (indices - indices.mean()) / indices.std()
    values = standardised[tokens.values]
    product_sums = _sum_over_transitions(values * np.roll(values, 1), tokens.bounds)
    return 2 * _normal_tail(np.abs(product_sums) / np.sqrt(np.diff(tokens.bounds) - 1))


def _find_long_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end of each run of at least ``MIN_TOKEN_LENGTH`` true values."""
    spans = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
    return spans[spans[:, 1] - spans[:, 0] >= MIN_TOKEN_LENGTH]


def _sum_over_transitions(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum adjacent-pair values per token, excluding the first symbol because it has no predecessor."""
    return row_sums(values, bounds) - values[bounds[:-1]]


def _chi_squared_tail(statistic: np.ndarray, degrees_of_freedom: int) -> np.ndarray:
    """Approximate the chi-squared survival function using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (np.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(variance)
    )


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc, otypes=[float])(z_scores / math.sqrt(2)) / 2
