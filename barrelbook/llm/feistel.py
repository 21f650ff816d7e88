"""Keyed pseudorandom permutation of an integer range of any size, without a lookup table or a sort.

A Feistel network permutes integers with an even bit width. Cycle-walking (Black and Rogaway, 2002) reapplies it to
out-of-range results, fewer than four times on average. It is intended for shuffling, not for cryptographic use.
"""

from __future__ import annotations

import hashlib

import numpy as np

from barrelbook.llm.ragged import mix64


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply the keyed permutation of ``range(size)`` to each index, or its inverse if ``inverse`` is set."""
    permuted = np.array(indices).astype(np.uint64)
    if (permuted >= size).any():
        raise ValueError(f"Only numbers from 0 to below {size} can be permuted")
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    half_bits = ((size - 1).bit_length() + 1) // 2
    pending = np.arange(len(permuted))
    while len(pending):
        permuted[pending] = _apply_feistel_rounds(
            permuted[pending], subkeys[::-1] if inverse else subkeys, half_bits
        )
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def _apply_feistel_rounds(
    values: np.ndarray, subkeys: np.ndarray, half_bits: int
) -> np.ndarray:
    mask = np.uint64(2**half_bits - 1)
    left, right = values >> half_bits, values & mask
    for subkey in subkeys:
        left, right = right, left ^ (mix64(right ^ subkey) & mask)
    return right << half_bits | left
