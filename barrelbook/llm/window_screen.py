"""A Bloom filter over word windows (n-grams). It rules out most non-matching texts, with no false negatives."""

from __future__ import annotations

import numpy as np

from barrelbook.llm.ragged import Ragged, hash_spans, mix64, bounds_to_row_ids

# The filter is sent to every task, so its size is capped. The false positive rate rises as it fills up.
MAX_BYTES = 2**25

_NUM_PROBES = 8


class WindowPrefilter:
    """A Bloom filter sized for the windows in about ``text_bytes`` of text. Texts are passed as rows of word hashes."""

    def __init__(self, window_words: int, text_bytes: int) -> None:
        self._window_words = window_words
        self._widths: set[int] = set()
        self._bits = np.zeros(min(text_bytes + 1, MAX_BYTES), np.uint8)

    def add(self, texts: Ragged) -> None:
        """Insert every window of the texts. A text shorter than the window size is inserted as a single window."""
        widths = np.minimum(np.diff(texts.bounds), self._window_words)[
            bounds_to_row_ids(texts.bounds)
        ]
        is_window_start = _count_remaining_words(texts) >= widths
        for width in np.unique(widths).tolist():
            self._widths.add(width)
            starts = np.flatnonzero(is_window_start & (widths == width))
            hashes = hash_spans(texts.values, starts, starts + width)
            for _ in range(_NUM_PROBES):
                np.bitwise_or.at(self._bits, *self._places(hashes))
                hashes = mix64(hashes)

    def suspects(self, texts: Ragged) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an inserted window."""
        row_ids = bounds_to_row_ids(texts.bounds)
        remaining_words = _count_remaining_words(texts)
        is_candidate = np.zeros(len(texts.bounds) - 1, bool)
        for width in self._widths:
            starts = np.flatnonzero(remaining_words >= width)
            hashes = hash_spans(texts.values, starts, starts + width)
            for _ in range(_NUM_PROBES):
                byte_indices, bit_masks = self._places(hashes)
                is_set = self._bits[byte_indices] & bit_masks != 0
                starts = starts[is_set]
                hashes = mix64(hashes[is_set])
            is_candidate[row_ids[starts]] = True
        return is_candidate

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask for each hash."""
        return ((hashes >> 3) % len(self._bits)).astype(np.intp), (
            1 << (hashes & 7)
        ).astype(np.uint8)


def _count_remaining_words(texts: Ragged) -> np.ndarray:
    """For each word, count the words remaining in its text, including the word itself."""
    return np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - np.arange(
        len(texts.values)
    )
