"""Pre-tokenization for byte-pair encoding, on whole texts or overlapping chunks.

Produces the same splits as ``PATTERN``. A pre-token boundary depends only on the classes of a few neighbouring
characters, so boundary detection is vectorised and runs several times faster than the regular expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial

import numpy as np
import tiktoken

from barrelbook.llm.ragged import Ragged, classify_code_points

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies, and the contraction suffixes it matches.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}

# Number of trailing characters in a chunk whose boundaries depend on the text that follows.
_LOOKAHEAD = 2


class Splitter:
    """Finds pre-token boundaries. Create one instance per task, as it caches character class lookups."""

    def __init__(self) -> None:
        # Unicode versions differ on recently added letters, so classify characters with tiktoken's own regex engine.
        byte_ranks = {bytes([value]): value for value in range(256)}
        probes = {
            class_id: tiktoken.Encoding(
                pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
            )
            for class_id, pattern in _CLASSES.items()
        }
        self._class_of = cache(partial(_class_of, probes))

    def piece_starts(self, texts: Ragged) -> np.ndarray:
        """Return a boolean mask of the code points that start a pre-token."""
        points, bounds = texts
        classes = classify_code_points(points, self._class_of)
        is_text_boundary = np.zeros(len(points) + 1, bool)
        is_text_boundary[bounds] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run: a space prefixes the next pre-token, others form their own.
        is_last_whitespace = (classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
        is_start[1:] &= ~(is_last_whitespace & (points == ord(" ")))
        is_start[:-1] |= is_last_whitespace

        apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start[:-1]

    def stitch(
        self, points: np.ndarray, chunk_masks: Iterable[np.ndarray], chunk_chars: int
    ) -> np.ndarray:
        """Merge the ``piece_starts`` masks of one text's overlapping chunks, which have a stride of ``chunk_chars``.

        A chunk that starts inside a pre-token may have incorrect leading boundaries. The pattern has no lookbehind,
        so the chunk is correct from the first boundary it shares with the merged mask. If none is shared because a
        pre-token spans the overlap, the chunk is split again from the last confirmed boundary.
        """
        is_start = np.zeros(len(points), bool)
        is_start[0], sync_point, confirmed_end = True, 0, 1
        for chunk_index, chunk_mask in enumerate(chunk_masks):
            start = chunk_index * chunk_chars
            end = start + len(chunk_mask)
            shared_starts = np.flatnonzero(
                is_start[start:confirmed_end]
                & chunk_mask[: max(confirmed_end - start, 0)]
            )
            if len(shared_starts):
                sync_point = start + shared_starts[0]
                is_start[sync_point:end] = chunk_mask[shared_starts[0] :]
            elif end == len(points) or chunk_mask[1:].any():
                sync_point += np.flatnonzero(is_start[sync_point:confirmed_end])[-1]
                is_start[sync_point:end] = self.piece_starts(
                    Ragged(points[sync_point:end], np.array([0, end - sync_point]))
                )
            else:
                continue
            confirmed_end = max(end - _LOOKAHEAD, sync_point + 1)
        return is_start


def _class_of(probes: dict[int, tiktoken.Encoding], character: str) -> int:
    return next(
        (
            class_id
            for class_id, probe in probes.items()
            if probe.encode_ordinary(character)
        ),
        _OTHER,
    )
