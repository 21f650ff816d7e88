"""Per-text frequency counts of hashed terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from barrelbook.llm.kernels import to_list_array, to_struct_array

TERM_COUNTS_TYPE = "array<struct<term: bigint, count: int>>"


class SparseCounts(NamedTuple):
    """A sparse document-term count matrix in COO format, sorted by row. Rows are texts and columns are terms."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def count_known_terms(
    row_ids: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray
) -> SparseCounts:
    """Count term occurrences per text, ignoring out-of-vocabulary terms."""
    column_ids = pd.Index(vocabulary).get_indexer(terms.view(np.int64))
    in_vocabulary = column_ids >= 0
    return _count(row_ids[in_vocabulary], column_ids[in_vocabulary])


def count_all_terms(
    row_ids: np.ndarray, terms: np.ndarray, text_count: int
) -> pa.ListArray:
    """Count all terms, returning one ``TERM_COUNTS_TYPE`` array per text."""
    column_ids, vocabulary = pd.factorize(terms.view(np.int64))
    term_counts = _count(row_ids, column_ids)
    entries = to_struct_array(
        term=vocabulary[term_counts.columns], count=term_counts.counts.astype(np.int32)
    )
    return to_list_array(
        np.searchsorted(term_counts.rows, np.arange(text_count + 1)), entries
    )


def pack_counts(term_counts: SparseCounts, text_count: int) -> pa.ListArray:
    """Bit-pack each text's counts into one list of integers, the format used to collect a training sample."""
    return to_list_array(
        np.searchsorted(term_counts.rows, np.arange(text_count + 1)),
        term_counts.counts << 32 | term_counts.columns,
    )


def unpack_counts(column: pa.ChunkedArray) -> SparseCounts:
    """Decode the output of ``pack_counts`` back into a sparse matrix."""
    entries = column.combine_chunks()
    packed_values = entries.flatten().to_numpy()
    return SparseCounts(
        entries.value_parent_indices().to_numpy(),
        packed_values & 0xFFFFFFFF,
        packed_values >> 32,
    )


def _count(row_ids: np.ndarray, column_ids: np.ndarray) -> SparseCounts:
    cell_keys, counts = np.unique(row_ids << 32 | column_ids, return_counts=True)
    return SparseCounts(cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts)
