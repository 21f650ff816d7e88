"""A k-nearest-neighbours (k-NN) document quality classifier.

Each text is represented as a bag of terms: words, separators, capitalisation patterns and word recurrence distances.
Latent semantic analysis (LSA; Deerwester et al., 1990), fitted on the labelled texts, reduces the dimensionality.
The labelled vectors are broadcast, and documents are scored in batches by exact nearest-neighbour search.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, inline

from barrelbook.llm.kernels import (
    make_kernel_udf,
    make_per_task_kernel_udf,
    to_struct_array,
    text_of,
    with_struct_fields,
)
from barrelbook.llm.ragged import (
    classify_code_points,
    code_points,
    folded,
    hash_spans,
    bounds_to_row_ids,
    find_runs,
)
from barrelbook.llm.samples import take_bounded_sample, fetch_texts, get_known_labels
from barrelbook.llm.terms import (
    TERM_COUNTS_TYPE,
    SparseCounts,
    count_all_terms,
    count_known_terms,
    pack_counts,
    unpack_counts,
)
from barrelbook.sources.workspace import materialize, scratch_space

_BLOCK_ROWS = 256

# Cosine similarities within this tolerance are treated as ties, since float32 can't distinguish them.
_TIE_TOLERANCE = 1e-6

# Vote weight of the class prior (the fraction of positive labels). It only acts as a tie-breaker or fallback.
_BASE_VOTE_WEIGHT = 1e-6

# Term id offsets for capitalisation and recurrence features. Words and punctuation use 64-bit hashes instead.
_CAPITALS_TERMS, _RECURRENCE_TERMS = 0, 4


class QualityModel(NamedTuple):
    """Labelled unit ``vectors`` and the ``projection`` from ``vocabulary`` term counts to their latent space."""

    vocabulary: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8_000,
    max_terms: int = 1_024,
    dimensions: int = 48,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the LSA model on the full text of at most ``max_examples`` labelled documents, sampled by id hash.

    The vocabulary is the top ``max_terms`` terms by document frequency. These limits bound all collected and broadcast
    data. Rows with a null id or a label other than 0 or 1 are ignored, and examples are deduplicated by id.
    """
    sampled_labels_df = take_bounded_sample(
        get_known_labels(documents, labels, label, id_column), max_examples, id_column
    )
    with scratch_space(documents.sparkSession) as scratch:
        sample_df = materialize(
            fetch_texts(documents, sampled_labels_df, id_column, text), scratch
        )
        terms_df = sample_df.select(
            inline(make_kernel_udf(_count_terms, TERM_COUNTS_TYPE)("text"))
        )
        top_terms = (
            terms_df.groupBy("term")
            .count()
            .orderBy(desc("count"), "term")
            .limit(max_terms)
            .toArrow()
        )
        vocabulary = top_terms["term"].to_numpy()
        features_udf = make_kernel_udf(
            partial(_extract_features, vocabulary), "array<bigint>"
        )
        examples = (
            sample_df.select("id", "label", features_udf("text").alias("terms"))
            .toArrow()
            .sort_by("id")
        )
    idf = (
        1 + np.log((1 + len(examples)) / (1 + top_terms["count"].to_numpy()))
    ).astype(np.float32)
    term_freqs = _build_dampened_matrix(
        unpack_counts(examples["terms"]), len(examples), len(vocabulary)
    )
    tfidf = _normalise_rows(term_freqs * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, -dimensions:]
    return QualityModel(
        vocabulary,
        projection,
        _normalise_rows(term_freqs @ projection),
        examples["label"].to_numpy(),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 9, text: str = "text"
) -> DataFrame:
    """Add ``score``, computed by ``knn_vote``, and ``predicted``, which is 1 when the score is at least 0.5.

    Texts are never truncated and no shuffle is needed. A text that is null, empty or dissimilar to every example
    gets the fraction of examples labelled 1, or 0.5 if there are no examples.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    score_udf = make_per_task_kernel_udf(
        lambda: partial(_score, QualityModel(*broadcast_model.value), neighbours),
        "score double, predicted int",
    )
    return with_struct_fields(documents, score_udf(text_of(text)))


def embed(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Embed each text as a unit vector in the latent space, or a zero vector if it has no in-vocabulary terms."""
    term_freqs = _build_dampened_matrix(
        count_known_terms(*_extract_terms(texts), model.vocabulary),
        len(texts),
        len(model.vocabulary),
    )
    return _normalise_rows(term_freqs @ model.projection)


def knn_vote(model: QualityModel, vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Return the mean label of the k nearest examples, weighted by cosine similarity. Ties at rank k are included."""
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.vectors.T
    kth = max(len(model.labels) - neighbours, 0)
    thresholds = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
    )
    row_ids, neighbour_ids = np.divmod(
        np.flatnonzero(similarities >= thresholds[:, None]), len(model.labels)
    )
    weights = similarities[row_ids, neighbour_ids].astype(float)
    positive_votes = (
        np.bincount(row_ids, weights * model.labels[neighbour_ids], len(vectors))
        + _BASE_VOTE_WEIGHT * model.labels.mean()
    )
    return positive_votes / (
        np.bincount(row_ids, weights, len(vectors)) + _BASE_VOTE_WEIGHT
    )


def _score(model: QualityModel, neighbours: int, texts: pa.Array) -> pa.Array:
    batches = (
        texts[start : start + _BLOCK_ROWS]
        for start in range(0, len(texts), _BLOCK_ROWS)
    )
    scores = np.concatenate(
        [knn_vote(model, embed(model, batch), neighbours) for batch in batches]
    )
    return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row id and hash of every term occurrence."""
    points, bounds = code_points(texts)
    letters = classify_code_points(points, folded, np.uint32)
    words = find_runs(letters != 0, bounds)
    separators = find_runs(letters == 0, bounds)
    row_ids = bounds_to_row_ids(words.bounds)
    word_hashes = hash_spans(letters, words.starts, words.ends)
    case_flags = classify_code_points(
        points[words.starts], str.isupper
    ) + 2 * classify_code_points(points[words.ends - 1], str.isupper)
    terms = [
        word_hashes,
        _CAPITALS_TERMS + case_flags.astype(np.uint64),
        _RECURRENCE_TERMS + _compute_recurrence_bits(row_ids, word_hashes),
        hash_spans(points, separators.starts, separators.ends),
    ]
    return np.concatenate(
        [row_ids, row_ids, row_ids, bounds_to_row_ids(separators.bounds)]
    ), np.concatenate(terms)


def _compute_recurrence_bits(
    row_ids: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the bit length of each word's distance from its previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(
        pd.factorize(word_hashes)[0] << 32 | np.arange(len(word_hashes))
    )
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (np.diff(row_ids[positions]) == 0)
    bit_lengths = np.zeros(len(word_hashes), np.uint64)
    bit_lengths[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return bit_lengths


def _count_terms(texts: pa.Array) -> pa.Array:
    return count_all_terms(*_extract_terms(texts), len(texts))


def _extract_features(vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    return pack_counts(
        count_known_terms(*_extract_terms(texts), vocabulary), len(texts)
    )


def _build_dampened_matrix(
    term_counts: SparseCounts, num_rows: int, num_columns: int
) -> np.ndarray:
    matrix = np.zeros((num_rows, num_columns), np.float32)
    matrix[term_counts.rows, term_counts.columns] = np.sqrt(term_counts.counts)
    return matrix


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
