"""A toxicity classifier trained only on confirmed toxic documents and unlabelled text.

Moderation yields confirmed toxic examples but no confirmed clean ones. Non-negative positive-unlabelled learning
(Kiryo, Niu, du Plessis and Sugiyama, 2017) needs no negative labels. Given the fraction of toxic text, the ``prior``,
the risk on clean text is estimated by subtracting the toxic contribution from the risk on unlabelled text:

    risk = prior * missed(confirmed) + max(0, flagged(unlabelled) - prior * flagged(confirmed))

Clamping at zero prevents overfitting to the confirmed examples. The classifier is linear in words and word stems,
with non-negative weights so that benign words cannot offset toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, lit, struct

from barrelbook.llm.kernels import (
    make_kernel_udf,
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
from barrelbook.llm.samples import take_bounded_sample, fetch_texts
from barrelbook.llm.terms import (
    TERM_COUNTS_TYPE,
    SparseCounts,
    count_all_terms,
    count_known_terms,
    pack_counts,
    unpack_counts,
)
from barrelbook.sources.workspace import materialize, scratch_space

# Word prefixes of these lengths also count as terms, so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)

_TYPICAL_WORDS, _FEWEST_WORDS = 256, 64
_MIN_LOG_LIKELIHOOD_RATIO = 2.0
_STEPS, _STEP_SIZE, _SPARSITY = 300, 0.15, 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per hashed ``vocabulary`` term. ``bias`` is the log-odds when no term occurs."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 4_000,
    max_unlabelled: int = 12_000,
    max_terms: int = 4_096,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on ``documents``, given the estimated toxic fraction ``prior`` and the toxic ids in ``confirmed_df``.

    Training reads the full texts of at most ``max_confirmed`` confirmed and ``max_unlabelled`` arbitrary documents,
    sampled by id. Spark selects at most ``max_terms`` terms, and only their counts are collected to the driver.
    Rows with a null id are ignored, and duplicate ids count once. With no confirmed documents, or with a prior
    of 0, the model flags nothing.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, not {prior}")
    toxic_df = take_bounded_sample(
        confirmed_df.select(id_column).distinct(), max_confirmed, id_column
    )
    unlabelled_df = take_bounded_sample(
        documents.select(id_column), max_unlabelled, id_column
    )
    labels_df = toxic_df.withColumn("label", lit(1)).union(
        unlabelled_df.withColumn("label", lit(0))
    )
    with scratch_space(documents.sparkSession) as scratch_dir:
        sample_df = materialize(
            fetch_texts(documents, labels_df, id_column, text), scratch_dir
        )
        vocabulary, log_likelihood_ratios = _select_informative_terms(
            sample_df, prior, max_terms
        )
        features_udf = make_kernel_udf(
            partial(_extract_features, vocabulary),
            "terms array<bigint>, n_words bigint",
        )
        table = (
            with_struct_fields(sample_df, features_udf("text")).drop("text").toArrow()
        )
    table = table.sort_by([("label", "ascending"), ("id", "ascending")])
    is_confirmed = table["label"].to_numpy() == 1
    if not prior or not is_confirmed.any() or is_confirmed.all():
        return ToxicityModel(vocabulary, np.zeros(len(vocabulary)), -np.inf)
    term_counts = unpack_counts(table["terms"])
    # The L1 penalty is stronger for terms with less evidence and for smaller samples.
    l1_penalty = _SPARSITY / np.sqrt(log_likelihood_ratios * len(table))
    params = minimise_risk(
        term_counts,
        _compute_feature_values(term_counts, table["n_words"].to_numpy()),
        is_confirmed,
        prior,
        l1_penalty,
    )
    return ToxicityModel(vocabulary, params[:-1], params[-1])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5). Does not trigger a shuffle.

    Texts are never truncated. A null or empty text gets the model's minimum score, and identical texts get
    identical scores.
    """
    return with_struct_fields(
        documents,
        make_kernel_udf(partial(_score, model), "score double, predicted int")(
            text_of(text)
        ),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving all columns unchanged."""
    nested_df = documents.select(col(text).alias("text"), struct("*").alias("row"))
    return score_toxicity(nested_df, model).filter("predicted = 0").select("row.*")


def minimise_risk(
    term_counts: SparseCounts,
    feature_values: np.ndarray,
    is_confirmed: np.ndarray,
    prior: float,
    l1_penalty: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative risk under the sigmoid loss with Adam. Return the term weights followed by the bias."""
    toxic_weights = prior * is_confirmed / is_confirmed.sum()
    clean_weights = ~is_confirmed / (~is_confirmed).sum() - toxic_weights
    params = np.append(np.zeros(len(l1_penalty)), np.log(prior / max(1 - prior, 1e-6)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        probabilities = _predict_probabilities(
            term_counts, feature_values, params[:-1], params[-1], len(is_confirmed)
        )
        # A negative risk on clean text indicates overfitting, so take a gradient ascent step on that risk instead.
        loss_weights = (
            clean_weights - toxic_weights
            if clean_weights @ probabilities >= 0
            else -clean_weights
        )
        logit_gradients = loss_weights * probabilities * (1 - probabilities)
        term_gradients = np.bincount(
            term_counts.columns,
            feature_values * logit_gradients[term_counts.rows],
            len(l1_penalty),
        )
        gradient = np.append(term_gradients + l1_penalty, logit_gradients.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params -= _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _select_informative_terms(
    sample_df: DataFrame, prior: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms estimated to occur mostly in toxic documents, with log-likelihood ratios against chance."""
    num_confirmed, num_unlabelled = sample_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    terms_df = sample_df.select(
        "label", inline(make_kernel_udf(_count_terms, TERM_COUNTS_TYPE)("text"))
    )
    frequencies_df = terms_df.groupBy("term").agg(
        F.sum("label").alias("seen"),
        (
            (expr("count_if(label = 0)") + 1) * (num_confirmed / max(num_unlabelled, 1))
        ).alias("expected"),
    )
    candidates_df = frequencies_df.filter(
        f"seen > expected AND {float(prior)} * seen / expected >= 0.5"
    )
    scored_df = candidates_df.selectExpr(
        "term", "seen * ln(seen / expected) - (seen - expected) AS evidence"
    )
    top_terms_df = (
        scored_df.filter(f"evidence >= {_MIN_LOG_LIKELIHOOD_RATIO}")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    table = top_terms_df.toArrow()
    return table["term"].to_numpy(), table["evidence"].to_numpy()


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row id and hash of every word and stem, and the word count of each text."""
    codepoints, bounds = code_points(texts)
    letters = classify_code_points(codepoints, folded, np.uint32)
    words = find_runs(letters != 0, bounds)
    long_word_indices = [
        np.flatnonzero(words.ends - words.starts > length) for length in STEM_LENGTHS
    ]
    word_indices = np.concatenate([np.arange(len(words.starts)), *long_word_indices])
    ends = np.concatenate(
        [
            words.ends,
            *[
                words.starts[indices] + length
                for indices, length in zip(long_word_indices, STEM_LENGTHS)
            ],
        ]
    )
    return (
        bounds_to_row_ids(words.bounds)[word_indices],
        hash_spans(letters, words.starts[word_indices], ends),
        np.diff(words.bounds),
    )


def _count_terms(texts: pa.Array) -> pa.Array:
    row_ids, terms, _ = _extract_terms(texts)
    return count_all_terms(row_ids, terms, len(texts))


def _extract_features(vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    row_ids, terms, n_words = _extract_terms(texts)
    return to_struct_array(
        terms=pack_counts(count_known_terms(row_ids, terms, vocabulary), len(texts)),
        n_words=n_words,
    )


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    row_ids, terms, n_words = _extract_terms(texts)
    term_counts = count_known_terms(row_ids, terms, model.vocabulary)
    scores = _predict_probabilities(
        term_counts,
        _compute_feature_values(term_counts, n_words),
        model.weights,
        model.bias,
        len(texts),
    )
    return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))


def _compute_feature_values(
    term_counts: SparseCounts, n_words: np.ndarray
) -> np.ndarray:
    """Compute sublinear term frequencies, slightly downweighting long texts since they match more terms by chance."""
    return (
        np.sqrt(term_counts.counts)
        * (_TYPICAL_WORDS / np.maximum(n_words[term_counts.rows], _FEWEST_WORDS))
        ** 0.25
    )


def _predict_probabilities(
    term_counts: SparseCounts,
    feature_values: np.ndarray,
    weights: np.ndarray,
    bias: float,
    text_count: int,
) -> np.ndarray:
    log_odds = (
        np.bincount(
            term_counts.rows, feature_values * weights[term_counts.columns], text_count
        )
        + bias
    )
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
