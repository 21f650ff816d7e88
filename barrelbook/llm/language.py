"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored by naive Bayes over character n-grams.
Viterbi decoding then finds the best label sequence for the text, with a penalty for every language switch, so a
loanword keeps the language of its sentence while a quoted sentence becomes a separate span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, map_from_arrays

from barrelbook.errors import InputError
from barrelbook.llm.kernels import (
    make_kernel_udf,
    to_list_array,
    to_struct_array,
    iter_slices,
    text_of,
    with_struct_fields,
)
from barrelbook.llm.ragged import (
    Spans,
    lengths_to_bounds,
    classify_code_points,
    code_points,
    folded,
    gather,
    hash_spans,
    bounds_to_row_ids,
    row_sums,
    find_runs,
)
from barrelbook.llm.samples import sampling_hash, sampling_threshold
from barrelbook.operators.keyed import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges of the major scripts. All other letters share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_LONGEST_GRAM, _BUCKET_BITS = 4, 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_NUM_FEATURES = _NUM_BUCKETS + _OTHER_SCRIPT + 1

# Minimum fraction of a language's words needed to assign it a script, and the smoothing mass for unseen n-grams.
_LEAST_SCRIPT_SHARE, _UNSEEN_SHARE = 0.02, 0.01

# Viterbi steps are vectorised across the texts in a slice, so slices are as large as the score matrix allows.
_SLICE_BYTES_TIMES_LANGUAGES = 2**24
_BLOCK_WORDS = 1_024

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and a mask of supported scripts, with one row per language."""

    languages: list[str]
    log_chances: np.ndarray
    scripts: np.ndarray


def fit_languages(
    documents: DataFrame,
    *,
    max_per_language: int = 2_000,
    label: str = "lang",
    id_column: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on the full text of at most ``max_per_language`` documents per language, sampled by id hash.

    Rows without a label or text are ignored, as are languages whose sample contains no letters. The model uses
    about 0.5 MB per language. Raises ``InputError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = documents.select(
        col(label).cast("string").alias("lang"),
        sampling_hash(id_column).alias("draw"),
        text_of(text).alias("text"),
    ).where("lang IS NOT NULL")
    doc_counts = (
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(f"Column {label} has more than {MAX_LANGUAGES} values")
    thresholds = {
        language: sampling_threshold(max_per_language, count)
        for language, count in doc_counts
    } or {"": 0.0}
    threshold = map_from_arrays(lit(list(thresholds)), lit(list(thresholds.values())))[
        col("lang")
    ]
    sample_df = top_per_key(
        labelled_df.where(col("draw") <= threshold),
        ["lang"],
        ["draw", "text"],
        max_per_language,
    )
    counts_df = sample_df.select("lang", "text").mapInArrow(
        _count_features, "lang string, feature bigint, count bigint"
    )
    table = (
        counts_df.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = table["lang"].unique().sort()
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts[
        pc.index_in(table["lang"], languages).to_numpy(), table["feature"].to_numpy()
    ] = table["count"].to_numpy()
    ngram_freqs, script_freqs = [
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_NUM_BUCKETS])
    ]
    log_probs = np.log((1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _NUM_BUCKETS)
    return LanguageModel(
        languages.to_pylist(), log_probs, script_freqs >= _LEAST_SCRIPT_SHARE
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text: str = "text",
) -> DataFrame:
    """Add single-language ``spans`` (code point offsets) and ``lang_pred``, the language with the most letters.

    ``score`` is that language's fraction of the letters multiplied by its posterior probability given its words.
    ``switch_penalty`` is in nats. Texts are never truncated and no shuffle is needed. Ties are broken by language
    name, and words in an unknown script score equally in all languages. Null texts and texts without letters get
    ``und``, a score of 0 and no spans, as do all texts if the model has no languages.
    """
    slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    identify_udf = make_kernel_udf(
        partial(_identify, model, switch_penalty), _RESULT_SCHEMA, slice_bytes
    )
    return with_struct_fields(documents, identify_udf(text_of(text)))


def viterbi_decode(
    scores: np.ndarray,
    bounds: np.ndarray,
    penalty: float,
    block_words: int = _BLOCK_WORDS,
) -> np.ndarray:
    """Return the per-word states that maximise each text's sum of ``scores[state, word]`` minus switch penalties.

    Backtracking takes one step per span: a state extends backwards until it trails the best by more than ``penalty``.
    """
    score_gaps = _compute_score_gaps(scores, bounds, penalty, block_words)
    is_boundary = score_gaps < -penalty
    is_boundary[:, bounds[bounds > 0] - 1] = True
    boundaries_by_state = [row.tobytes() for row in is_boundary]
    states = score_gaps.argmax(axis=0)
    span_end = len(states) - 1
    while span_end >= 0:
        prev_end = boundaries_by_state[states[span_end]].rfind(1, 0, span_end)
        states[prev_end + 1 : span_end] = states[span_end]
        span_end = prev_end
    return states


def _compute_score_gaps(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, block_words: int
) -> np.ndarray:
    """Return the score of the best path ending in each state at each word, relative to the best path overall.

    Texts are split into blocks that are processed in parallel. A block is recomputed whenever its initial gaps differ
    from the previous block's output. The result is exact and usually takes two passes, because paths converge quickly
    regardless of their initial state (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    word_indices = np.arange(bounds[-1])
    starts = word_indices[
        (word_indices - bounds[bounds_to_row_ids(bounds)]) % block_words == 0
    ]
    ends = np.append(starts[1:], len(word_indices))
    is_continuation = ~np.isin(starts, bounds)
    gaps = np.empty_like(scores)
    initial_gaps = np.zeros((len(scores), len(starts)), scores.dtype)
    stale_ids = np.arange(len(starts))
    while len(stale_ids):
        blocks = gather(word_indices, starts[stale_ids], ends[stale_ids])
        gaps[:, blocks.values] = _advance_blocks(
            scores[:, blocks.values], blocks.bounds, initial_gaps[:, stale_ids], penalty
        )
        incoming_gaps = np.where(
            is_continuation, np.fmax(gaps[:, starts - 1], -penalty), 0
        )
        stale_ids = np.flatnonzero((incoming_gaps != initial_gaps).any(axis=0))
        initial_gaps = incoming_gaps
    return gaps


def _advance_blocks(
    scores: np.ndarray, bounds: np.ndarray, initial_gaps: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute score gaps within blocks. Words are ordered by position, longest block first, to vectorise each step."""
    block_ids = bounds_to_row_ids(bounds)
    longest_first = np.argsort(-np.diff(bounds))
    positions = np.arange(len(block_ids)) - bounds[block_ids]
    step_bounds = lengths_to_bounds(np.bincount(positions))
    permutation = step_bounds[positions] + np.argsort(longest_first)[block_ids]
    gaps = np.empty_like(scores, order="C")
    prev_gaps = initial_gaps[:, longest_first]
    gaps[:, permutation] = scores
    for start, end in pairwise(step_bounds.tolist()):
        current_gaps = gaps[:, start:end]
        current_gaps += np.maximum(prev_gaps[:, : end - start], -penalty)
        current_gaps -= current_gaps.max(axis=0)
        prev_gaps = current_gaps
    return gaps.take(permutation, axis=1)


def _identify(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED],
            np.zeros((1, _NUM_BUCKETS), np.float32),
            np.ones((1, _OTHER_SCRIPT + 1)),
        )
        texts = pa.repeat("", len(texts))
    letters, words, scripts = _split_words(texts)
    scores = _score_words(model, letters, words, scripts)
    states = viterbi_decode(scores, words.bounds, penalty)

    row_ids = bounds_to_row_ids(words.bounds)
    num_langs = len(model.languages)
    letter_counts = np.bincount(
        row_ids * num_langs + states, words.ends - words.starts, len(texts) * num_langs
    ).reshape(-1, num_langs)
    dominant_lang = letter_counts.argmax(axis=1)
    is_dominant = states == dominant_lang[row_ids]
    log_likelihoods = np.array(
        [row_sums(np.where(is_dominant, row, 0), words.bounds) for row in scores]
    )
    likelihood_ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    posterior = likelihood_ratios[
        dominant_lang, np.arange(len(texts))
    ] / likelihood_ratios.sum(axis=0)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    spans = find_runs(states + 1, words.bounds)
    labelled_spans = to_struct_array(
        start=words.starts[spans.starts],
        end=words.ends[spans.ends - 1],
        lang=lang_names.take(states[spans.starts]),
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(np.diff(words.bounds), dominant_lang, num_langs)
        ),
        score=posterior
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=to_list_array(spans.bounds, labelled_spans),
    )


def _score_words(
    model: LanguageModel, letters: np.ndarray, words: Spans, scripts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of each word in each language, scoring each distinct word only once."""
    codes, unique_hashes = pd.factorize(hash_spans(letters, words.starts, words.ends))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    is_candidate = model.scripts[:, scripts[unique_indices]]
    scores = np.where(is_candidate, 0, -np.inf).astype(np.float32)
    for word_ids, buckets in _hash_ngrams(
        letters, words.starts[unique_indices], words.ends[unique_indices]
    ):
        for lang_scores, log_probs in zip(scores, model.log_chances):
            # Each letter appears in n-grams of every length, so an unscaled sum would overcount the evidence.
            lang_scores += (
                np.bincount(word_ids, log_probs.take(buckets), len(unique_hashes))
                / _LONGEST_GRAM
            )
    scores[:, ~is_candidate.any(axis=0)] = 0
    return scores.take(codes, axis=1)


def _split_words(texts: pa.Array) -> tuple[np.ndarray, Spans, np.ndarray]:
    """Return lower-cased code points, word spans and script ids. A word is a same-script run of letters and any marks."""
    points, bounds = code_points(texts)
    scripts = classify_code_points(points, _get_script_id)
    starts, ends, _ = find_runs(scripts, bounds)
    has_letter = classify_code_points(points[starts], str.isalpha, bool)
    runs_to_check = gather(points, starts[~has_letter], ends[~has_letter])
    has_letter[~has_letter] = (
        row_sums(
            classify_code_points(runs_to_check.values, str.isalpha),
            runs_to_check.bounds,
        )
        > 0
    )
    words = Spans(
        starts[has_letter],
        ends[has_letter],
        np.searchsorted(starts[has_letter], bounds),
    )
    return classify_code_points(points, folded, np.uint32), words, scripts[words.starts]


def _get_script_id(character: str) -> int:
    """Return the 1-based script id of a letter or mark, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    code_point = ord(character)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= code_point <= last for first, last in ranges):
            return script_id
    return _OTHER_SCRIPT


def _hash_ngrams(
    letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and hash buckets for the n-grams of each length. Words are padded with a space on both sides."""
    padded, bounds = gather(np.append(letters, np.uint32(0)), starts - 1, ends + 1)
    padded[bounds[:-1]] = padded[bounds[1:] - 1] = ord(" ")
    word_ids = bounds_to_row_ids(bounds)
    hashes = np.zeros(len(padded) + 1, np.uint32)
    for shift in range(_LONGEST_GRAM):
        hashes = (hashes[:-1] + padded[shift:]) * np.uint32(0x9E3779B1)
        within_word = word_ids[shift:] == word_ids[: len(hashes)]
        yield word_ids[shift:][within_word], (
            hashes[within_word] >> (32 - _BUCKET_BITS)
        ).astype(np.intp)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language. Script feature ids are offset by ``_NUM_BUCKETS``."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_NUM_FEATURES, np.int64)
            for row_slice in iter_slices(texts):
                letters, words, scripts = _split_words(texts[row_slice])
                counts[_NUM_BUCKETS:] += np.bincount(
                    scripts, minlength=_OTHER_SCRIPT + 1
                )
                for _, buckets in _hash_ngrams(letters, words.starts, words.ends):
                    counts[:_NUM_BUCKETS] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "count": counts[feature_ids],
                }
            )
