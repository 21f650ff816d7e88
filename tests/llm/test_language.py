"""Tests for span-level language identification, validated against brute force and held-out labels."""

from itertools import product

import numpy as np
import pytest

from barrelbook.errors import InputError
from barrelbook.llm.jobs import document_languages
from barrelbook.llm.language import viterbi_decode, fit_languages, identify_languages
from barrelbook.llm.ragged import lengths_to_bounds
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_single_pass,
    collect_by_text,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import create_df, collect_rows

LANGUAGES = {
    "open": SYLLABLES,
    "closed": "strum krach wold ength orsch yth".split(),
    "cyrillic": "да не ко ли ру ще".split(),
    "han": list("山川日月水火"),
}


def generate_language_text(language: str, seed: object, n_words: int = 30) -> str:
    return generate_text(seed, n_words, LANGUAGES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_language_text(language, doc_id), language)
        for doc_id, language in enumerate([*LANGUAGES] * 30)
    ]
    rows += [
        (200, None, "open"),
        (201, "123", "digits"),
        (202, "unlabelled", None),
        (None, "ba be", "open"),
    ]
    return fit_languages(
        create_df(spark, rows, doc_id="bigint", text="string", lang="string"),
        max_per_language=20,
    )


def test_fit_skips_languages_without_alphabetic_text(model):
    assert model.languages == sorted(LANGUAGES)


@pytest.mark.parametrize("block_words", [1, 3, 1_024])
@pytest.mark.parametrize("penalty", [0.0, 0.7, 2.0, 100.0])
def test_viterbi_paths_match_brute_force(penalty, block_words):
    bounds = lengths_to_bounds(np.array([3, 0, 7, 1, 5, 7, 2, 0]))
    scores = np.random.default_rng(3).normal(size=(3, bounds[-1]))
    scores[0, ::4] = -np.inf
    states = viterbi_decode(scores, bounds, penalty, block_words)
    for start, end in zip(bounds, bounds[1:]):
        path_scores = {
            path: scores[list(path), range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(states[start:end]) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("evidence", [0.0, 0.01, 3.0])
def test_viterbi_paths_are_independent_of_block_size_even_with_slow_convergence(
    evidence,
):
    bounds = lengths_to_bounds(np.array([0, 2_000, 64, 700]))
    scores = (
        np.random.default_rng(4).normal(0, evidence, (4, bounds[-1])).astype(np.float32)
    )
    scores[2, 0] += 1
    assert (
        viterbi_decode(scores, bounds, 12.0, 32)
        == viterbi_decode(scores, bounds, 12.0, 2_000)
    ).all()


def test_viterbi_recovers_transitions_in_million_word_sequence():
    expected = np.arange(1_000_000) // 77_777 % 3
    scores = (np.arange(3)[:, None] == expected).astype(np.float32)
    assert (
        viterbi_decode(scores, np.array([0, len(expected)]), 12.0) == expected
    ).all()


def test_segments_multilingual_text_into_spans(spark, model):
    segments = [
        (language, generate_language_text(language, "mixed", n_words))
        for language, n_words in zip(LANGUAGES, (90, 15, 15, 15))
    ]
    text = "🙂 " + ". ".join(segment for _, segment in segments)
    row = identify_languages(create_documents_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "open" and 0.4 < row.score < 0.8


def test_switch_penalty_suppresses_loanword_span_unless_script_differs(spark, model):
    prefix = generate_language_text("open", 1)
    suffix = generate_language_text("open", 2)
    docs_df = create_documents_df(
        spark, [(1, f"{prefix} yth {suffix}"), (2, f"{prefix} да {suffix}")]
    )

    def count_spans(penalty: float) -> list[tuple]:
        return collect_rows(
            identify_languages(docs_df, model, penalty).selectExpr(
                "doc_id", "size(spans)"
            )
        )

    assert count_spans(1.0) == [(1, 3), (2, 3)]
    assert count_spans(40.0) == [(1, 1), (2, 3)]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    extra_rows = [(1, "\u0301"), (2, "\u0301ba"), (3, "αβγ")]
    predictions_df = identify_languages(
        create_documents_df(
            spark, EDGE_CASE_ROWS + extra_rows, "spans", "score", "lang_pred"
        ),
        model,
    )
    rows = collect_by_text(predictions_df)
    assert predictions_df.count() == len(EDGE_CASE_ROWS + extra_rows)
    for text, row in rows.items():
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])
    assert rows[LONG_TEXT].spans == [(0, len(LONG_TEXT), "open")]
    assert (rows["αβγ"].lang_pred, rows["αβγ"].score) == ("closed", pytest.approx(0.25))
    assert_single_pass(predictions_df)


def test_language_is_undetermined_without_training_examples(spark, tmp_path):
    assert document_languages(spark, write_corpus(tmp_path / "empty")).count() == 0
    # Document 2 is held out, so its label is not used for training.
    data_dir = write_corpus(
        tmp_path / "held_out", documents=[(1, "ba be"), (2, "ba bi", "open")]
    )
    assert collect_rows(
        document_languages(spark, data_dir), "held_out", "lang_pred"
    ) == [(False, "und"), (True, "und")]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(InputError):
        fit_languages(
            spark.range(300).selectExpr("id AS doc_id", "'ba' AS text", "id AS lang")
        )


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    ground_truth_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, larger_sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
