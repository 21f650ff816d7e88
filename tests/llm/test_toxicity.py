"""Tests for the positive-unlabelled (PU) toxicity classifier against held-out labels."""

import random

import numpy as np
import pytest

from barrelbook.llm.jobs import toxicity_scores
from barrelbook.llm.terms import SparseCounts
from barrelbook.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    minimise_risk,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_single_pass,
    collect_by_text,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_rows

# Made-up insults.
INSULTS = ["grumph", "snarkwit", "blorth", "wretchling"]


def generate_toxic_text(seed: int) -> str:
    return " ".join([generate_text(seed), *random.Random(seed).choices(INSULTS, k=3)])


CORPUS = [
    (doc_id, generate_toxic_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id))
    for doc_id in range(600)
]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = create_documents_df(
        spark, CORPUS + EDGE_CASE_ROWS, "label", "id", "terms"
    )
    return fit_toxicity(
        corpus_df, corpus_df.filter("doc_id % 15 = 0"), prior=0.2, max_unlabelled=500
    )


def test_detects_unseen_toxic_texts_without_negative_labels(spark, model):
    unseen_rows = [
        (doc_id, generate_toxic_text(doc_id) if doc_id % 2 else generate_text(doc_id))
        for doc_id in range(1_000, 1_100)
    ]
    scored_df = score_toxicity(create_documents_df(spark, unseen_rows), model)
    assert collect_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, doc_id % 2) for doc_id, _ in unseen_rows
    ]


def test_class_prior_corrects_for_positives_in_unlabelled_data():
    is_labelled_positive = np.arange(1_020) < 20
    rows_with_term = np.arange(320)
    term_counts = SparseCounts(rows_with_term, np.zeros(320, int), np.ones(320))

    def fit_log_odds(prior: float) -> float:
        return minimise_risk(
            term_counts, np.ones(320), is_labelled_positive, prior, np.zeros(1)
        ).sum()

    assert fit_log_odds(0.3) > 2 and fit_log_odds(0.02) < -2


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    is_labelled_positive = np.arange(100) < 20
    unique_terms = np.arange(20)
    weights = minimise_risk(
        SparseCounts(unique_terms, unique_terms, np.ones(20)),
        np.ones(20),
        is_labelled_positive,
        0.3,
        np.zeros(20),
    )
    positive_score, unlabelled_score = 1 / (
        1 + np.exp(-np.array([weights[0] + weights[-1], weights[-1]]))
    )
    assert unlabelled_score - 0.3 * positive_score > -0.02


def test_handles_edge_cases_and_column_collisions(spark, model):
    text_with_toxic_suffix = generate_text(1, 5_000) + " ".join(["", *INSULTS * 5])
    scored_df = score_toxicity(
        create_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (1, text_with_toxic_suffix)],
            "Score",
            "predicted",
            "_record0",
        ),
        model,
    )
    rows = collect_by_text(scored_df)
    assert scored_df.count() == len(EDGE_CASE_ROWS) + 1
    assert [text for text, row in rows.items() if row.predicted] == [
        text_with_toxic_suffix
    ]
    assert (
        0
        <= rows[None].score
        == rows[""].score
        == min(row.score for row in rows.values())
    )
    assert rows[""]["_record0"] == "given"
    assert_single_pass(scored_df.filter("predicted = 1"))


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    corpus_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, generate_toxic_text(1))], "score", "row"
    )
    assert collect_rows(drop_toxic(corpus_df, model)) == collect_rows(
        corpus_df.filter("doc_id IS DISTINCT FROM 1")
    )


def test_flags_nothing_without_labelled_examples(spark, tmp_path):
    assert toxicity_scores(spark, write_corpus(tmp_path / "empty")).count() == 0
    scored_df = toxicity_scores(
        spark, write_corpus(tmp_path / "unlabelled", documents=CORPUS[:9])
    )
    assert set(collect_rows(scored_df, "score", "predicted")) == {(0.0, 0)}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(dir_name: str, flipped_ids: set[int]) -> list[tuple]:
        labels = [
            (doc_id, None, int((doc_id % 5 == 0) != (doc_id in flipped_ids)))
            for doc_id, _ in CORPUS
        ]
        return collect_rows(
            toxicity_scores(
                spark,
                write_corpus(tmp_path / dir_name, documents=CORPUS, labels=labels),
            )
        )

    baseline_scores = compute_scores("honest", set())
    assert (
        compute_scores(
            "flipped", {doc_id for doc_id, held_out, *_ in baseline_scores if held_out}
        )
        == baseline_scores
    )


def test_held_out_accuracy_and_recall_on_sample(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, larger_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, recall = held_out_df.selectExpr(
        "avg(int(predicted = toxic))", "sum(predicted * toxic) / sum(toxic)"
    ).first()
    assert accuracy > 0.95 and recall > 0.6
