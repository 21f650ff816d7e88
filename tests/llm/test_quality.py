"""Tests for k-NN quality scoring, validated against brute force and held-out labels."""

import numpy as np
import pytest

from barrelbook.llm.jobs import quality_scores
from barrelbook.llm.quality import QualityModel, fit_quality, score_quality, knn_vote
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_single_pass,
    collect_by_text,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_rows


def generate_labelled_text(doc_id: int) -> str:
    """Generate clean text for even IDs and low-quality text (symbol noise or repetition) for odd IDs."""
    words = generate_text(doc_id).split()
    return (
        " ".join(words)
        if doc_id % 2 == 0
        else "### ".join(words) if doc_id % 4 == 1 else f"{words[0]} " * 80
    )


def make_quality_model(vectors, labels) -> QualityModel:
    return QualityModel(
        np.empty(0), np.empty(0), np.array(vectors, np.float32), np.array(labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_labelled_text(doc_id)) for doc_id in range(300)]
        + EDGE_CASE_ROWS,
        "label",
        "quality",
    )
    return fit_quality(
        docs_df,
        docs_df.selectExpr("doc_id", "1 - doc_id % 2 AS quality"),
        max_examples=200,
    )


def test_model_size_is_bounded(model):
    assert model.vectors.shape == (200, 48) and model.projection.shape == (1_024, 48)


def test_classifies_unseen_texts_across_blocks(spark, model):
    doc_ids = range(1_000, 1_600)
    scored_df = score_quality(
        create_documents_df(
            spark, [(doc_id, generate_labelled_text(doc_id)) for doc_id in doc_ids]
        ).coalesce(1),
        model,
    )
    assert collect_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, 1 - doc_id % 2) for doc_id in doc_ids
    ]


def test_knn_vote_matches_brute_force():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(260, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = vectors[:200]
    queries = vectors[200:]
    labels = rng.integers(2, size=200)
    expected = []
    for query in queries:
        nearest = sorted(
            ((example @ query, label) for example, label in zip(examples, labels)),
            reverse=True,
        )[:5]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    assert knn_vote(
        make_quality_model(examples, labels), queries.astype(np.float32), 5
    ) == pytest.approx(expected, abs=1e-5)


def test_knn_vote_includes_ties_and_ignores_negative_similarity():
    model = make_quality_model([[1, 0], [1, 0], [1, 0], [-1, 0]], [1, 0, 0, 1])
    for k in (1, 10):
        assert knn_vote(model, np.array([[1, 0]], np.float32), k) == pytest.approx(
            [1 / 3], abs=1e-5
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    scored_df = score_quality(
        create_documents_df(spark, EDGE_CASE_ROWS, "score", "predicted"), model
    )
    rows = collect_by_text(scored_df)
    assert scored_df.count() == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert rows[None].score == rows[""].score == pytest.approx(model.labels.mean())
    assert_single_pass(scored_df)


def test_score_defaults_to_half_without_training_examples(spark, tmp_path):
    assert quality_scores(spark, write_corpus(tmp_path / "empty")).count() == 0
    # Document 2 is held out, so its label is not used for training.
    data_dir = write_corpus(
        tmp_path / "held_out", documents=[(1, "ba be"), (2, "ba bi")], labels=[(2, 0)]
    )
    assert collect_rows(quality_scores(spark, data_dir)) == [
        (1, False, 0.5, 1),
        (2, True, 0.5, 1),
    ]


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    held_out_df = (
        quality_scores(spark, larger_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97
