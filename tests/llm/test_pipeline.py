"""End-to-end pipeline tests on a corpus with injected test cases. The toxic words and the password are fake."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_rows

CLEAN = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
TOXIC = [
    (doc_id, f"{generate_text(doc_id)} grumph snarkwit") for doc_id in range(200, 240)
]
QUESTION = generate_text("question", 20)
ORIGINAL = generate_text("original", 6_000)
INJECTED_ROWS = [
    (300, CLEAN[0][1]),
    (301, ORIGINAL),
    (302, f"{ORIGINAL} more"),
    (303, f"{generate_text(303)} {QUESTION}"),
    (304, f"{generate_text(304, 900)} {QUESTION}"),
    (305, f"{generate_text(305)} password=hunter2"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    labels = [(doc_id, None, int(doc_id >= 200)) for doc_id in range(0, 240, 2)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir,
        documents=CLEAN + TOXIC + INJECTED_ROWS,
        labels=labels,
        benchmark=[(1, QUESTION)],
    )


def test_pipeline_detects_injected_cases_and_preserves_clean_documents(
    spark, data_dir, tokenizer
):
    expected = [
        *CLEAN,
        INJECTED_ROWS[1],
        INJECTED_ROWS[4],
        (305, f"{generate_text(305)} password=[SECRET]"),
    ]
    result = collect_rows(
        run(spark, data_dir), "doc_id", "text", "token_ids", "round_trip"
    )
    assert result == [
        (doc_id, text, tokenizer.encode_ordinary(text), True)
        for doc_id, text in expected
    ]


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, data_dir, name, stage
):
    conflicting_columns = [
        "score",
        "predicted",
        "fingerprint",
        "component_id",
        "contaminated",
        "spans",
        "secrets",
        "row",
        "a.b c",
    ]
    input_df = create_documents_df(
        spark, EDGE_CASE_ROWS, *conflicting_columns
    ).selectExpr("*", "bigint(NULL) AS n_chars", "map(1, 2) AS extra")
    result_df = stage(spark, input_df, data_dir)
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert (result_df.columns == input_df.columns) == (name != "bpe_encoding")
    expected = (
        [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 8)]
        if name == "simhash_near_dedup"
        else EDGE_CASE_ROWS
    )
    assert collect_rows(
        result_df.drop("n_chars", "extra", "token_ids", "n_tokens", "round_trip")
    ) == collect_rows(create_documents_df(spark, expected, *conflicting_columns))
    assert stage(spark, input_df.limit(0), data_dir).count() == 0
