"""Tests for benchmark decontamination, validated against brute-force and SQL reference implementations."""

import random
import re

import numpy as np
import pytest

from barrelbook.llm.decontamination import drop_contaminated, find_contamination
from barrelbook.llm.jobs import benchmark_overlap
from barrelbook.llm.ragged import Ragged, lengths_to_bounds
from barrelbook.llm.window_screen import WindowPrefilter
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_statement,
    assert_single_pass,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import create_df, collect_rows

QUESTION = (
    "Which of the seven rivers that cross Zürich carries the most water in a dry year?"
)


def benchmark(spark, items):
    return create_df(spark, items, item_id="bigint", text="string")


def tokenize_words(text):
    matches = list(re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or ""))
    return [match[0].encode().lower() for match in matches], matches


def reference_contamination(text, items, window_words):
    (words, matches), hit_indices, matched_ids = tokenize_words(text), set(), set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)[0]
        width = min(window_words, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in range(len(words)) if width else ():
            if words[start : start + width] in ngrams:
                hit_indices.update(range(start, start + width))
                matched_ids.add(item_id)
    span_starts = sorted(i for i in hit_indices if i - 1 not in hit_indices)
    span_ends = sorted(i for i in hit_indices if i + 1 not in hit_indices)
    spans = [
        (matches[first].start(), matches[last].end(), first, last + 1)
        for first, last in zip(span_starts, span_ends)
    ]
    return len(words), len(hit_indices), sorted(map(str, matched_ids - {None})), spans


@pytest.mark.parametrize("automaton_bytes", [10**6, 90])
def test_hits_match_brute_force_with_single_and_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(5)

    def random_text(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "ab", "é", "É", "🙂", "7"],
            k=rng.randint(min_words, max_words),
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, random_text(2, 8)) for item_id in range(12)]
    items += [items[0], (20, items[1][1]), (21, None), (22, "?!"), (None, "7 7")]
    rows = [(doc_id, random_text(0, 60)) for doc_id in range(150)]
    docs_df = create_documents_df(spark, rows + rows[:2], "spans")
    benchmark_df = benchmark(spark, items)
    result = find_contamination(
        docs_df, benchmark_df, window_words=3, automaton_bytes=automaton_bytes
    ).collect()
    assert len(result) == 152 and sum(row.n_hit > 0 for row in result) > 50
    for row in result:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.spans,
        ) == reference_contamination(row.text, items, 3)


def test_sharded_benchmark_scans_corpus_twice(spark):
    rows = (
        [(doc_id, generate_text(doc_id, 50)) for doc_id in range(200)]
        + [(200, f"Quiz: {QUESTION}")]
        + EDGE_CASE_ROWS
    )
    docs_df = create_documents_df(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    benchmark_df = benchmark(
        spark, [(item_id, f"{QUESTION} {item_id}") for item_id in range(8)]
    )
    result = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark_df,
        automaton_bytes=200,
    ).collect()
    assert (len(result), rows_read.value) == (len(rows), 2 * len(rows))
    assert [
        (row.doc_id, row.n_hit, len(row.item_ids)) for row in result if row.n_hit
    ] == [(200, 16, 8)]
    assert all(row.n_words == len(tokenize_words(row.text)[0]) for row in result)
    assert (
        drop_contaminated(
            create_documents_df(spark, []), benchmark_df, automaton_bytes=400
        ).count()
        == 0
    )


@pytest.mark.parametrize(("text_bytes", "most_false_alarms"), [(60_000, 5), (0, 500)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    text_bytes, most_false_alarms
):
    rng = np.random.default_rng(3)

    def random_hashes(count: int) -> np.ndarray:
        return rng.integers(2**64, size=count, dtype=np.uint64)

    def to_ragged(arrays: list[np.ndarray]) -> Ragged:
        return Ragged(np.concatenate(arrays), lengths_to_bounds(list(map(len, arrays))))

    items = [random_hashes(1 + i % 40) for i in range(500)]
    prefilter = WindowPrefilter(13, text_bytes)
    prefilter.add(to_ragged([random_hashes(0), *items]))
    for window in (slice(13), slice(-13, None)):
        contaminated_docs = [
            np.concatenate(
                [
                    random_hashes(len(item) % 3),
                    item[window],
                    random_hashes(len(item) % 2),
                ]
            )
            for item in items
        ]
        assert prefilter.suspects(to_ragged(contaminated_docs)).all()
    assert (
        prefilter.suspects(
            to_ragged([random_hashes(0), *[random_hashes(300) for _ in range(500)]])
        ).sum()
        <= most_false_alarms
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = create_df(
        spark,
        [(1, QUESTION, "The Limmat")],
        item_id="bigint",
        question="string",
        answer="string",
    )
    reformatted_question = (
        QUESTION.replace(" ", " --\n").replace("seven", "SEVEN").rstrip("?")
    )
    text = f"Größe 🙂 {reformatted_question}? It is the limmat, not the Limmatquai."
    row = find_contamination(
        create_documents_df(spark, [(1, text)]),
        benchmark_df,
        fields=("question", "answer"),
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        reformatted_question,
        "the limmat",
    ]


def test_drops_documents_at_five_percent_word_overlap(spark):
    full_ngram = " ".join(QUESTION.split()[:13])
    partial_ngram = " ".join(QUESTION.split()[:12])
    rows = [
        (1, f"{generate_text(1, 247)} {full_ngram}"),
        (2, f"{generate_text(2, 248)} {full_ngram}"),
        (3, partial_ngram),
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS, "contaminated", "row")
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, QUESTION)]))
    assert collect_rows(clean_df) == collect_rows(
        docs_df.filter("doc_id IS DISTINCT FROM 1")
    )


def test_finds_match_at_end_of_long_text_without_shuffle(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, f"{LONG_TEXT} {QUESTION}")]),
        benchmark(spark, [(1, QUESTION)]),
    )
    assert collect_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (150_016, 16, False)
    ]
    assert_single_pass(result_df)


def test_handles_empty_tables(spark):
    assert set(
        collect_rows(
            find_contamination(
                create_documents_df(spark, EDGE_CASE_ROWS), benchmark(spark, [])
            ),
            "n_hit",
        )
    ) == {(0,)}
    assert (
        find_contamination(
            create_documents_df(spark, []), benchmark(spark, [(1, QUESTION)])
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        documents=[
            (1, None),
            (2, ""),
            (3, f"{QUESTION} Yes."),
            (4, "yes YES yesterday"),
        ],
        benchmark=[(9, QUESTION), (10, "yes"), (11, None), (12, "...")],
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_matches_statement(benchmark_overlap, spark, data_dir)


def test_shared_template_repeated_in_long_text_matches_all_items(spark):
    benchmark_df = benchmark(
        spark, [(item_id, f"{QUESTION} {item_id}") for item_id in range(5_000)]
    )
    row = (
        find_contamination(
            create_documents_df(spark, [(1, f"{QUESTION} " * 20_000)]), benchmark_df
        )
        .drop("text")
        .first()
    )
    assert row.n_hit == row.n_words == 20_000 * len(QUESTION.split())
    assert row.item_ids == sorted(map(str, range(5_000)))
