"""Detect benchmark questions and answers in training text using an Aho-Corasick automaton.

Documents and benchmarks are normalised the same way: A-Z are lower-cased, and a word is a run of ASCII letters, digits
and non-ASCII characters. A *window* is a word n-gram from a benchmark text, or the whole text if it is shorter than n.
One automaton holds all windows and finds every match in a single scan of each document.

Each word is encoded as two symbols that represent its index in the benchmark vocabulary. Matching remains exact
and needs a third of the states and transitions of character-level matching.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    sha2,
    struct,
)

from barrelbook.llm.kernels import (
    make_kernel_udf,
    to_list_array,
    make_per_task_kernel_udf,
    to_struct_array,
    unique_column_name,
    text_of,
    with_struct_fields,
)
from barrelbook.llm.ragged import (
    Ragged,
    to_binary_array,
    lengths_to_bounds,
    hash_spans,
    raw_bytes,
    find_runs,
    tokenize_words,
)
from barrelbook.llm.window_screen import WindowPrefilter
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.keyed import join_aggregates
from barrelbook.sources.workspace import materialize

WINDOW_WORDS = 13

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_HITS_SCHEMA = "item_ids array<string>, spans array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    automaton_bytes: int = 2**21,
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark ``fields``, such as question and answer.

    ``n_hit`` counts how many of a document's ``n_words`` are covered by a matching window. The document is
    ``contaminated`` if that count is nonzero and at least ``min_hit_percent`` percent of its words. ``item_ids`` lists
    the matched items, sorted as strings. ``spans`` lists the runs of matched words, as both code point offsets into
    the original text and word offsets, with exclusive ends.

    Texts are scanned in full regardless of length. Null or empty texts in either input have no words. Duplicate items
    count once, items with a null id match but aren't listed, and an empty benchmark matches nothing.

    The benchmark size is checked before it is sent to tasks. An automaton needs about 250 times the memory of its
    text, so a benchmark larger than ``automaton_bytes`` is hash-partitioned into parts of about that size. Only the
    candidate documents flagged by a ``WindowPrefilter`` are scanned against each partition, so the corpus is read
    twice regardless of the partition count.
    """
    texts = explode(array(*map(text_of, fields)))
    items_df = benchmark.select(
        col(item_id).cast("string").alias("id"), texts.alias("text")
    ).distinct()
    benchmark_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = benchmark_bytes // automaton_bytes + 1

    def collect_partition(partition_id: int) -> pa.Table:
        return items_df.filter(
            f"text <> '' AND pmod(xxhash64(id, text), {num_partitions}) = {partition_id}"
        ).toArrow()

    def scan(items: pa.Table, previous_hits: Column) -> Column:
        scanner_factory = partial(_Scanner, items, window_words, min_hit_percent)
        result_schema = (
            f"n_words bigint, n_hit bigint, contaminated boolean, {_HITS_SCHEMA}"
        )
        return make_per_task_kernel_udf(scanner_factory, result_schema)(
            text_of(text), previous_hits
        )

    first_partition = collect_partition(0)
    null_hits = lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    if num_partitions == 1:
        return with_struct_fields(documents, scan(first_partition, null_hits))

    prefilter = WindowPrefilter(window_words, benchmark_bytes)
    for partition_id in range(num_partitions):
        prefilter.add(
            _hash_words(collect_partition(partition_id)["text"].combine_chunks())
        )
    is_candidate = make_kernel_udf(partial(_flag_candidates, prefilter), "boolean")(
        text_of(text)
    )
    clean_df = with_struct_fields(
        documents.filter(~is_candidate),
        scan(first_partition.schema.empty_table(), null_hits),
    )

    join_key = unique_column_name(documents, "digest")
    hits_col = unique_column_name(documents, "hits")
    candidates_df = materialize(
        documents.filter(is_candidate).withColumn(join_key, sha2(text_of(text), 256))
    )
    scanned_dfs = (
        with_struct_fields(candidates_df, scan(collect_partition(i), null_hits))
        for i in range(1, num_partitions)
    )
    hits_df = union_by_name(
        materialize(
            df.filter("n_hit > 0").select(join_key, "item_ids", "spans").distinct()
        )
        for df in scanned_dfs
    )
    merged_hits = struct(
        *[flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")]
    )
    joined_df = join_aggregates(
        candidates_df,
        hits_df.groupBy(join_key).agg(merged_hits.alias(hits_col)),
        [join_key],
        "left",
    )
    return (
        with_struct_fields(joined_df, scan(first_partition, col(hits_col)))
        .drop(join_key, hits_col)
        .unionByName(clean_df)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving all columns unchanged."""
    wrapped_df = documents.select(col(text).alias("text"), struct("*").alias("row"))
    return (
        find_contamination(wrapped_df, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


class _Scanner:
    """Kernel that matches texts against an automaton built from the windows of ``(id, text)`` benchmark items."""

    def __init__(
        self, items: pa.Table, window_words: int, min_hit_percent: int
    ) -> None:
        word_bytes, words = tokenize_words(items["text"].combine_chunks(), _SEPARATORS)
        self._least_percent = min_hit_percent
        self._vocabulary = to_binary_array(*word_bytes).unique()
        symbols = self._spell(to_binary_array(*word_bytes))
        bounds = words.bounds.tolist()
        item_ids_by_window = defaultdict(list)
        for item_id, first, end in zip(items["id"].to_pylist(), bounds, bounds[1:]):
            width = min(window_words, end - first)
            for start in range(first, end - width + 1) if width else ():
                item_ids_by_window[symbols[2 * start : 2 * (start + width)]].append(
                    item_id
                )
        # Intern the payloads so that windows with the same width and item ids share one object.
        self._automaton = ahocorasick.Automaton()
        payloads = {}
        while item_ids_by_window:
            window, item_ids = item_ids_by_window.popitem()
            payload = len(window) // 2, frozenset(item_ids)
            self._automaton.add_word(window, payloads.setdefault(payload, payload))
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        word_bytes, words = tokenize_words(texts, _SEPARATORS)
        symbols = self._spell(to_binary_array(*word_bytes))
        bounds = words.bounds.tolist()
        is_hit = np.zeros(len(words.starts), bool)
        item_ids = []
        for first, end, previous in zip(bounds, bounds[1:], previous_hits.to_pylist()):
            matched_ids = self._mark(symbols[2 * first : 2 * end], is_hit[first:end])
            if previous:
                matched_ids.update(previous["item_ids"])
                for span in previous["spans"]:
                    is_hit[first + span["first_word"] : first + span["end_word"]] = True
            item_ids.append(sorted(matched_ids - {None}))

        hits = find_runs(is_hit, words.bounds)
        n_words = np.diff(words.bounds)
        n_hit = np.diff(lengths_to_bounds(is_hit)[words.bounds])
        text_offsets = np.repeat(words.bounds[:-1], np.diff(hits.bounds))
        starts, ends = _to_code_point_offsets(
            texts, hits.bounds, words.starts[hits.starts], words.ends[hits.ends - 1]
        )
        spans = to_struct_array(
            start=starts,
            end=ends,
            first_word=hits.starts - text_offsets,
            end_word=hits.ends - text_offsets,
        )
        return to_struct_array(
            n_words=n_words,
            n_hit=n_hit,
            contaminated=(n_hit > 0) & (100 * n_hit >= self._least_percent * n_words),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=to_list_array(hits.bounds, spans),
        )

    def _mark(self, symbols: str, is_hit: np.ndarray) -> set[str | None]:
        """Set ``is_hit`` for the words of one text covered by a matching window, and return the matched item ids.

        A boilerplate window can belong to thousands of items, so its ids are merged once rather than once per match.
        """
        matched_id_sets = set()
        for last_index, (width, item_ids) in (
            self._automaton.iter(symbols) if len(self._automaton) else ()
        ):
            end = (last_index + 1) // 2
            is_hit[end - width : end] = True
            matched_id_sets.add(item_ids)
        return set().union(*matched_id_sets)

    def _spell(self, words: pa.Array) -> str:
        """Encode each word as an odd symbol followed by an even one, so that a match can't start mid-word."""
        unknown_id = len(self._vocabulary)
        high, low = np.divmod(
            pc.index_in(words, self._vocabulary).fill_null(unknown_id).to_numpy(),
            isqrt(unknown_id) + 1,
        )
        return (
            np.column_stack([2 * high + 1, 2 * low + 2])
            .astype("<u2")
            .tobytes()
            .decode("utf-16-le")
        )


def _hash_words(texts: pa.Array) -> Ragged:
    word_bytes, words = tokenize_words(texts, _SEPARATORS)
    return Ragged(
        hash_spans(word_bytes.values, word_bytes.bounds[:-1], word_bytes.bounds[1:]),
        words.bounds,
    )


def _flag_candidates(screen: WindowPrefilter, texts: pa.Array) -> pa.Array:
    return pa.array(screen.suspects(_hash_words(texts)))


def _to_code_point_offsets(
    texts: pa.Array, bounds: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert offsets into ``raw_bytes(texts)`` to per-text code point offsets. ``bounds`` groups them by text."""
    data, text_bounds = raw_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = np.repeat(text_bounds[:-1], np.diff(bounds))
    text_starts = text_starts - np.searchsorted(continuations, text_starts)
    return [
        offsets - np.searchsorted(continuations, offsets) - text_starts
        for offsets in byte_offsets
    ]
