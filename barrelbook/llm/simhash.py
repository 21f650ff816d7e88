"""Near-duplicate detection using SimHash (Charikar, 2002).

Similar texts get 64-bit fingerprints with a small Hamming distance. Identical fingerprints are deduplicated before the
search, ``gray_index`` links nearby ones, and each connected component forms a group. Grouping reads the texts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from barrelbook.llm.gray_index import PAGE_SIZE, build_pages, find_spanning_edges
from barrelbook.llm.kernels import make_kernel_udf, text_of
from barrelbook.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_row_ids,
    tokenize_words,
)
from barrelbook.operators.components import connected_components
from barrelbook.operators.keyed import join_aggregates, first_per_key
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.workspace import materialize, scratch_space

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_WHITE_SPACE = b" \t\n\v\f\r"

# Votes for eight bits are summed in the eight bytes of a uint64, so a larger batch could overflow a byte.
_VOTE_BATCH_SIZE = 255

# Hashing takes about 200 bytes per shingle, so long texts are processed in batches to bound memory use.
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the fingerprint of a full text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all words if there are fewer, and is weighted by its frequency. A text without words hashes to 0.
    """
    return make_kernel_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        text_of(text)
    )


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only each row's id, ``fingerprint`` and ``component_id`` (the lowest id in its near-duplicate group).

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null and empty texts have fingerprint 0,
    which is linked like any other. Duplicate rows are preserved. Rows with a null id are grouped too, and
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(col(id_column).alias("member"), fingerprint)
    )
    with scratch_space(documents.sparkSession) as scratch_dir:
        clusters_df = _cluster_fingerprints(
            fingerprints_df, max_distance, page_size, scratch_dir
        )
        min_ids_df = clusters_df.groupBy("component").agg(
            F.min("member").alias("component_id")
        )
        component_ids_df = materialize(
            join_aggregates(clusters_df, min_ids_df, ["component"]).select(
                "fingerprint", "component_id"
            )
        )
    members_df = fingerprints_df.join(component_ids_df, "fingerprint")
    return members_df.select(
        col("member").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_near_duplicates`` group, leaving all columns unchanged.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by hashes of the row's content.
    """
    join_keys = {"id_hash": xxhash64(id_column), "text_hash": xxhash64(text)}
    member = struct(
        isnull(id_column).alias("nameless"),
        col(id_column).alias("id"),
        *[column.alias(name) for name, column in join_keys.items()],
    )
    fingerprints_df = documents.select(
        member.alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    with scratch_space(documents.sparkSession) as scratch_dir:
        clusters_df = _cluster_fingerprints(
            materialize(fingerprints_df, scratch_dir),
            max_distance,
            page_size,
            scratch_dir,
        )
        canonical_df = materialize(
            clusters_df.groupBy("component")
            .agg(F.min("member").alias("member"))
            .select("member.*")
        )
    keyed_df = documents.select(
        *[column.alias(name) for name, column in join_keys.items()],
        struct("*").alias("row"),
    )
    deduplicated_df = first_per_key(
        keyed_df, list(join_keys), xxhash64(col("row").cast("string"))
    )
    return deduplicated_df.join(canonical_df, list(join_keys), "left_semi").select(
        "row.*"
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, page_size: int, scratch_dir: Folder
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``member`` and its connected ``component``."""
    components_df = connected_components(
        find_spanning_edges(
            build_pages(fingerprints_df, page_size, scratch_dir), max_distance
        ),
        scratch_dir,
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("member").alias("member")
    )
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros(len(texts), np.int64)
    for shingles, bounds in _iter_shingle_batches(texts, shingle_words):
        votes += _count_bit_votes(shingles, bounds)
        shingle_counts += np.diff(bounds)
    return pa.array(np.packbits(2 * votes > shingle_counts[:, None]).view(np.int64))


def _count_bit_votes(shingles: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """For each text and bit position, count the shingle hashes that have that bit set."""
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(HASH_SEED),
    )
    bits = np.unpackbits(np.fromiter(hashes, np.uint64, len(shingles)).view(np.uint8))
    batch_bounds = np.union1d(np.arange(0, bounds[-1], _VOTE_BATCH_SIZE), bounds)
    batch_votes = np.add.reduceat(
        bits.view(np.uint64).reshape(-1, 8), batch_bounds[:-1]
    ).view(np.uint8)
    cumulative_votes = np.vstack(
        [np.zeros(64, np.int64), np.cumsum(batch_votes, axis=0, dtype=np.int64)]
    )
    return np.diff(cumulative_votes[np.searchsorted(batch_bounds, bounds)], axis=0)


def _iter_shingle_batches(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of UTF-8 shingles, along with each text's bounds within the batch."""
    spaced_words, words = tokenize_words(texts, _WHITE_SPACE)
    word_counts = np.diff(words.bounds)
    bounds = lengths_to_bounds(
        np.minimum(word_counts, np.maximum(word_counts - shingle_words + 1, 1))
    )
    # Append an empty word to pad the shingles of short texts.
    padded_words = to_binary_array(
        spaced_words.values, np.append(spaced_words.bounds, spaced_words.bounds[-1])
    )
    for batch_start in range(0, bounds[-1], _SHINGLE_BATCH_SIZE):
        batch_bounds = np.clip(bounds - batch_start, 0, _SHINGLE_BATCH_SIZE)
        row_ids = bounds_to_row_ids(batch_bounds)
        starts, text_ends = (
            batch_start
            + np.arange(len(row_ids))
            - bounds[row_ids]
            + words.bounds[row_ids],
            words.bounds[row_ids + 1],
        )
        word_indices = [
            np.where(
                starts + offset < text_ends, starts + offset, len(padded_words) - 1
            )
            for offset in range(shingle_words)
        ]
        yield pc.binary_slice(
            pc.binary_join_element_wise(*map(padded_words.take, word_indices), b""),
            0,
            -1,
        ), batch_bounds
