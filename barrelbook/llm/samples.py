"""Deterministic folds and bounded-size samples for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from barrelbook.llm.kernels import text_of
from barrelbook.operators.keyed import first_per_key


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: documents where the CRC-32 of the id, cast to string, modulo ``of`` equals ``remainder``."""

    remainder: int
    of: int

    def holds(self, id_column: str = "doc_id") -> Column:
        """Whether a row is in the fold. A row without an id isn't."""
        checksum = crc32(col(id_column).cast("string").cast("binary"))
        return (checksum % self.of).eqNullSafe(self.remainder)


def sampling_hash(id_column: str) -> Column:
    """Hash the row's id to a deterministic pseudo-random value between 0 and 1."""
    return xxhash64(id_column) / 2.0**64 + 0.5


def sampling_threshold(sample_size: int, total_rows: int) -> float:
    """Return a ``sampling_hash`` cutoff that oversamples slightly to get ``sample_size`` rows with high probability."""
    return (sample_size + 5 * sample_size**0.5 + 5) / max(total_rows, 1)


def take_bounded_sample(df: DataFrame, sample_size: int, id_column: str) -> DataFrame:
    """Return at most ``sample_size`` rows with the lowest sampling hashes. A pre-filter limits what tasks transfer."""
    candidates_df = df.filter(
        sampling_hash(id_column) <= sampling_threshold(sample_size, df.count())
    )
    return candidates_df.orderBy(sampling_hash(id_column), *df.columns).limit(
        sample_size
    )


def get_known_labels(
    documents: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return the id and ``label`` of each document labelled 0 or 1. Conflicting labels resolve to 1."""
    valid_df = labels.select(
        id_column, col(label).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    deduplicated_df = valid_df.groupBy(id_column).agg(F.max("label").alias("label"))
    return deduplicated_df.join(
        documents.select(id_column).distinct(), id_column, "left_semi"
    )


def fetch_texts(
    documents: DataFrame, sample: DataFrame, id_column: str, text: str
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for labelled ids sampled by ``take_bounded_sample``.

    Only the sampled texts are shuffled. Rows are deduplicated by id, keeping the first text in sort order.
    """
    texts_df = documents.select(col(id_column).alias("id"), text_of(text).alias("text"))
    sampled_labels_df = broadcast(sample.select(col(id_column).alias("id"), "label"))
    return first_per_key(
        texts_df.join(sampled_labels_df, "id"), ["id", "label"], "text"
    )
