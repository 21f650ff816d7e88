"""Turn raw documents into training tokens: filter toxic text, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns its input columns, regardless of their
names, and all stages accept an empty DataFrame. This module is part of ``barrelbook.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from barrelbook.llm import bpe
from barrelbook.llm.decontamination import drop_contaminated
from barrelbook.llm.jobs import read_corpus_table, toxicity_model
from barrelbook.llm.kernels import text_of
from barrelbook.llm.secret_scan import redact_secrets
from barrelbook.llm.simhash import drop_near_duplicates
from barrelbook.llm.toxicity import drop_toxic
from barrelbook.sources.workspace import materialize, scratch_space

# Text dominates row size, so small row groups add little read overhead and keep files splittable for the next stage.
ROW_GROUP_BYTES = 2**21


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest ID. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept, and clean rows are unchanged."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the text). Treat null as empty."""
    ranks = bpe.read_ranks()
    return bpe.encode(docs, ranks).withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "round_trip": bpe.decode("token_ids", ranks)
            == text_of("text").cast("binary"),
        }
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = materialize(
                stage(spark, docs, sf_dir), scratch, row_group_bytes=ROW_GROUP_BYTES
            )
        return materialize(
            final_stage(spark, docs, sf_dir), row_group_bytes=ROW_GROUP_BYTES
        )
