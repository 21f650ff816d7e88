"""Jobs that run the corpus operators on a directory's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Classifiers exclude a fixed holdout fold from training and flag its rows as ``held_out`` for evaluation.
Long results are reported as SHA-256 digests, which makes two runs cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from barrelbook.llm import bpe
from barrelbook.llm.decontamination import find_contamination
from barrelbook.llm.language import fit_languages, identify_languages
from barrelbook.llm.quality import fit_quality, score_quality
from barrelbook.llm.samples import Fold, get_known_labels
from barrelbook.llm.secret_scan import SECRET_KINDS, SECRET_PATTERNS, find_secrets
from barrelbook.llm.shards import read_sequences
from barrelbook.llm.simhash import group_near_duplicates
from barrelbook.llm.syncmers import with_fingerprint
from barrelbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from barrelbook.llm.training_order import write_shards
from barrelbook.llm.url_rules import (
    ALLOW,
    BLOCK,
    classify_urls,
    pattern_rule,
    site_rule,
)
from barrelbook.sources.workspace import new_scratch_path

TOXICITY_HOLDOUT = Fold(0, of=5)
QUALITY_HOLDOUT = LANGUAGE_HOLDOUT = Fold(1, of=3)

# Hostname keywords that indicate gambling, adult content, pharmacy spam, link farms and advertising networks.
UNWANTED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
    "adserver",
)

URL_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
    *[pattern_rule(BLOCK, f"^{word}^", "host") for word in UNWANTED_HOST_WORDS],
    pattern_rule(ALLOW, "^adult-education^", "host"),
    pattern_rule(BLOCK, "/wp-login.php"),
    pattern_rule(BLOCK, "^phpsessid="),
    pattern_rule(BLOCK, "/download/*.exe|"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, excluding the holdout. Negative labels are used only to estimate the prior."""
    train_df = read_corpus_table(spark, data_dir, "documents").filter(
        ~TOXICITY_HOLDOUT.holds()
    )
    labels_df = get_known_labels(
        train_df, read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    return fit_toxicity(
        train_df,
        labels_df.filter("label = 1"),
        labels_df.agg(avg("label")).first()[0] or 0.0,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", TOXICITY_HOLDOUT.holds().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(~QUALITY_HOLDOUT.holds()),
    )
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id", QUALITY_HOLDOUT.holds().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's main language, and the language of each of its spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        documents, fit_languages(documents.filter(~LANGUAGE_HOLDOUT.holds()))
    )
    return predictions_df.select(
        "doc_id",
        LANGUAGE_HOLDOUT.holds().alias("held_out"),
        "lang_pred",
        "score",
        "spans",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, and which items they match."""
    documents, benchmark = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document. ``base_sha256`` covers only those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(*kinds: str) -> Column:
        spans = transform(
            filter_by_kind(*kinds),
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(*SECRET_PATTERNS), 256).alias("base_sha256"),
        format_spans(*SECRET_KINDS).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's closed-syncmer fingerprint."""
    return with_fingerprint(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked according to ``URL_RULES``."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode every document and decode it again."""
    ranks = bpe.read_ranks(rank_file)
    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), ranks
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(bpe.token_ids_to_bytes("token_ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_file: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and return one row per sequence."""
    ranks = bpe.read_ranks(rank_file)
    path = output_dir or new_scratch_path(spark, "shards")
    separator = max(ranks.values()) + 1
    encoded_df = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), ranks, chunk_chars=None
    )
    write_shards(
        encoded_df,
        path,
        separator=separator,
        key=key,
        token_bytes=2 if separator < 2**16 else 4,
    )
    return (
        read_sequences(spark, path)
        .withColumn("tokens_sha256", sha2("tokens", 256))
        .drop("tokens")
    )
