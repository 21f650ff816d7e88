"""Small test corpora and assertion helpers. Generated text is built from random syllables."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barrelbook.statements import build_statement
from tests.support import create_df, physical_plan

SYLLABLES = "ba be bi do du fa fe gi ko ku la le mi no pa ri sa te vu zo".split()

LONG_TEXT = " ".join(
    random.Random(0).choices([a + b for a in SYLLABLES for b in SYLLABLES], k=150_000)
)

# Covers null and empty text, text without letters, very long text, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "12 + 3 = 15 \x00 🙂"),
    (905, LONG_TEXT),
    (906, "Twice the same row"),
    (906, "Twice the same row"),
    (906, "Another text under that id"),
    (None, "A row without an id"),
]

_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}


def generate_text(
    seed: object, n_words: int = 80, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, adding constant string ``extra_columns`` to test name collisions."""
    return create_df(spark, rows, doc_id="bigint", text="string").withColumns(
        dict.fromkeys(extra_columns, lit("given"))
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the four corpus tables as Parquet. Omitted tables are empty, and missing trailing columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_by_text(df: DataFrame) -> dict:
    return {row.text: row for row in df.collect()}


def assert_single_pass(df: DataFrame) -> None:
    """Assert that the physical plan has exactly one ``ArrowEvalPython`` node and no exchanges."""
    plan = physical_plan(df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def assert_matches_statement(job, spark: SparkSession, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table_name in _COLUMNS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        actual = conn.from_arrow(job(spark, data_dir).toArrow())
        expected = conn.sql(build_statement(job.__name__))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert sorted(actual.fetchall()) == sorted(expected.fetchall())
