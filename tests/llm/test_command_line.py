"""Tests for the corpus job CLI."""

from barrelbook.llm.__main__ import main
from tests.llm.support import generate_text, write_corpus
from tests.support import collect_rows


def test_cli_writes_job_output(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path / "corpus",
        documents=[(1, generate_text(1)), (2, generate_text(1)), (3, None)],
    )
    main(["document_fingerprints", data_dir, str(tmp_path / "result")])
    original_hash, duplicate_hash, null_text_hash = [
        row[1] for row in collect_rows(spark.read.parquet(str(tmp_path / "result")))
    ]
    assert original_hash == duplicate_hash != null_text_hash == ""
