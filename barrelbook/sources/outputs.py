"""Layout, readers and writers for a job's output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barrelbook.sources.catalog import Table
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.inputs import has_table, read_table, table_path
from barrelbook.sources.store import StoredTable
from barrelbook.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Spark's defaults would escape quotes with a backslash and trim whitespace from values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class OutputFolder:
    """Stores ``raw``, ``processed`` and ``reports`` as CSV, and ``quarantine`` and ``tables`` as Parquet.

    Writing to an existing name overwrites it, so jobs are safe to rerun. If no path is given, a new directory in
    the cluster's shared workspace is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark, "output")
        log.info("Output folder: %s", self.path)

    def save_csv(self, name: str, df: DataFrame, order_by: Sequence[str]) -> None:
        """Write CSV files with headers. Rows are sorted by ``order_by`` across part files in filename order."""
        df.orderBy(*order_by).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
            f"{self.path}/{name}"
        )

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the output of ``save_csv`` or ``report``. Columns are strings unless a schema is given."""
        return self.spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
            f"{self.path}/{name}", schema
        )

    def report(self, name: str, df: DataFrame) -> None:
        """Write run metrics as a human-readable CSV report."""
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
            f"{self.path}/reports/{name}"
        )

    def note(self, name: str, summary_df: DataFrame) -> None:
        """Log summary metrics from a single-row DataFrame and write them as JSON under ``reports``."""
        metrics = summary_df.first().asDict()
        log.info("%s: %s", name, metrics)
        Folder(self.spark, self.path).write_text(
            f"reports/{name}.json", json.dumps(metrics, indent=1, default=str)
        )

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Write rejected input to quarantine so it can be corrected and resubmitted."""
        df.hint("rebalance").write.mode("overwrite").parquet(
            f"{self.path}/quarantine/{name}"
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows written by ``quarantine``."""
        return self.spark.read.parquet(f"{self.path}/quarantine/{name}")

    def table(self, table: Table, history_dir: str | None = None) -> StoredTable:
        """Return the table in this directory, seeded from ``history_dir`` if it exists there, else initially empty."""
        has_history = history_dir and has_table(self.spark, history_dir, table)
        seed_df = read_table(self.spark, history_dir, table) if has_history else None
        return StoredTable(self.spark, table_path(self.path, table), table, seed_df)
