"""Read feeds and tables from an input directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barrelbook.errors import InputError
from barrelbook.operators.columns import require_columns
from barrelbook.sources.catalog import (
    API_RESPONSES,
    NATIONAL_PRODUCTION,
    PRODUCTION_BY_FIELD,
    PRODUCTION_QUOTAS,
    REPORT_FILES,
    SPOT_PRICES,
    STORED_TABLES,
    Dataset,
    Table,
)
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.landing import scan_csv_lines, scan_report_files, scan_responses
from barrelbook.sources.store import StoredTable
from barrelbook.sources.workspace import materialize

_PLAIN_FILES = {
    API_RESPONSES.name: (API_RESPONSES.name, scan_responses),
    REPORT_FILES.name: (REPORT_FILES.name, scan_report_files),
}


@dataclass
class Tables:
    """Lazy access to the four stored tables in a directory. Only tables that are accessed need to exist."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def prices(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, SPOT_PRICES)

    @cached_property
    def production(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, NATIONAL_PRODUCTION)

    @cached_property
    def quotas(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, PRODUCTION_QUOTAS)

    @cached_property
    def fields(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, PRODUCTION_BY_FIELD)

    def publish(self) -> list[str]:
        """Create or replace a temporary view for each of the four tables, and return the view names."""
        for table, df in zip(
            STORED_TABLES, (self.prices, self.production, self.quotas, self.fields)
        ):
            df.createOrReplaceTempView(table.name)
        return [table.name for table in STORED_TABLES]


def read_feed(spark: SparkSession, data_dir: str, feed: Dataset) -> DataFrame:
    """Read a raw feed without enforcing its declared schema.

    Reads ``<data_dir>/<name>.parquet`` if it exists. Otherwise falls back to the ``<name>`` directory for
    responses and report files, or to ``<name>.csv`` for line feeds.
    """
    folder = Folder(spark, str(data_dir))
    fallback_name, fallback_reader = _PLAIN_FILES.get(
        feed.name, (f"{feed.name}.csv", scan_csv_lines)
    )
    if folder.has(f"{feed.name}.parquet"):
        return spark.read.parquet(folder.child(f"{feed.name}.parquet"))
    if folder.has(fallback_name):
        return materialize(fallback_reader(spark, folder.child(fallback_name)))
    raise InputError(f"{data_dir} has neither {feed.name}.parquet nor {fallback_name}")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a stored table, including its derived columns.

    Prefers the versioned table under ``<data_dir>/tables``, so a load's output directory can be used as input
    to an analysis. Otherwise falls back to plain Parquet at ``<data_dir>/<name>.parquet``, which must have all
    required columns but may omit the audit columns.
    """
    stored_table = StoredTable(spark, table_path(data_dir, table), table)
    if stored_table.version().number:
        return stored_table.read()
    path = f"{data_dir}/{table.name}.parquet"
    require_columns(spark.read.parquet(path), table.required, path)
    return table.derive(spark.read.schema(table.schema).parquet(path))


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table exists in either location that ``read_table`` checks."""
    stored_table = StoredTable(spark, table_path(data_dir, table), table)
    return bool(stored_table.version().number) or Folder(spark, str(data_dir)).has(
        f"{table.name}.parquet"
    )


def table_path(base_dir: str, table: Table) -> str:
    """Return the path of the versioned table under ``base_dir``."""
    return f"{base_dir}/tables/{table.name}"
