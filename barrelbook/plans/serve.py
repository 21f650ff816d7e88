"""SQL views over the four tables and six standard analyses, refreshed after each load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barrelbook import clock
from barrelbook.analyses.core import BENCHMARK
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.keyed import full_outer_join
from barrelbook.plans.dashboard import publish_analyses
from barrelbook.plans.ingest import validate_deliveries
from barrelbook.plans.load import create_tables
from barrelbook.plans.refresh import refresh_database
from barrelbook.sources.catalog import STORED_TABLES
from barrelbook.sources.inputs import Tables, has_table
from barrelbook.sources.outputs import OutputFolder

# A view's control total is the sum of the first of these columns found in its schema.
_MEASURES = (
    "price_usd",
    "actual_kbd",
    "shut_in_kbd",
    "total_shutin_kbd",
    "avg_production_kbd",
    "production_kbd",
)


@dataclass(frozen=True)
class Database:
    """A folder of tables exposed as temporary views. Without ``as_of``, "recent" is relative to the current date."""

    spark: SparkSession
    folder: str
    as_of: date | None = None
    benchmark: str = BENCHMARK

    def publish(self) -> list[str]:
        """Register the ten views against the current table versions, e.g. after a load by another session."""
        tables = Tables(self.spark, self.folder)
        return tables.publish() + publish_analyses(tables, self.as_of, self.benchmark)

    def load(
        self, data_dir: str, *, loaded_at: datetime | None = None, strict: bool = False
    ) -> DataFrame:
        """Run ``refresh_database`` and refresh all views. If the load fails, the views keep their previous state."""
        reconciliation_df = refresh_database(
            self.spark, data_dir, self.folder, loaded_at=loaded_at, strict=strict
        )
        self.publish()
        return reconciliation_df


def serve_live_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Create the tables, register them and the six analyses as views, load the deliveries and summarize each view.

    For each view and series, returns the row counts before and after the load, the number of rows inserted and a
    control total. In ``strict`` mode, an invalid response or file raises before any table changes.
    """
    output, loaded_at = OutputFolder(spark, output_dir), loaded_at or clock.now()
    database = Database(spark, output.path, as_of)
    if strict and all(has_table(spark, output.path, table) for table in STORED_TABLES):
        # The load also validates its input, but only after the previous run's tables have been overwritten.
        database.publish()
        validate_deliveries(spark, data_dir)
    create_tables(spark, data_dir, output.path)
    view_names = database.publish()
    before_df = union_by_name(
        _aggregate_per_series(spark, name, "count(*) AS rows_before")
        for name in view_names
    )
    database.load(data_dir, loaded_at=loaded_at, strict=strict)
    after_df = union_by_name(
        _aggregate_per_series(
            spark, name, _load_metrics_sql(spark.table(name).columns, loaded_at)
        )
        for name in view_names
    )
    return full_outer_join(
        [before_df, after_df], ["relation_name", "series_key"]
    ).fillna(0, ["rows_before", "rows_after"])


def _aggregate_per_series(spark: SparkSession, name: str, figures: str) -> DataFrame:
    """Aggregate a view's current data by series. Replacing the view later does not affect the result."""
    series_column = (
        "series_id" if "series_id" in spark.table(name).columns else "territory"
    )
    return spark.sql(
        f"SELECT '{name}' AS relation_name, {series_column} AS series_key, {figures} FROM {name} GROUP BY ALL"
    )


def _load_metrics_sql(columns: list[str], loaded_at: datetime) -> str:
    measure_column = next(name for name in _MEASURES if name in columns)
    inserted_count_sql = (
        f"count_if(created_at = TIMESTAMP_NTZ '{loaded_at.isoformat()}')"
        if "created_at" in columns
        else "NULL"
    )
    return f"""count(*) AS rows_after, bigint({inserted_count_sql}) AS stamped_rows,
               CAST(sum({measure_column}) AS decimal(24,3)) AS measure_total"""
