"""Jobs that create the four stored tables and upsert feed records into them.

Loads are idempotent: they insert new keys, overwrite existing ones (even with nulls) and never delete. Each load
atomically updates the output folder's copy of a table, which is initialized from the table in the input folder.
New rows are timestamped with ``loaded_at``, which defaults to the current UTC time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from barrelbook import clock
from barrelbook.analyses.controls import (
    compute_content_checksum,
    count_load_records,
    summarize_table,
    compute_yearly_control_totals,
)
from barrelbook.concurrency import run_concurrently, started_together
from barrelbook.errors import LoadStopped
from barrelbook.operators.batches import to_table_rows, with_audit_columns
from barrelbook.operators.cleaning import kept, get_rejected_lines
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.constraints import (
    loadable_field_lines,
    loadable_quota_lines,
    loadable_series_lines,
    raise_on_limit_violations,
    refuse_null_or_repeated,
)
from barrelbook.plans.clean import materialize_screened
from barrelbook.sources.catalog import (
    FIELD_LINES,
    PRICE_FEED,
    PRODUCTION_BY_FIELD,
    PRODUCTION_FEED,
    PRODUCTION_QUOTAS,
    QUOTA_LINES,
    SERIES_LINES,
    STORED_TABLES,
    Dataset,
    SeriesFeed,
    Table,
)
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.inputs import Tables, read_feed, read_table
from barrelbook.sources.outputs import OutputFolder
from barrelbook.sources.store import StoredTable, Version
from barrelbook.sources.workspace import scratch_space

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoadSpec:
    """Load configuration for a feed: its source, target table, validation and deduplication order."""

    lines: Dataset
    table: Table
    screen: Callable[[DataFrame], DataFrame]
    accepted: Callable[[DataFrame], DataFrame] = kept
    first_line_wins: bool = False

    @classmethod
    def of_series(cls, feed: SeriesFeed) -> FeedLoadSpec:
        return cls(
            SERIES_LINES,
            feed.table,
            screen=partial(loadable_series_lines, feeds=[feed]),
            accepted=lambda validated_df: to_table_rows(kept(validated_df), feed),
            first_line_wins=True,
        )

    def screened(self, spark: SparkSession, data_dir: str, space: Folder) -> DataFrame:
        """Validate the input folder's lines once and materialize the result in the scratch directory."""
        return materialize_screened(
            self.screen(read_feed(spark, data_dir, self.lines)), space
        )

    def stage(
        self,
        validated_df: DataFrame,
        target: StoredTable,
        output: OutputFolder,
        loaded_at: datetime | None,
    ) -> Version:
        """Stage the upsert without publishing it, quarantine rejected lines and report load counts."""
        updates_df = self.table.conform(
            with_audit_columns(self.accepted(validated_df), self.table, loaded_at),
            "line_id",
        )
        dedup_order = asc("line_id") if self.first_line_wins else desc("line_id")
        staged_version, _, _ = run_concurrently(
            output.spark,
            lambda: target.stage_upsert(updates_df, prefer=[dedup_order]),
            lambda: output.quarantine(
                self.table.name, get_rejected_lines(validated_df)
            ),
            lambda: output.note(
                f"{self.table.name}_load",
                count_load_records(validated_df, updates_df, self.table),
            ),
        )
        return staged_version


PRICE_LOAD = FeedLoadSpec.of_series(PRICE_FEED)
NATIONAL_LOAD = FeedLoadSpec.of_series(PRODUCTION_FEED)
QUOTA_LOAD = FeedLoadSpec(QUOTA_LINES, PRODUCTION_QUOTAS, loadable_quota_lines)
FIELD_LOAD = FeedLoadSpec(FIELD_LINES, PRODUCTION_BY_FIELD, loadable_field_lines)
ALL_LOADS = (PRICE_LOAD, NATIONAL_LOAD, QUOTA_LOAD, FIELD_LOAD)


def create_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace the four typed tables from historical data and return a summary of each.

    Nothing is written if any table would have a null or duplicate key, or a null price. The tables are then
    queryable by name with ``spark.sql``; ``plans.serve.Database`` refreshes those views after each load.
    """
    output = OutputFolder(spark, output_dir)
    tables = [
        (output.table(table), read_table(spark, data_dir, table))
        for table in STORED_TABLES
    ]
    run_concurrently(
        spark,
        *[
            partial(refuse_null_or_repeated, history_df, target.table)
            for target, history_df in tables
        ],
    )
    run_concurrently(
        spark, *[partial(target.fill, history_df) for target, history_df in tables]
    )
    Tables(spark, output.path).publish()
    return union_by_name(
        summarize_table(target.read(), target.table) for target, _ in tables
    )


def load_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert each month's first valid price line into the price table and return the table."""
    return _load(spark, data_dir, output_dir, PRICE_LOAD, loaded_at)


def load_national_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert each month's first valid production line into the national table and return the table."""
    return _load(spark, data_dir, output_dir, NATIONAL_LOAD, loaded_at)


def load_quotas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert each month's latest quota report into the quota table and return the table.

    Lines that overflow a numeric column are quarantined, or raise before any write in ``strict`` mode.
    """
    return _load(spark, data_dir, output_dir, QUOTA_LOAD, loaded_at, strict)


def load_field_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the latest report per field and month into the field table, derive shut-in and return the table.

    Lines that exceed a column's length or precision are quarantined, or raise before any write in ``strict`` mode.
    """
    return _load(spark, data_dir, output_dir, FIELD_LOAD, loaded_at, strict)


def load_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    loaded_at: datetime | None = None,
    stop_in: Table | None = None,
) -> None:
    """Load prices, national production, quotas and fields, in that order, resuming any interrupted run.

    Each table stores a checksum of its last loaded input and is skipped only if that checksum is unchanged.
    Files fully staged by an interrupted run are reused if the input, base table and load time all match.
    To simulate a failure, ``stop_in`` raises ``LoadStopped`` after that table's files are staged
    but before they are published.
    """
    output, loaded_at = OutputFolder(spark, output_dir), loaded_at or clock.now()

    def write_files(load: FeedLoadSpec, target: StoredTable) -> Version:
        with scratch_space(spark) as scratch_dir:
            return load.stage(
                load.screened(spark, data_dir, scratch_dir), target, output, loaded_at
            )

    def stage_if_changed(load: FeedLoadSpec) -> tuple[Version, str] | None:
        checksum = compute_content_checksum(read_feed(spark, data_dir, load.lines))
        target = output.table(load.table, data_dir)
        base_version = target.version()
        if base_version.label == checksum:
            log.info("%s already has these lines", load.table.name)
            return None
        base_id = (
            f"version {base_version.number}"
            if base_version.number
            else compute_content_checksum(target.read())
        )
        idempotency_key = f"{checksum} onto {base_id} at {loaded_at.isoformat()}"
        return (
            target.stage_once(idempotency_key, partial(write_files, load, target)),
            checksum,
        )

    with started_together(
        spark, *[partial(stage_if_changed, load) for load in ALL_LOADS]
    ) as futures:
        for load, future in zip(ALL_LOADS, futures):
            if staged := future.result():
                if load.table == stop_in:
                    raise LoadStopped(f"Stopped while loading {load.table.name}")
                output.table(load.table).publish(*staged)


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Test recovery: interrupt a load of all feeds at the field table, resume it and return yearly control totals.

    The second run relies only on persisted state, and its totals match those of an uninterrupted run.
    """
    output, loaded_at = OutputFolder(spark, output_dir), loaded_at or clock.now()
    with suppress(LoadStopped):
        load_all_feeds(
            spark,
            data_dir,
            output.path,
            loaded_at=loaded_at,
            stop_in=PRODUCTION_BY_FIELD,
        )
    load_all_feeds(spark, data_dir, output.path, loaded_at=loaded_at)
    return union_by_name(
        compute_yearly_control_totals(output.table(table).read(), table, loaded_at)
        for table in STORED_TABLES
    )


def _load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    load: FeedLoadSpec,
    loaded_at: datetime | None,
    strict: bool = False,
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    target = output.table(load.table, data_dir)
    with scratch_space(spark) as scratch_dir:
        validated_df = load.screened(spark, data_dir, scratch_dir)
        if strict:
            raise_on_limit_violations(validated_df, load.table)
        target.publish(load.stage(validated_df, target, output, loaded_at))
    return target.read()
