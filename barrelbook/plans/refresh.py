"""End-to-end jobs that refresh the stored tables and their materialized aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from barrelbook import clock
from barrelbook.analyses.controls import reconcile_load_counts, find_restatements
from barrelbook.analyses.core import aggregate_monthly_shut_in
from barrelbook.concurrency import run_concurrently
from barrelbook.errors import UnbalancedLoadError
from barrelbook.operators.batches import (
    to_table_rows,
    get_latest_fetches,
    with_audit_columns,
)
from barrelbook.operators.cleaning import SERIES_KEY, kept, get_rejected_lines
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.constraints import loadable_series_lines
from barrelbook.operators.keyed import first_per_key
from barrelbook.plans.clean import save_clean_series, save_screened
from barrelbook.plans.ingest import (
    FILE_RECORD,
    extract_records,
    parse_responses,
    save_raw_series,
    read_validated_records,
)
from barrelbook.plans.load import FIELD_LOAD, QUOTA_LOAD, FeedLoadSpec
from barrelbook.sources.catalog import (
    API_RESPONSES,
    PRODUCTION_BY_FIELD,
    REPORT_FILES,
    SERIES_FEEDS,
    SHUT_IN_TOTALS,
    SeriesFeed,
    Table,
)
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.inputs import read_feed
from barrelbook.sources.outputs import OutputFolder
from barrelbook.sources.responses import PRICE_SERIES, PRODUCTION_SERIES
from barrelbook.sources.series_files import (
    choose_series_files,
    validate_series_files,
    find_skipped_series,
)
from barrelbook.sources.store import StoredTable, Version, collect_distinct_months
from barrelbook.sources.workspace import TEXT_COMPRESSION, materialize, scratch_space


class _StagedLoad(NamedTuple):
    target: StoredTable
    version: Version
    balance: DataFrame


def refresh_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest landed responses and files, upsert them and return a row count reconciliation for each table.

    The latest response or file takes precedence for each key. Raw and processed CSVs are also saved, and invalid input
    is quarantined; in ``strict`` mode an invalid response or file instead raises before any table changes. Once all
    four upserts are staged and their row counts reconcile, each is published atomically, in this order: prices,
    national production, quotas, fields.
    """
    output, loaded_at = OutputFolder(spark, output_dir), loaded_at or clock.now()
    files_df = read_feed(spark, data_dir, REPORT_FILES)

    def stage_table(
        table: Table, updates_df: DataFrame, dedup_order: Sequence[Column] = ()
    ) -> _StagedLoad:
        target = output.table(table, data_dir)
        staged_version = target.stage_upsert(
            with_audit_columns(updates_df, table, loaded_at), dedup_order
        )
        reconciliation_df = materialize(
            reconcile_load_counts(
                target.read(), updates_df, target.read(version=staged_version), table
            )
        )
        if mismatch := reconciliation_df.filter(
            "rows_after <> rows_before + keys_inserted"
        ).first():
            raise UnbalancedLoadError(f"The merge doesn't add up: {mismatch.asDict()}")
        return _StagedLoad(target, staged_version, reconciliation_df)

    def stage_series() -> list[_StagedLoad]:
        envelopes_df = parse_responses(
            read_feed(spark, data_dir, API_RESPONSES), scratch_dir, strict
        )
        series_df = _prepare_series(envelopes_df, output, scratch_dir)
        return run_concurrently(
            spark,
            *[
                partial(stage_table, feed.table, to_table_rows(series_df, feed))
                for feed in SERIES_FEEDS
            ],
        )

    def stage_reports(feed: str, load: FeedLoadSpec) -> _StagedLoad:
        validated_df = read_validated_records(
            files_df, feed, load.screen, output, strict, scratch_dir
        )
        accepted_df = _save_reports(validated_df, feed, load.table, output)
        return stage_table(
            load.table, accepted_df, [desc(column) for column in FILE_RECORD]
        )

    with scratch_space(spark) as scratch_dir:
        report_tasks = [
            partial(stage_reports, "quota", QUOTA_LOAD),
            partial(stage_reports, "field", FIELD_LOAD),
        ]
        (prices, production), quotas, fields = run_concurrently(
            spark, stage_series, *report_tasks
        )
    staged_loads = (prices, production, quotas, fields)
    for staged_load in staged_loads:
        staged_load.target.publish(staged_load.version)
    return union_by_name(staged_load.balance for staged_load in staged_loads)


def load_series_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load each price and production series from its latest processed file, falling back to its latest raw file.

    Returns the loaded rows with their source file. A series whose file is missing columns is reported and
    its stored rows are left unchanged; older files are not tried.
    """
    output = OutputFolder(spark, output_dir)
    files_df = materialize(
        choose_series_files(read_feed(spark, data_dir, REPORT_FILES))
    )
    deduplicated_df = first_per_key(
        kept(validate_series_files(files_df)), SERIES_KEY, "record_no"
    )
    series_df = materialize(
        deduplicated_df.select(*SERIES_KEY, "value", "file_id", "layer")
    )

    def upsert_feed(feed: SeriesFeed) -> None:
        output.table(feed.table, data_dir).upsert(
            with_audit_columns(to_table_rows(series_df, feed), feed.table, loaded_at)
        )

    run_concurrently(
        spark,
        *[partial(upsert_feed, feed) for feed in SERIES_FEEDS],
        lambda: output.report("skipped_series", find_skipped_series(files_df)),
    )
    return series_df


def refresh_shut_in_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the field reports, refresh the stored monthly shut-in totals and return the months that changed.

    The totals record the field table version they were computed from. They are fully rebuilt only if that differs
    from the version before this load; otherwise only the affected months are recomputed.
    """
    output = OutputFolder(spark, output_dir)
    field_table = output.table(PRODUCTION_BY_FIELD, data_dir)
    totals_table = output.table(SHUT_IN_TOTALS)

    def get_field_version_label() -> str:
        return f"{PRODUCTION_BY_FIELD.name} version {field_table.version().number}"

    def rebuild_totals_if_stale() -> None:
        if totals_table.version().label != get_field_version_label():
            totals_table.fill(
                aggregate_monthly_shut_in(field_table.read()),
                label=get_field_version_label(),
            )

    with scratch_space(spark) as scratch_dir:
        validated_df, _ = run_concurrently(
            spark,
            lambda: FIELD_LOAD.screened(spark, data_dir, scratch_dir),
            rebuild_totals_if_stale,
        )
        field_table.publish(
            FIELD_LOAD.stage(validated_df, field_table, output, loaded_at)
        )
        affected_months = collect_distinct_months(
            kept(validated_df), PRODUCTION_BY_FIELD.month
        )
    previous_totals_df = totals_table.read(affected_months)
    totals_table.replace(
        aggregate_monthly_shut_in(field_table.read(affected_months)),
        affected_months,
        get_field_version_label(),
    )
    return find_restatements(previous_totals_df, totals_table.read(affected_months))


def _prepare_series(
    envelopes_df: DataFrame, output: OutputFolder, scratch_dir: Folder
) -> DataFrame:
    records_df = extract_records(
        envelopes_df,
        [PRICE_SERIES, PRODUCTION_SERIES],
        output,
        "responses",
        scratch_dir,
    )
    validated_df = loadable_series_lines(records_df)
    series_df, *_ = run_concurrently(
        output.spark,
        lambda: materialize(
            get_latest_fetches(kept(validated_df)), scratch_dir, TEXT_COMPRESSION
        ),
        lambda: output.quarantine("series_records", get_rejected_lines(validated_df)),
        *[partial(save_raw_series, output, records_df, feed) for feed in SERIES_FEEDS],
    )
    run_concurrently(
        output.spark,
        *[partial(save_clean_series, output, series_df, feed) for feed in SERIES_FEEDS],
    )
    return series_df


def _save_reports(
    validated_df: DataFrame, feed: str, table: Table, output: OutputFolder
) -> DataFrame:
    accepted_df = kept(validated_df).select(
        *FILE_RECORD,
        *[column for column in table.columns if column in validated_df.columns],
    )
    save_screened(
        output, f"{feed}_records", validated_df, accepted_df, [*table.key, *FILE_RECORD]
    )
    return accepted_df
