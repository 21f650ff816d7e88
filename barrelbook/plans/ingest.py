"""Jobs that ingest landed API responses and raw CSV files into DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from barrelbook.analyses.feeds import compute_period_ranges
from barrelbook.concurrency import run_concurrently
from barrelbook.errors import UnusableDeliveryError
from barrelbook.functions.numbers import to_number
from barrelbook.functions.text import strip
from barrelbook.operators.cleaning import kept, screen_field_lines, screen_quota_lines
from barrelbook.operators.columns import with_column_no_pushdown
from barrelbook.plans.clean import (
    CLEAN_FIELD_COLUMNS,
    CLEAN_QUOTA_COLUMNS,
    save_screened,
    materialize_screened,
)
from barrelbook.sources.catalog import (
    API_RESPONSES,
    PRICE_FEED,
    PRODUCTION_BY_FIELD,
    PRODUCTION_FEED,
    PRODUCTION_QUOTAS,
    REPORT_FILES,
    SeriesFeed,
)
from barrelbook.sources.csv_files import (
    RAW_TEMPLATES,
    filter_raw_files,
    read_records,
    find_files_missing_columns,
)
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.inputs import read_feed
from barrelbook.sources.outputs import OutputFolder
from barrelbook.sources.responses import (
    CRUDE_PRODUCTION_FACETS,
    FIRST_PERIOD,
    PRICE_SERIES,
    PRODUCTION_SERIES,
    SeriesSelection,
    parse_distinct_envelopes,
    extract_series_records,
    get_invalid_responses,
)
from barrelbook.sources.workspace import TEXT_COMPRESSION, materialize, scratch_space

FILE_RECORD = ("file_id", "record_no")


def ingest_price_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = FIRST_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Extract raw (period, value) series from landed price responses and save them as CSV for auditing.

    Periods are not normalized or deduplicated. Invalid responses are quarantined, or raise in ``strict`` mode.
    """
    selection = replace(PRICE_SERIES, start=start)
    return _ingest_series(
        spark, data_dir, OutputFolder(spark, output_dir), PRICE_FEED, selection, strict
    )


def ingest_production_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    facets: Mapping[str, str] = CRUDE_PRODUCTION_FACETS,
    start: str = FIRST_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Extract monthly crude production per territory from landed responses and save the raw series as CSV.

    Only records whose attributes match ``facets`` are selected. Invalid responses are quarantined, or raise in
    ``strict`` mode.
    """
    selection = replace(PRODUCTION_SERIES, facets=facets, start=start)
    return _ingest_series(
        spark,
        data_dir,
        OutputFolder(spark, output_dir),
        PRODUCTION_FEED,
        selection,
        strict,
    )


def ingest_field_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse manually exported field CSVs using each file's header and save the cleaned records as one dataset.

    Rejected records are quarantined with a reason. Files missing required columns are also quarantined, or raise in
    ``strict`` mode.
    """
    output = OutputFolder(spark, output_dir)
    validated_df = read_validated_records(
        read_feed(spark, data_dir, REPORT_FILES),
        "field",
        screen_field_lines,
        output,
        strict,
    )
    cleaned_df = kept(validated_df).select(*FILE_RECORD, *CLEAN_FIELD_COLUMNS)
    save_screened(
        output,
        "field_records",
        validated_df,
        cleaned_df,
        [*PRODUCTION_BY_FIELD.key, *FILE_RECORD],
    )
    return cleaned_df


def ingest_quota_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse manually exported quota CSVs using each file's header and save the cleaned records as one dataset.

    Rejected records are quarantined with a reason. Files missing required columns are also quarantined, or raise in
    ``strict`` mode.
    """
    output = OutputFolder(spark, output_dir)
    validated_df = read_validated_records(
        read_feed(spark, data_dir, REPORT_FILES),
        "quota",
        screen_quota_lines,
        output,
        strict,
    )
    cleaned_df = kept(validated_df).select(*FILE_RECORD, *CLEAN_QUOTA_COLUMNS)
    save_screened(
        output,
        "quota_records",
        validated_df,
        cleaned_df,
        [*PRODUCTION_QUOTAS.key, *FILE_RECORD],
    )
    return cleaned_df


def parse_responses(
    responses_df: DataFrame, scratch_dir: Folder, strict: bool = False
) -> DataFrame:
    """Parse each response once, retaining only invalid bodies. If ``strict``, raise on the first invalid response."""
    parsed_df = parse_distinct_envelopes(responses_df).withColumn(
        "body", expr("IF(status = 'ok', NULL, body)")
    )
    envelopes_df = materialize(parsed_df, scratch_dir, TEXT_COMPRESSION)
    if strict and (
        first_invalid := get_invalid_responses(envelopes_df)
        .orderBy("response_id")
        .select("response_id", "status")
        .first()
    ):
        raise UnusableDeliveryError(
            f"Response {first_invalid.response_id} is unusable: {first_invalid.status}"
        )
    return envelopes_df


def extract_records(
    envelopes_df: DataFrame,
    selections: list[SeriesSelection],
    output: OutputFolder,
    name: str,
    scratch_dir: Folder | None = None,
) -> DataFrame:
    """Extract the selected records from valid responses and quarantine invalid responses under ``name``."""
    records, _ = run_concurrently(
        output.spark,
        lambda: materialize(
            extract_series_records(envelopes_df, selections, spread=True),
            scratch_dir,
            TEXT_COMPRESSION,
        ),
        lambda: output.quarantine(name, get_invalid_responses(envelopes_df)),
    )
    return records


def select_raw_series(records: DataFrame, feed: SeriesFeed) -> DataFrame:
    """Select a feed's records with numeric values, renaming ``series_key`` to the target table's series column."""
    stripped_df = records.filter(col("feed") == feed.name).withColumn(
        "value", strip("value")
    )
    numeric_df = with_column_no_pushdown(
        stripped_df, "value", to_number(col("value"))
    ).filter("value IS NOT NULL")
    return numeric_df.selectExpr(
        "response_id",
        "record_no",
        f"series_key AS {feed.table.series}",
        "period",
        "value",
    )


def save_raw_series(output: OutputFolder, records: DataFrame, feed: SeriesFeed) -> None:
    """Overwrite a feed's raw audit CSV, sorted by series and period."""
    sort_columns = [feed.table.series, "period", "response_id", "record_no"]
    output.save_csv(f"raw/{feed.name}", select_raw_series(records, feed), sort_columns)


def validate_raw_files(files: DataFrame, feed: str) -> None:
    """Raise on the feed's first raw file that is missing required columns."""
    invalid_files_df = find_files_missing_columns(
        filter_raw_files(files, feed), RAW_TEMPLATES[feed]
    )
    if (
        first_invalid := invalid_files_df.orderBy("file_id")
        .select("file_id", "missing_columns")
        .first()
    ):
        raise UnusableDeliveryError(
            f"File {first_invalid.file_id} lacks the columns {first_invalid.missing_columns}"
        )


def validate_deliveries(spark: SparkSession, data_dir: str) -> None:
    """Raise on the first response, quota file or field file that a refresh would reject."""
    with scratch_space(spark) as scratch_dir:
        parse_responses(
            read_feed(spark, data_dir, API_RESPONSES), scratch_dir, strict=True
        )
    for feed in ("quota", "field"):
        validate_raw_files(read_feed(spark, data_dir, REPORT_FILES), feed)


def read_validated_records(
    files: DataFrame,
    feed: str,
    screen: Callable[[DataFrame], DataFrame],
    output: OutputFolder,
    strict: bool = False,
    scratch_dir: Folder | None = None,
) -> DataFrame:
    """Read and validate the records in a feed's raw files. Files missing required columns are quarantined."""
    if strict:
        validate_raw_files(files, feed)
    raw_files_df = filter_raw_files(files, feed)
    template = RAW_TEMPLATES[feed]
    records = read_records(
        raw_files_df.selectExpr("file_id", "series_key AS territory", "content"),
        template,
    )
    validated_df, _ = run_concurrently(
        output.spark,
        lambda: materialize_screened(screen(records), scratch_dir),
        lambda: output.quarantine(
            f"{feed}_files", find_files_missing_columns(raw_files_df, template)
        ),
    )
    return validated_df


def _ingest_series(
    spark: SparkSession,
    data_dir: str,
    output: OutputFolder,
    feed: SeriesFeed,
    selection: SeriesSelection,
    strict: bool,
) -> DataFrame:
    responses_df = read_feed(spark, data_dir, API_RESPONSES).filter(
        col("endpoint") == selection.endpoint
    )
    with scratch_space(spark) as scratch_dir:
        envelopes_df = parse_responses(responses_df, scratch_dir, strict)
        records = extract_records(
            envelopes_df, [selection], output, f"{feed.name}_responses"
        )
    series_df = select_raw_series(records, feed)
    run_concurrently(
        spark,
        lambda: save_raw_series(output, records, feed),
        lambda: output.report(
            f"raw_{feed.name}", compute_period_ranges(series_df, feed.table.series)
        ),
    )
    return series_df
