"""Read-only data quality jobs for the feeds and stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelbook.analyses import changes, controls, deliveries, feeds, names
from barrelbook.concurrency import run_concurrently
from barrelbook.operators.batches import get_latest_reports
from barrelbook.operators.cleaning import (
    kept,
    screen_field_lines,
    screen_quota_lines,
    screen_series_lines,
)
from barrelbook.operators.columns import union_by_name
from barrelbook.operators.constraints import (
    loadable_field_lines,
    count_violations_by_rule,
)
from barrelbook.sources.catalog import (
    API_RESPONSES,
    FIELD_LINES,
    MEMO_LINES,
    NATIONAL_PRODUCTION,
    PRODUCTION_BY_FIELD,
    PRODUCTION_QUOTAS,
    QUOTA_LINES,
    REPORT_FILES,
    SERIES_LINES,
    SPOT_PRICES,
    STORED_TABLES,
)
from barrelbook.sources.inputs import Tables, read_feed, read_table
from barrelbook.sources.responses import (
    PRODUCTION_SERIES,
    parse_distinct_envelopes,
    deduplicate_responses,
    parse_envelopes,
)

# Default snapshot dates for ``field_totals_as_of``.
SNAPSHOT_DAYS = (date(2026, 8, 1), date(2026, 10, 1), date(2026, 12, 1))


def check_response_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed response's validity and failure reason, so that invalid ones can be refetched."""
    return deduplicate_responses(
        deliveries.build_envelope_report(
            parse_envelopes(read_feed(spark, data_dir, API_RESPONSES))
        )
    )


def check_response_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the territories whose valid production records use multiple units, which a load would mix.

    Ingestion only checks units when ``unit`` is one of its facets. This report shows where that matters.
    """
    envelopes_df = parse_distinct_envelopes(read_feed(spark, data_dir, API_RESPONSES))
    return deliveries.find_mixed_units(
        envelopes_df, PRODUCTION_SERIES
    ).withColumnRenamed("series_key", "territory")


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw CSV file's header against its feed's template and list missing and extra columns."""
    return deliveries.build_header_report(read_feed(spark, data_dir, REPORT_FILES))


def series_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw series lines that were accepted and those dropped by each cleaning rule."""
    return feeds.audit_dropped_records(
        screen_series_lines(read_feed(spark, data_dir, SERIES_LINES))
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and min, max and mean value of each cleaned series."""
    return feeds.compute_series_statistics(
        screen_series_lines(read_feed(spark, data_dir, SERIES_LINES))
    )


def field_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize field reports per territory: lines received and accepted, months, fields and missing production."""
    return feeds.compute_field_statistics(
        screen_field_lines(read_feed(spark, data_dir, FIELD_LINES))
    )


def quota_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quota reports per territory: lines, months and mean deviation from quota."""
    return feeds.compute_quota_statistics(
        kept(screen_quota_lines(read_feed(spark, data_dir, QUOTA_LINES)))
    )


def month_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sender's month formats, counting lines that need a fallback format or cannot be parsed."""
    return feeds.summarize_month_formats(_read_month_values(spark, data_dir))


def guess_free_form_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the month for report lines that match no known month format, so that they can be recovered.

    The inferred month is null unless the text contains both a month and a year.
    """
    return feeds.guess_unparsed_months(_read_month_values(spark, data_dir))


def guess_memo_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the month for lines transcribed from memos with free-form dates, such as ``Mar 3rd, 2023``.

    No month is inferred for quarters, weeks, fiscal years, month ranges or months without a year.
    """
    return feeds.guess_unparsed_months(
        feeds.extract_month_cells(memo=read_feed(spark, data_dir, MEMO_LINES))
    )


def check_load_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned lines that would violate a table's length, precision or uniqueness constraints."""
    field_lines_df = read_feed(spark, data_dir, FIELD_LINES)
    quota_lines_df = read_feed(spark, data_dir, QUOTA_LINES)
    field_violations_df, quota_violations_df = run_concurrently(
        spark,
        lambda: changes.summarize_constraint_violations(
            screen_field_lines(field_lines_df), PRODUCTION_BY_FIELD
        ),
        lambda: changes.summarize_constraint_violations(
            screen_quota_lines(quota_lines_df), PRODUCTION_QUOTAS
        ),
    )
    return field_violations_df.selectExpr("'field' AS feed", "*").union(
        quota_violations_df.selectExpr("'quota' AS feed", "*")
    )


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored table's rows and its violations of constraints that Parquet cannot enforce."""
    return union_by_name(
        count_violations_by_rule(read_table(spark, data_dir, table), table)
        for table in STORED_TABLES
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing months within each stored price, national and quota series, so that they can be backfilled.

    Each gap in a national series misaligns the next twelve year-on-year comparisons.
    """
    tables = (SPOT_PRICES, NATIONAL_PRODUCTION, PRODUCTION_QUOTAS)
    return union_by_name(
        controls.find_missing_months(read_table(spark, data_dir, table), table)
        for table in tables
    )


def preview_field_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates that a field load would make."""
    latest_reports_df = get_latest_reports(
        _read_valid_field_lines(spark, data_dir), PRODUCTION_BY_FIELD
    )
    return changes.preview_upsert(latest_reports_df, Tables(spark, data_dir).fields)


def field_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and size of production revisions for each revised field and month."""
    return changes.summarize_revisions(_read_valid_field_lines(spark, data_dir))


def field_totals_as_of(
    spark: SparkSession, data_dir: str, *, days: Sequence[date] = SNAPSHOT_DAYS
) -> DataFrame:
    """Compute point-in-time monthly field totals as of the start of each given day, excluding later revisions."""
    return changes.compute_totals_as_of(
        _read_valid_field_lines(spark, data_dir), Tables(spark, data_dir).fields, days
    )


def field_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sender's field name spelling variants that cleaning normalizes to a single name."""
    return names.find_spelling_variants(read_feed(spark, data_dir, FIELD_LINES))


def match_unknown_fields(
    spark: SparkSession, data_dir: str, *, max_edits: int = names.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match unknown field names to the closest stored name to catch typos that would create spurious fields."""
    return names.find_unknown_names(
        read_feed(spark, data_dir, FIELD_LINES),
        Tables(spark, data_dir).fields,
        max_edits,
    )


def merge_field_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled field names using only the reports and choose a canonical name for each cluster."""
    return names.cluster_spellings(read_feed(spark, data_dir, FIELD_LINES))


def _read_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    field_lines_df = read_feed(spark, data_dir, FIELD_LINES)
    quota_lines_df = read_feed(spark, data_dir, QUOTA_LINES)
    return feeds.extract_month_cells(field=field_lines_df, quota=quota_lines_df)


def _read_valid_field_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept(loadable_field_lines(read_feed(spark, data_dir, FIELD_LINES)))
