"""Parse landed statistics API responses with JSON bodies of the form ``{"response": {"data": [...]}}``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    struct,
    when,
)

from barrelbook.operators.columns import with_column_no_pushdown
from barrelbook.operators.tasks import RUN_LENGTH, posexplode_balanced
from barrelbook.sources.catalog import PRICE_FEED, PRODUCTION_FEED

FIRST_PERIOD = "2010-01"

# API codes for crude oil (product) and production (activity).
CRUDE_PRODUCTION_FACETS = {"productId": "53", "activityId": "1"}

# Read records as strings first so that one malformed element doesn't invalidate the whole array.
_BODY_SCHEMA = "struct<response: struct<frequency: string, data: array<string>>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# When read as strings, fractional numbers are converted through a double, and a string element containing JSON is
# indistinguishable from an object. Match the next such token so numbers can be quoted and string elements emptied.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\.)*+"'
_SAFE_TOKENS_PATTERN = rf'(?:[^"\d:-]++|{_JSON_STRING_PATTERN}(?=\s*+:)|:\s*+(?:{_JSON_STRING_PATTERN})?+|-?\d++(?![.eE]))*+'
_MISPARSED_TOKEN_PATTERN = (
    rf"\G({_SAFE_TOKENS_PATTERN})(?:(-?\d[\d.eE+-]*+)|{_JSON_STRING_PATTERN})"
)


@dataclass(frozen=True)
class SeriesSelection:
    """Filter criteria that select a feed's records from API responses.

    ``key_attribute`` is the record attribute used as the series key; if unset, the response's ``series_id``
    is used. ``facets`` are attribute values that a record must match, compared as strings.
    """

    feed: str
    endpoint: str
    key_attribute: str | None = None
    frequency: str | None = None
    facets: Mapping[str, str | int] = field(default_factory=dict)
    start: str = FIRST_PERIOD

    @property
    def attributes(self) -> set[str]:
        return {"period", "value", *self.facets, *filter(None, [self.key_attribute])}

    def series_of(self, record: Column) -> Column:
        """Return a struct of ``feed`` and ``series_key`` if the record matches this selection, otherwise null."""
        series_key = (
            record[self.key_attribute] if self.key_attribute else col("series_id")
        )
        is_match = (
            (col("endpoint") == self.endpoint)
            & series_key.isNotNull()
            & (record["period"] >= self.start)
        )
        if self.frequency:
            is_match &= col("frequency") == self.frequency
        for attribute, expected in self.facets.items():
            is_match &= record[attribute] == str(expected)
        return when(
            is_match,
            struct(lit(self.feed).alias("feed"), series_key.alias("series_key")),
        )


PRICE_SERIES = SeriesSelection(PRICE_FEED.name, "seriesid")
PRODUCTION_SERIES = SeriesSelection(
    PRODUCTION_FEED.name,
    "international",
    "countryRegionId",
    "monthly",
    CRUDE_PRODUCTION_FACETS,
)


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``. Rows with the same ID are assumed to be identical."""
    return responses_df.dropDuplicates(["response_id"])


def parse_envelopes(responses_df: DataFrame) -> DataFrame:
    """Parse each response body and add ``status``, ``frequency`` and ``records`` (the data array as JSON strings).

    The status is the first failed check among ``http_error``, ``bad_json``, ``no_envelope`` and ``no_records``,
    or ``ok`` if all pass. ``records`` is null for the first three.
    """
    # Spark's JSON parsers ignore content after the first value and return partial results for truncated input. To
    # require exactly one complete value, check that wrapping the body in an array gives a single element and that
    # a sentinel attribute placed after the body can be read.
    sanitized_body = regexp_replace("body", _MISPARSED_TOKEN_PATTERN, '$1"$2"')
    wrapped_body = concat(lit('{"body": '), sanitized_body, lit(', "complete": true}'))
    parsed_body = when(
        expr("http_status = 200 AND json_array_length('[' || body || ']') = 1"),
        from_json(wrapped_body, f"body {_BODY_SCHEMA}, complete boolean", _STRICT_JSON),
    )
    status_sql = """
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
             WHEN parsed.complete IS NULL THEN 'bad_json'
             WHEN parsed.body.response.data IS NULL THEN 'no_envelope'
             WHEN array_size(parsed.body.response.data) = 0 THEN 'no_records'
             ELSE 'ok' END AS status"""
    return with_column_no_pushdown(responses_df, "parsed", parsed_body).selectExpr(
        *responses_df.columns,
        status_sql,
        "parsed.body.response.frequency",
        "IF(parsed.complete, parsed.body.response.data, NULL) AS records",
    )


def parse_distinct_envelopes(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses, then apply ``parse_envelopes``."""
    return parse_envelopes(deduplicate_responses(responses_df))


def get_invalid_responses(envelopes_df: DataFrame) -> DataFrame:
    """Return the responses that must be refetched, with their original columns and ``status``."""
    return envelopes_df.filter("status <> 'ok'").drop("frequency", "records")


def parse_record(record: Column | str, attributes: Iterable[str]) -> Column:
    """Parse the given attributes of a record as strings, whether they are JSON strings or numbers."""
    return from_json(
        record,
        ", ".join(f"`{name}` string" for name in sorted(attributes)),
        _STRICT_JSON,
    )


def extract_series_records(
    envelopes_df: DataFrame,
    selections: Sequence[SeriesSelection] = (PRICE_SERIES, PRODUCTION_SERIES),
    extra_attributes: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Extract the records matching ``selections`` as raw series lines.

    Returns ``response_id``, ``record_no``, ``feed`` and ``series_key``, plus the raw ``period``, ``value`` and any
    ``extra_attributes``. ``record_no`` is the 1-based position in the response's array.
    With ``spread``, records of large responses are repartitioned before parsing, so row order is not preserved.
    """
    arrays_df = envelopes_df.select(
        "response_id", "endpoint", "series_id", "frequency", "records"
    )
    is_large = array_size("records") > RUN_LENGTH
    unshuffled_df = arrays_df.filter(~is_large) if spread else arrays_df
    exploded_df = unshuffled_df.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (index, element)"
    )
    if spread:
        exploded_df = exploded_df.unionByName(
            posexplode_balanced(
                arrays_df.filter(is_large), "records", "index", "element"
            )
        )
    attributes = set(extra_attributes).union(
        *[selection.attributes for selection in selections]
    )
    parsed_df = with_column_no_pushdown(
        exploded_df, "record", parse_record("element", attributes)
    )
    record = col("record")
    series = coalesce(*[selection.series_of(record) for selection in selections])
    attribute_exprs = [
        f"record.`{name}`" for name in ("period", "value", *extra_attributes)
    ]
    return (
        with_column_no_pushdown(parsed_df, "series", series)
        .filter("series IS NOT NULL")
        .selectExpr(
            "response_id", "index + 1 AS record_no", "series.*", *attribute_exprs
        )
    )
