"""Schema definitions for the raw feeds, the four stored tables and the shut-in totals table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barrelbook.functions.capacity import shut_in

# Field names are not unique across territories, so the key includes both.
FIELD_KEY = ("territory", "field_name")

_AUDIT_COLUMNS = {"source": "string", "created_at": "timestamp_ntz"}


@dataclass(frozen=True)
class Dataset:
    """A named dataset with a mapping of column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True)
class Table(Dataset):
    """A monthly table with a primary key and constraints that Parquet cannot enforce.

    ``month`` is the date column in the key. ``measure`` is the column summed for control totals, and ``source``
    is the tag added to loaded rows. ``derived`` columns are computed on every write, never taken from the input.
    ``newest_by`` is an optional version column: an upsert does not overwrite a stored row with a higher value.
    Rows matching the SQL predicate ``withdrawn`` are filtered out on read, which lets an upsert soft-delete them.
    ``period`` is the partition granularity, either year or month.
    """

    key: tuple[str, ...]
    month: str
    measure: str | None = None
    source: str | None = None
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    newest_by: str | None = None
    withdrawn: str | None = None
    period: str = "year"

    @property
    def required(self) -> list[str]:
        """The columns required in input data for this table."""
        return [
            name
            for name in self.columns
            if name not in {*self.derived, *_AUDIT_COLUMNS, self.newest_by}
        ]

    @property
    def set_once(self) -> tuple[str, ...]:
        """The insert-only columns, which an upsert never updates."""
        return ("created_at",) if "created_at" in self.columns else ()

    @property
    def series(self) -> str:
        """The column that identifies a price series or a territory."""
        return self.key[0]

    @property
    def series_key(self) -> tuple[str, ...]:
        """The key columns other than the month, or the full key if there are none.

        The number of rows per series key is bounded by the number of months.
        """
        return tuple(name for name in self.key if name != self.month) or self.key

    def ranked_by(self, id_column: str) -> Table:
        """Return a copy with the source line ID ``id_column`` as its version column; upserts keep the highest."""
        return replace(
            self, columns={**self.columns, id_column: "bigint"}, newest_by=id_column
        )

    def derive(self, df: DataFrame) -> DataFrame:
        """Recompute the derived columns."""
        return (
            df.withColumns(
                {name: build_expr() for name, build_expr in self.derived.items()}
            )
            if self.derived
            else df
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Compute derived columns, select and cast to the table's schema, and append any ``extra_columns``."""
        casts = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]
        return self.derive(df).selectExpr(*casts, *extra_columns)


API_RESPONSES = Dataset(
    "api_responses",
    {
        "response_id": "bigint",
        "endpoint": "string",
        "series_id": "string",
        "http_status": "int",
        "body": "string",
        "received_at": "timestamp_ntz",
    },
)

REPORT_FILES = Dataset(
    "report_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "layer": "string",
        "series_key": "string",
        "content": "string",
        "received_at": "timestamp_ntz",
    },
)

SERIES_LINES = Dataset(
    "series_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "series_key": "string",
        "period": "string",
        "value": "string",
        "received_at": "timestamp_ntz",
    },
)

FIELD_LINES = Dataset(
    "field_lines",
    {
        "line_id": "bigint",
        "territory": "string",
        "production_month": "string",
        "field_name": "string",
        "operator": "string",
        "crude_grade": "string",
        "production_kbd": "string",
        "nameplate_kbd": "string",
        "shut_in_reason": "string",
        "received_at": "timestamp_ntz",
    },
)

QUOTA_LINES = Dataset(
    "quota_lines",
    {
        "line_id": "bigint",
        "territory": "string",
        "quota_month": "string",
        "quota_kbd": "string",
        "actual_kbd": "string",
        "received_at": "timestamp_ntz",
    },
)

MEMO_LINES = replace(FIELD_LINES, name="memo_lines")

SPOT_PRICES = Table(
    "spot_prices",
    {
        "series_id": "string",
        "price_date": "date",
        "price_usd": "decimal(10,2)",
        **_AUDIT_COLUMNS,
    },
    key=("series_id", "price_date"),
    month="price_date",
    measure="price_usd",
    source="EIA",
    not_null=("price_usd",),
)

NATIONAL_PRODUCTION = Table(
    "national_production",
    {
        "territory": "string",
        "production_month": "date",
        "production_kbd": "decimal(10,2)",
        **_AUDIT_COLUMNS,
    },
    key=("territory", "production_month"),
    month="production_month",
    measure="production_kbd",
    source="EIA",
)

PRODUCTION_QUOTAS = Table(
    "production_quotas",
    {
        "territory": "string",
        "quota_month": "date",
        "quota_kbd": "decimal(10,2)",
        "actual_kbd": "decimal(10,2)",
        **_AUDIT_COLUMNS,
    },
    key=("territory", "quota_month"),
    month="quota_month",
    measure="actual_kbd",
    source="OPEC",
)

PRODUCTION_BY_FIELD = Table(
    "production_by_field",
    {
        "territory": "string",
        "production_month": "date",
        "field_name": "string",
        "operator": "string",
        "crude_grade": "string",
        "production_kbd": "decimal(10,3)",
        "nameplate_kbd": "decimal(10,3)",
        "shut_in_kbd": "decimal(10,3)",
        "shut_in_reason": "string",
        **_AUDIT_COLUMNS,
    },
    key=("territory", "production_month", "field_name"),
    month="production_month",
    measure="production_kbd",
    source="NUPRC",
    max_lengths={
        "field_name": 100,
        "operator": 100,
        "crude_grade": 50,
        "shut_in_reason": 200,
    },
    derived={
        "shut_in_kbd": lambda: shut_in(col("nameplate_kbd"), col("production_kbd"))
    },
    period="month",
)

# Listed in load order.
STORED_TABLES = (
    SPOT_PRICES,
    NATIONAL_PRODUCTION,
    PRODUCTION_QUOTAS,
    PRODUCTION_BY_FIELD,
)

SHUT_IN_TOTALS = Table(
    "shut_in_totals",
    {
        "territory": "string",
        "production_month": "date",
        "total_production_kbd": "decimal(20,2)",
        "total_nameplate_kbd": "decimal(20,2)",
        "total_shutin_kbd": "decimal(20,2)",
        "national_shutin_pct": "decimal(20,1)",
        "fields_reporting": "bigint",
    },
    key=("territory", "production_month"),
    month="production_month",
    withdrawn="fields_reporting = 0",
)


@dataclass(frozen=True)
class SeriesFeed:
    """A ``(period, value)`` feed: its plausible values, both ends included, and the table it is loaded into."""

    name: str
    minimum: float
    maximum: float
    table: Table


PRICE_FEED = SeriesFeed("price", 5, 250, SPOT_PRICES)
PRODUCTION_FEED = SeriesFeed("production", 100, 3000, NATIONAL_PRODUCTION)
SERIES_FEEDS = (PRICE_FEED, PRODUCTION_FEED)
