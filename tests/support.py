"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barrelbook.functions.months import shift_month
from barrelbook.sources import catalog
from barrelbook.statements import build_statement

DATASETS = (
    catalog.API_RESPONSES,
    catalog.REPORT_FILES,
    catalog.SERIES_LINES,
    catalog.FIELD_LINES,
    catalog.QUOTA_LINES,
    catalog.MEMO_LINES,
    *catalog.STORED_TABLES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(24,3)": pa.decimal128(24, 3),
}

_DEFAULTS = {
    "territory": "T",
    "series_key": "T",
    "layer": "raw",
    "received_at": datetime(2026, 7, 1),
}


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def month(year_month: str) -> date:
    return date.fromisoformat(f"{year_month}-01")


def months(start: str, count: int) -> list[date]:
    return [shift_month(month(start), offset) for offset in range(count)]


def field_row(when, name, production, nameplate=None, **more) -> dict:
    """Build a field production row, or a raw field line if the month and measures are strings."""
    measures = {"production_kbd": production, "nameplate_kbd": nameplate}
    return {"production_month": when, "field_name": name} | measures | more


def quota_row(when, quota, actual, **more) -> dict:
    """Build a quota row, or a raw quota line if the month and measures are strings."""
    return {"quota_month": when, "quota_kbd": quota, "actual_kbd": actual} | more


def national_row(when, production, **more) -> dict:
    return {"production_month": when, "production_kbd": production} | more


def price_row(when, price, **more) -> dict:
    return {"series_id": "MARKER", "price_date": when, "price_usd": price} | more


def series_line(feed, period, value, **more) -> dict:
    return {"feed": feed, "period": period, "value": value} | more


def response_row(records, frequency="monthly", **more) -> dict:
    body = json.dumps({"response": {"frequency": frequency, "data": records}})
    return {
        "endpoint": "seriesid",
        "series_id": "MARKER",
        "http_status": 200,
        "body": body,
    } | more


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables as Parquet. Omitted IDs count up from 1, and other omitted columns use _DEFAULTS or null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for dataset in DATASETS:
        pq.write_table(
            create_arrow_table(dataset, rows_by_table.pop(dataset.name, [])),
            data_dir / f"{dataset.name}.parquet",
        )
    assert not rows_by_table, f"No such tables: {list(rows_by_table)}"
    return str(data_dir)


def create_arrow_table(dataset: catalog.Dataset, rows: list[dict]) -> pa.Table:
    id_columns = ("response_id", "file_id", "line_id")
    rows_with_defaults = [
        _DEFAULTS | dict.fromkeys(id_columns, row_number) | row
        for row_number, row in enumerate(rows, 1)
    ]
    stored_columns = {
        name: sql_type
        for name, sql_type in dataset.columns.items()
        if name not in getattr(dataset, "derived", {})
    }
    return pa.table(
        {
            name: _to_arrow_array(
                [row.get(name) for row in rows_with_defaults], sql_type
            )
            for name, sql_type in stored_columns.items()
        }
    )


def create_df(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame from tuples, with keyword arguments mapping column names to SQL types."""
    arrays = {
        name: _to_arrow_array([row[i] for row in rows], sql_type)
        for i, (name, sql_type) in enumerate(columns.items())
    }
    return spark.createDataFrame(pa.table(arrays))


def apply_to_texts(spark: SparkSession, column_fn, texts) -> dict:
    """Apply a column function to each text and return the results keyed by input text."""
    texts_df = create_df(spark, [(text,) for text in texts], text="string")
    return dict(texts_df.select("text", column_fn(col("text"))).collect())


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples. Decimals become floats so tests can use literals."""
    rows = (df.select(*columns) if columns else df).collect()
    normalised_rows = [
        tuple(float(cell) if isinstance(cell, Decimal) else cell for cell in row)
        for row in rows
    ]
    return sorted(normalised_rows, key=_nulls_first)


def read_json_report(output, name: str) -> dict:
    return json.loads(Path(output.path, "reports", f"{name}.json").read_text())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that schema and rows match the reference SQL in DuckDB (doubles within 1e-9). Return the row count."""
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            connection.read_parquet(f"{data_dir}/{dataset.name}.parquet").create_view(
                dataset.name
            )
        actual = connection.from_arrow(df.toArrow())
        expected = connection.sql(build_statement(name))
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        (actual_rows, actual_doubles), (expected_rows, expected_doubles) = (
            _split_out_doubles(actual),
            _split_out_doubles(expected),
        )
    assert actual_rows == expected_rows
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-9, abs=1e-9)
    return len(actual_rows)


def _split_out_doubles(relation) -> tuple[list[tuple], list[float]]:
    """Return the sorted rows with each non-null double replaced by a placeholder, and the extracted doubles."""

    def mask_doubles(row: tuple) -> tuple:
        return tuple("a double" if isinstance(cell, float) else cell for cell in row)

    rows = sorted(relation.fetchall(), key=lambda row: _nulls_first(mask_doubles(row)))
    return [mask_doubles(row) for row in rows], [
        cell for row in rows for cell in row if isinstance(cell, float)
    ]


def _nulls_first(row: tuple) -> tuple:
    return tuple((cell is not None, cell) for cell in row)


def _to_arrow_array(values: list, sql_type: str) -> pa.Array:
    if sql_type.startswith("decimal"):
        values = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(values, _ARROW_TYPES[sql_type])
