"""Parse CSV files stored in a ``content`` column, using each file's own header.

Spark's CSV reader applies one header to all files, but these files differ in column names, order and count.
Cells are comma-separated and may be double-quoted; quoted cells can contain commas, line breaks and doubled
quotes. Lines end in LF or CRLF. Empty lines and a byte-order mark are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from barrelbook.functions.text import header_name
from barrelbook.operators.cleaning import (
    FIELD_INPUT_COLUMNS,
    OPTIONAL_FIELD_INPUT_COLUMNS,
    QUOTA_INPUT_COLUMNS,
    SERIES_INPUT_COLUMNS,
)
from barrelbook.operators.columns import with_column_no_pushdown
from barrelbook.operators.tasks import posexplode_balanced

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on large files.
# A quote starts a quoted cell only when it is the cell's first character.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)


@dataclass(frozen=True)
class FileTemplate:
    """The expected columns for a file type. Header names are normalized for manually created files."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    hand_made: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required + self.optional

    def names_in(self, header_column: str) -> Column:
        """Return the header's column names, normalized if ``hand_made`` is set."""
        return (
            transform(header_column, header_name)
            if self.hand_made
            else col(header_column)
        )

    def missing_from(self, header_column: str) -> Column:
        """Return the required columns missing from the header as a comma-separated string."""
        return array_join(
            array_except(lit(list(self.required)), self.names_in(header_column)), ","
        )

    def extra_in(self, header_column: str) -> Column:
        """Return the header columns that are not in the template as a comma-separated string."""
        return array_join(
            F.filter(
                self.names_in(header_column), lambda name: ~name.isin(*self.columns)
            ),
            ",",
        )


FIELD_TEMPLATE = FileTemplate(
    FIELD_INPUT_COLUMNS, OPTIONAL_FIELD_INPUT_COLUMNS, hand_made=True
)
QUOTA_TEMPLATE = FileTemplate(QUOTA_INPUT_COLUMNS, hand_made=True)
SERIES_TEMPLATE = FileTemplate(SERIES_INPUT_COLUMNS)
RAW_TEMPLATES = {
    "field": FIELD_TEMPLATE,
    "quota": QUOTA_TEMPLATE,
    "price": SERIES_TEMPLATE,
    "production": SERIES_TEMPLATE,
}


def filter_raw_files(files_df: DataFrame, feed: str) -> DataFrame:
    """Return the raw-layer files for a feed."""
    return files_df.filter((col("feed") == feed) & (col("layer") == "raw"))


def with_header_cells(files_df: DataFrame) -> DataFrame:
    """Add ``header_cells``, parsed from the first non-empty line. Empty files get an empty array."""
    header_line = col("header_cells")
    header_df = files_df.withColumn(
        "header_cells", regexp_extract("content", _RECORD_PATTERN, 1)
    )
    return with_column_no_pushdown(
        header_df,
        "header_cells",
        when(header_line != "", _split_cells(header_line)).otherwise(array()),
    )


def find_files_missing_columns(
    files_df: DataFrame, template: FileTemplate
) -> DataFrame:
    """Return the full rows of files that lack required columns, listing those columns in ``missing_columns``."""
    missing_columns = template.missing_from("header_cells").alias("missing_columns")
    return (
        with_header_cells(files_df)
        .select(*files_df.columns, missing_columns)
        .filter("missing_columns <> ''")
    )


def read_records(files_df: DataFrame, template: FileTemplate) -> DataFrame:
    """Parse files that have all required columns into one row per data record.

    Each row has the input columns except ``content``, a 1-based ``record_no``, and the template's columns as strings.
    Duplicate header names resolve to the first occurrence, and missing cells are null. A record with more cells than
    its header gets the ``reject_reason`` ``too_many_cells``, since its cells cannot be reliably mapped to columns.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    positions_sql = ", ".join(
        f"int(nullif(array_position(header, '{name}'), 0)) AS {name}"
        for name in template.columns
    )
    valid_files_df = (
        with_header_cells(files_df)
        .filter(template.missing_from("header_cells") == "")
        .withColumn("header", template.names_in("header_cells"))
        .selectExpr(
            *files_df.columns,
            "array_size(header) AS width",
            f"struct({positions_sql}) AS place",
        )
    )
    lines = regexp_extract_all("content", lit(_RECORD_PATTERN), 1).alias("lines")
    # Distribute the records of very large files across tasks before the expensive cell parsing.
    records_df = posexplode_balanced(
        valid_files_df.select(*passthrough_columns, "width", "place", lines),
        "lines",
        "record_no",
        "line",
    )
    cells_df = records_df.filter("record_no > 0").withColumn(
        "cells", _split_cells(col("line"))
    )
    parsed_df = cells_df.selectExpr(
        *passthrough_columns,
        "record_no",
        *[
            f"try_element_at(cells, place.{name}) AS {name}"
            for name in template.columns
        ],
        "IF(array_size(cells) > width, 'too_many_cells', NULL) AS reject_reason",
    )
    return nullify_missing_values(parsed_df, template.columns)


def nullify_missing_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace values in ``columns`` that exactly match one of ``NULL_MARKERS`` with null."""
    markers_sql = f"array({', '.join(map(repr, NULL_MARKERS))})"
    return df.withColumns(
        {
            name: expr(f"IF(array_contains({markers_sql}, `{name}`), NULL, `{name}`)")
            for name in columns
        }
    )


def _split_cells(line: Column) -> Column:
    cells = regexp_extract_all(concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"', "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)
