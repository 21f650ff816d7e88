"""Read feeds landed as plain CSV and JSON files rather than Parquet.

IDs are assigned in arrival order, which determines precedence among duplicate reports. Files are ordered by
modification time and then path, and lines by their position in the file. Spark skips zero-byte files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barrelbook.operators.columns import normalize_headers
from barrelbook.operators.ordered import with_position
from barrelbook.sources.csv_files import nullify_missing_values

# Source metadata columns are excluded from null marker replacement, since NA can be a valid territory.
_METADATA_COLUMNS = ("territory", "series_key", "feed", "arrival")


def scan_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<layer>/<feed>/<series_key>/*.csv`` as the ``report_files`` feed, one row per file."""
    return _read_whole_files(spark, folder, "*.csv").selectExpr(
        "position AS file_id",
        "element_at(path_parts, -3) AS feed",
        "element_at(path_parts, -4) AS layer",
        "element_at(path_parts, -2) AS series_key",
        "value AS content",
        "received_at",
    )


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response bodies at ``<folder>/<endpoint>/<series_id>/*.json`` as the ``api_responses`` feed."""
    return _read_whole_files(spark, folder, "*.json").selectExpr(
        "position AS response_id",
        "element_at(path_parts, -3) AS endpoint",
        "element_at(path_parts, -2) AS series_id",
        "200 AS http_status",
        "value AS body",
        "received_at",
    )


def scan_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns.

    Adds ``line_id`` and ``received_at`` if they are missing. Each file is streamed rather than loaded into memory,
    but is not splittable because quoted cells may contain line breaks; deliver large feeds as multiple files.
    A mismatched header or a malformed line fails the scan.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "mode": "FAILFAST",
    }
    raw_df = spark.read.options(**options).csv(path)
    lines_df = normalize_headers(_with_arrival(raw_df))
    lines_df = nullify_missing_values(
        lines_df, [name for name in lines_df.columns if name not in _METADATA_COLUMNS]
    )
    if "received_at" not in lines_df.columns:
        lines_df = lines_df.withColumn("received_at", col("arrival.modified"))
    if "line_id" not in lines_df.columns:
        lines_df = with_position(lines_df, [], ["arrival"]).withColumnRenamed(
            "position", "line_id"
        )
    casts = {
        "line_id": col("line_id").cast("bigint"),
        "received_at": col("received_at").cast("timestamp_ntz"),
    }
    return lines_df.withColumns(casts).drop("arrival")


def _read_whole_files(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    raw_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    files_df = raw_df.selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified",
    )
    positions_df = with_position(
        files_df.select("path", "modified"), [], ["modified", "path"]
    ).drop("modified")
    return files_df.join(positions_df, "path").selectExpr(
        "*",
        "split(url_decode(replace(path, '+', '%2B')), '/') AS path_parts",
        "CAST(modified AS timestamp_ntz) AS received_at",
    )


def _with_arrival(df: DataFrame) -> DataFrame:
    # Each file is read sequentially by one task, so monotonically_increasing_id() follows line order within a file.
    arrival_sql = "_metadata.file_modification_time AS modified, _metadata.file_path AS path, monotonically_increasing_id()"
    return df.selectExpr("*", f"struct({arrival_sql}) AS arrival")
