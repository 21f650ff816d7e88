"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from barrelbook.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Codec for string-heavy scratch data, which Parquet's default codec compresses poorly.
TEXT_COMPRESSION = "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset.

    It then gets a folder that is removed when the application ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(Folder(spark, tempfile.gettempdir()).make_scratch_folder())
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return get_checkpoint_folder(spark).child(f"{prefix}-{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_space(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Create a temporary folder for intermediate results, valid only inside the ``with`` block."""
    return get_checkpoint_folder(spark).temporary_folder()


def materialize(
    frame: DataFrame,
    scratch_folder: Folder | None = None,
    compression: str | None = None,
    row_group_bytes: int | None = None,
) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back.

    This truncates the lineage, lets several outputs reuse an expensive result, and survives executor loss.
    The files last as long as ``scratch_folder`` (see ``scratch_space``), or by default until the application ends.
    ``row_group_bytes`` sets how much a writer or reader buffers in memory, and the smallest split a task can read.
    """
    spark = frame.sparkSession
    path = (scratch_folder or get_checkpoint_folder(spark)).make_scratch_folder()
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    frame.write.mode("append").options(**options).parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
