"""SparkSession setup and configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from barrelbook.sources.workspace import is_local

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single territory can skew a join, so splitting skewed partitions is worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing text costs far more than reading it, so use smaller partitions than the defaults.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The field table is partitioned by month. Listing a few hundred paths on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``SETTINGS`` affects only performance, never results."""
    builder = SparkSession.builder.appName("barrelbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # The default of 200 shuffle partitions is meant for a cluster; a stream would commit each one per micro-batch.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
