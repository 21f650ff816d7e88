"""Helpers for reading an inbox folder as a stream, starting queries and replaying archived feeds."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_seconds, width_bucket
from pyspark.sql.streaming import StreamingQuery

from barrelbook.concurrency import run_concurrently
from barrelbook.operators.columns import row_hash
from barrelbook.sources.catalog import Dataset, Table
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.inputs import read_feed
from barrelbook.sources.outputs import OutputFolder

# Keyword arguments for Spark's ``trigger``, e.g. ``{"processingTime": "1 minute"}`` or ``{"availableNow": True}``.
# With None, each micro-batch starts as soon as input is available.
Trigger = Mapping[str, str | bool] | None

# Number of deliveries in each query run of a replay. The query is restarted between runs.
DELIVERIES_PER_RUN = (2, 1)

# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check guards chained stateful operators against watermarks dropping late rows. No watermarks are used here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

# The defaults are applied through the shared session config, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def read_inbox(
    spark: SparkSession,
    path: str,
    feed: Dataset,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a folder and its subfolders, using the feed's schema."""
    reader = spark.readStream.schema(feed.schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def start_query(
    stream: DataFrame,
    output: OutputFolder,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query, resuming from its checkpoint in the output folder. Batches are applied at least once."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    with _QUERY_START_LOCK, _with_default_settings(output.spark, _STATE_DEFAULTS):
        return writer.option(
            "checkpointLocation", f"{output.path}/progress/{name}"
        ).start()


def start_upsert_stream(
    aggregated_df: DataFrame, output: OutputFolder, table: Table, trigger: Trigger
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into a table."""
    target = output.table(table)
    return start_query(
        aggregated_df,
        output,
        table.name,
        lambda df, _: target.upsert_small(df),
        trigger,
        "update",
    )


def pin_state_parameter(output: OutputFolder, name: str, value: int) -> int:
    """Persist a state parameter next to the query's checkpoint on first use, and always return the persisted value."""
    checkpoint_root = Folder(output.spark, f"{output.path}/progress")
    if not checkpoint_root.has(name):
        checkpoint_root.publish_text(name, str(value))
    return int(checkpoint_root.read_text(name))


def replay(
    data_dir: str,
    feeds: Sequence[Dataset],
    output: OutputFolder,
    follow: Callable[..., StreamingQuery],
    deliveries_per_run: Sequence[int] = DELIVERIES_PER_RUN,
) -> None:
    """Replay new rows from archived feeds through ``follow``, which takes one stream per feed and the output folder.

    Rows already in ``inbox`` are skipped, so a replay can be interrupted, repeated, or rerun after the archive has
    grown. New rows are split into deliveries by equal-width ``received_at`` intervals. Deliveries land in ``inbox``
    one batch at a time, and between runs the query is stopped and resumed from its checkpoint.
    """
    spark = output.spark
    folder = Folder(output.spark, output.path)
    delivery_ids = iter(range(sum(deliveries_per_run)))

    def land_next_delivery() -> None:
        delivery_id = next(delivery_ids)
        for feed in feeds:
            delivery_path = f"{pending.name}/{feed.name}/delivery={delivery_id}"
            if folder.has(delivery_path):
                folder.rename(delivery_path, f"inbox/{feed.name}/{uuid.uuid4().hex}")

    with folder.temporary_folder() as pending:
        stage_deliveries = partial(
            _write_pending_deliveries,
            spark,
            data_dir,
            folder,
            pending,
            sum(deliveries_per_run),
        )
        run_concurrently(spark, *[partial(stage_deliveries, feed) for feed in feeds])
        for delivery_count in deliveries_per_run:
            land_next_delivery()
            query = follow(
                *[
                    read_inbox(spark, folder.child(f"inbox/{feed.name}"), feed)
                    for feed in feeds
                ],
                output,
            )
            try:
                query.processAllAvailable()
                for _ in range(delivery_count - 1):
                    land_next_delivery()
                    query.processAllAvailable()
            finally:
                query.stop()


def _write_pending_deliveries(
    spark: SparkSession,
    data_dir: str,
    folder: Folder,
    pending: Folder,
    parts: int,
    feed: Dataset,
) -> None:
    """Write the rows not yet in the inbox to ``pending``, partitioned into ``parts`` deliveries."""
    df = read_feed(spark, data_dir, feed)
    inbox = f"inbox/{feed.name}"
    if folder.names(inbox):
        join_key = struct(
            next(iter(feed.columns)), row_hash(df).alias("content")
        ).alias("identity")
        inbox_df = spark.read.schema(df.schema).parquet(
            folder.child(inbox), recursiveFileLookup=True
        )
        df = (
            df.select("*", join_key)
            .join(inbox_df.select(join_key).distinct(), "identity", "anti")
            .drop("identity")
        )
    received_seconds = unix_seconds(col("received_at").cast("timestamp"))
    start, end = df.select(F.min(received_seconds), F.max(received_seconds) + 1).first()
    delivery_id = coalesce(
        width_bucket(received_seconds, lit(start), lit(end), parts) - 1, lit(0)
    )
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        pending.child(feed.name)
    )
    folder.make_folder(inbox)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query started in the block keeps its own copy."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
