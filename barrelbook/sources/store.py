"""Keyed Parquet tables with atomic writes.

Overwriting Parquet in place corrupts the table if the job fails midway. Instead, each write goes to a new folder,
partitioned by the table's period and sorted by key, and is committed by publishing a small numbered manifest that
maps each period to its folder::

    production_by_field/
        _versions/00000003.json
        data-5f0c.../starting=2026-05-01/part-....parquet
        data-9ab1.../starting=2026-06-01/part-....parquet
        data-03e4.../starting=all/part-....parquet
        changes-77d2.../part-....parquet

Readers use the latest manifest, so they never see a partial write. A load rewrites only the affected partitions.
Streaming micro-batches are too small to justify a rewrite: they are appended as pending batches, merged on read,
and periodically compacted into the partitions. Until the first compaction, a stream's seed data is stored as an
unpartitioned copy.

A table can also be bulk loaded with such a copy, which all of its periods then share. A period gets its own
partition when a load first modifies it, after which readers filter its rows out of the copy.

Files are never deleted; ``unused_folders`` lists what a retention job can remove. Concurrent writers to a table
are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from barrelbook.operators.columns import union_by_name
from barrelbook.operators.keyed import first_per_key, merge, compact_batches
from barrelbook.operators.tasks import (
    Shuffle,
    has_hot_key,
    spread,
    build_yearly_shuffle,
)
from barrelbook.sources.catalog import Table
from barrelbook.sources.filesystem import Folder

# Maximum number of pending batches to merge on read.
MAX_PENDING = 32

# At or above this ratio of pending to compacted rows, readers don't try to broadcast the pending rows.
MAX_BACKLOG_RATIO = 0.05

_VERSIONS = "_versions"
_STAGED = "_staged.json"
_ALL_PERIODS = "all"
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Version:
    """The manifest of a table snapshot. Version 0 means the table has not been written yet.

    ``folders`` maps each period's start date to its folder. ``pending`` lists the uncompacted batches, and
    ``newest_by`` is the ordering column they were written with. ``label`` is an optional tag set by the writer.
    """

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    pending: list[str] = field(default_factory=list)
    newest_by: str | None = None
    label: str | None = None


class StoredTable:
    """A versioned Parquet table. Before the first write, reads return ``seed``, or no rows if there is no seed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        seed: DataFrame | None = None,
    ) -> None:
        self.table = table
        self._spark = spark
        self._folder = Folder(spark, path)
        self._seed = seed
        self._merge_rules = {
            "key": table.key,
            "keep": table.set_once,
            "newest_by": table.newest_by,
        }

    def version(self) -> Version:
        """Return the latest published version."""
        number = self._newest_number()
        return (
            Version(**json.loads(self._folder.read_text(_version_file(number))))
            if number
            else Version()
        )

    def read(
        self, months: Collection[date] | None = None, *, version: Version | None = None
    ) -> DataFrame:
        """Read the latest or given version, optionally filtered to ``months``. Later writes are not visible."""
        version = version or self.version()
        df = self._read_periods(version, self._periods_of(months, version))
        return df if months is None else df.filter(self._falls_in(months))

    def replace(
        self,
        df: DataFrame,
        months: Collection[date] | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given months, with ``df``."""
        base = self.version()
        new_df = self.table.conform(df)
        if months is None:
            staged = self._write(base, self._to_writers([new_df])(new_df), None)
        else:
            outside_months = ~self._falls_in(months)
            staged = self._rewrite(
                base,
                months,
                [new_df],
                lambda old_df, shuffle: shuffle(
                    old_df.filter(outside_months).union(new_df)
                ),
            )
        self.publish(staged, label)

    def fill(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table without a shuffle or sort. Readers see the same result as with ``replace``."""
        base, copy_folder = self.version(), self._copy(df)
        periods_df = (
            self._scan([copy_folder])
            .select(trunc(self.table.month, self.table.period).cast("string"))
            .distinct()
        )
        periods = [period for (period,) in periods_df.collect()]
        # Rows with a null month belong to no period, so a copy that contains any must be read in full.
        period_keys = [_ALL_PERIODS] if None in periods else sorted(periods)
        self.publish(
            Version(base.number + 1, dict.fromkeys(period_keys, copy_folder)), label
        )

    def upsert(self, df: DataFrame, prefer: Sequence[Column | str] = ()) -> None:
        """Upsert ``df`` using the table's merge rules, rewriting the affected partitions.

        ``df`` is evaluated several times. It is deduplicated by keeping the first row per key in ``prefer`` order;
        without ``prefer``, keys must be unique.
        """
        self.publish(self.stage_upsert(df, prefer))

    def upsert_small(self, df: DataFrame, prefer: Sequence[Column | str] = ()) -> None:
        """Append ``df`` as a pending batch to merge on read. Readers see the same result as with ``upsert``.

        ``df`` is evaluated once, and existing data is usually left untouched.
        """
        base = self.version()
        write_folder = f"changes-{uuid.uuid4().hex}"
        batch_df = self._batch(df, prefer).withColumn(
            "written_in", lit(base.number + 1)
        )
        batch_df.write.parquet(
            self._folder.child(write_folder), compression=_COMPRESSION
        )
        folders = (
            {_ALL_PERIODS: self._copy(self._seed)}
            if self._is_seed(base)
            else base.folders
        )
        version_fields = {
            "folders": folders,
            "pending": [*base.pending, write_folder],
            "newest_by": self.table.newest_by,
        }
        if len(base.pending) >= MAX_PENDING:
            self.publish(
                self._rewrite(
                    Version(base.number, **version_fields),
                    (),
                    [],
                    lambda old_df, shuffle: shuffle(old_df),
                )
            )
        else:
            self.publish(Version(base.number + 1, **version_fields))

    def stage_upsert(
        self, df: DataFrame, prefer: Sequence[Column | str] = ()
    ) -> Version:
        """Write the data files for ``upsert``. They are not visible until the returned version is published.

        Rows are deduplicated in the merge's shuffle, or beforehand if a hot series key would skew that shuffle.
        """
        base = self.version()
        months = collect_distinct_months(df, self.table.month) if base.number else None
        if prefer and not has_hot_key(df, self.table.series_key):
            extra_columns = [
                f"`{name}`" for name in df.columns if name not in self.table.columns
            ]
            transform = partial(
                self._merge, self.table.conform(df, *extra_columns), prefer=prefer
            )
        else:
            transform = partial(self._merge, self._batch(df, prefer))
        return self._rewrite(base, months, [df], transform)

    def stage_once(self, inputs: str, stage_fn: Callable[[], Version]) -> Version:
        """Stage a write, or reuse an interrupted run's unpublished write if all of its files still exist.

        ``inputs`` must uniquely identify everything the write depends on, other than the published version.
        """
        if self._folder.has(_STAGED):
            # The record may be truncated if a run was interrupted while writing it.
            with suppress(json.JSONDecodeError):
                saved_record = json.loads(self._folder.read_text(_STAGED))
                staged = Version(**saved_record["version"])
                if (
                    staged.number == self._newest_number() + 1
                    and saved_record == self._staging_record(staged, inputs)
                ):
                    return staged
        staged = stage_fn()
        self._folder.write_text(
            _STAGED, json.dumps(self._staging_record(staged, inputs), indent=1)
        )
        return staged

    def publish(self, staged: Version, label: str | None = None) -> None:
        """Commit a staged write. Fails if another write was published since staging began."""
        manifest = {**asdict(staged), "label": label}
        self._folder.publish_text(
            _version_file(staged.number), json.dumps(manifest, indent=1)
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by rewrites and failed writes. Readers of older versions may still need them."""
        version = self.version()
        in_use = set(version.folders.values())
        unused = []
        write_folders = {
            name
            for name in self._folder.names()
            if name.startswith(("data-", "changes-"))
        }
        for write_folder in sorted(write_folders - set(version.pending)):
            partitions = set(self._period_folders(write_folder).values())
            unused += (
                sorted(partitions - in_use) if partitions & in_use else [write_folder]
            )
        return [self._folder.child(name) for name in unused]

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the thousands of manifests a stream can create.
        """
        number, step = 0, 1
        while step:
            if self._folder.has(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _staging_record(self, staged: Version, inputs: str) -> dict[str, object]:
        file_count = sum(
            len(self._folder.names(name)) for name in set(staged.folders.values())
        )
        return {"inputs": inputs, "version": asdict(staged), "files": file_count}

    def _is_seed(self, version: Version) -> bool:
        return not version.number and self._seed is not None

    def _falls_in(self, start_dates: Collection[date], period: str = "month") -> Column:
        return trunc(self.table.month, period).isin(list(start_dates))

    def _periods_of(
        self, months: Collection[date] | None, version: Version
    ) -> set[date] | None:
        """Return the periods containing ``months``, or None for all periods.

        Seed data, unpartitioned copies and partitions keyed by year number can't be pruned.
        """
        needs_full_scan = any(
            name == _ALL_PERIODS or name.isdigit() for name in version.folders
        )
        if months is None or self._is_seed(version) or needs_full_scan:
            return None
        return {
            month.replace(month=1) if self.table.period == "year" else month
            for month in months
        }

    def _read_periods(
        self, version: Version, periods: Collection[date] | None
    ) -> DataFrame:
        if version.newest_by not in (None, self.table.newest_by):
            table_as_written = StoredTable(
                self._spark, self._folder.path, self.table.ranked_by(version.newest_by)
            )
            return table_as_written._read_periods(version, periods).select(
                *self.table.columns
            )
        df = self._settled_rows(version, periods)
        if version.pending:
            pending = self._pending_rows(version)
            pending = (
                pending
                if periods is None
                else pending.filter(self._falls_in(periods, self.table.period))
            )
            df = self._with_pending(df, pending, df.count() if version.folders else 0)
        return (
            df.filter(f"({self.table.withdrawn}) IS NOT TRUE")
            if self.table.withdrawn
            else df
        )

    def _with_pending(
        self, base_df: DataFrame, pending: DataFrame, base_count: int
    ) -> DataFrame:
        shuffle = None
        if (
            base_count
            and (pending_count := pending.count()) >= MAX_BACKLOG_RATIO * base_count
        ):
            pending = spread(pending, self.table.series_key, pending_count)
            shuffle = partial(
                spread, key=self.table.series_key, row_count=base_count + pending_count
            )
        changes_df = compact_batches(pending, "written_in", **self._merge_rules)
        return self.table.conform(self._merge(changes_df, base_df, shuffle))

    def _merge(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        shuffle: Shuffle | None,
        prefer: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Merge the source into the target, dropping derived columns: recomputing them is cheaper than shuffling."""
        derived = self.table.derived
        return merge(
            target_df.drop(*derived),
            source_df.drop(*derived),
            shuffle=shuffle,
            prefer=prefer,
            **self._merge_rules,
        )

    def _settled_rows(
        self, version: Version, periods: Collection[date] | None
    ) -> DataFrame:
        if self._is_seed(version):
            return self.table.conform(self._seed)
        if folders := _get_period_folders(version, periods):
            return self._rows_in(folders)
        null_columns = [
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.table.columns.items()
        ]
        return self._spark.range(0).selectExpr(*null_columns).limit(0)

    def _rows_in(self, folders: dict[str, str]) -> DataFrame:
        """Read the given period folders, filtering each shared copy to the periods that still reference it."""
        unfiltered, shared = [], defaultdict(list)
        for period, name in folders.items():
            if period != _ALL_PERIODS and name.endswith(f"={_ALL_PERIODS}"):
                shared[name].append(f"DATE '{period}'")
            else:
                unfiltered.append(name)
        period_start = f"trunc({self.table.month}, '{self.table.period}')"
        shared_dfs = [
            self._scan([name]).filter(f"{period_start} IN ({', '.join(dates)})")
            for name, dates in shared.items()
        ]
        return union_by_name(
            [self._scan(unfiltered), *shared_dfs] if unfiltered else shared_dfs
        )

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self.table.schema).parquet(
            *map(self._folder.child, folder_names)
        )

    def _pending_rows(self, version: Version) -> DataFrame:
        reader = self._spark.read.schema(f"{self.table.schema}, written_in int")
        return reader.parquet(*map(self._folder.child, version.pending))

    def _batch(self, df: DataFrame, prefer: Sequence[Column | str]) -> DataFrame:
        return self.table.conform(
            first_per_key(df, self.table.key, *prefer) if prefer else df
        )

    def _rewrite(
        self,
        base: Version,
        months: Collection[date] | None,
        incoming_dfs: Sequence[DataFrame],
        transform: Callable[[DataFrame, Shuffle], DataFrame],
    ) -> Version:
        """Rewrite the partitions containing ``months``, compacting any pending batches in the same write.

        ``transform`` receives the existing rows and a shuffle that repartitions them and ``incoming_dfs`` for writing.
        """
        pending_dfs = [self._pending_rows(base)] if base.pending else []
        if months is not None and pending_dfs:
            months = {
                *months,
                *collect_distinct_months(pending_dfs[0], self.table.month),
            }
        periods = self._periods_of(months, base)
        shuffle = self._to_writers(
            [self._settled_rows(base, periods), *pending_dfs, *incoming_dfs]
        )
        return self._write(
            base, transform(self._read_periods(base, periods), shuffle), periods
        )

    def _to_writers(self, dfs: Sequence[DataFrame]) -> Shuffle:
        shuffle_by_year = build_yearly_shuffle(
            dfs, self.table.month, self.table.series_key
        )
        period_start = trunc(self.table.month, self.table.period).alias("starting")
        return lambda df: shuffle_by_year(df.drop(*self.table.derived)).select(
            period_start, "*"
        )

    def _copy(self, df: DataFrame) -> str:
        copy_folder = f"data-{uuid.uuid4().hex}/starting={_ALL_PERIODS}"
        self.table.conform(df).write.parquet(
            self._folder.child(copy_folder), compression=_COMPRESSION
        )
        return copy_folder

    def _write(
        self, base: Version, shuffled_df: DataFrame, periods: Collection[date] | None
    ) -> Version:
        write_folder = f"data-{uuid.uuid4().hex}"
        # Merge output is already in this order, so it isn't sorted again.
        sorted_df = self.table.conform(
            shuffled_df.sortWithinPartitions("starting", "_task", *self.table.key),
            "starting",
        )
        sorted_df.write.partitionBy("starting").parquet(
            self._folder.child(write_folder), compression=_COMPRESSION
        )
        replaced = _get_period_folders(base, periods)
        unchanged = {
            period: name
            for period, name in base.folders.items()
            if period not in replaced
        }
        return Version(base.number + 1, unchanged | self._period_folders(write_folder))

    def _period_folders(self, write_folder: str) -> dict[str, str]:
        return {
            name.partition("=")[2]: f"{write_folder}/{name}"
            for name in self._folder.names(write_folder)
            if "=" in name
        }


def collect_distinct_months(df: DataFrame, month: str) -> set[date]:
    """Collect the distinct months in ``df`` to the driver. Four-digit years bound the size of the result."""
    return {row[0] for row in df.select(trunc(month, "month")).distinct().collect()}


def _get_period_folders(
    version: Version, periods: Collection[date] | None
) -> dict[str, str]:
    period_keys = (
        version.folders.keys() if periods is None else set(map(date.isoformat, periods))
    )
    return {
        period: name
        for period, name in version.folders.items()
        if period in period_keys
    }


def _version_file(number: int) -> str:
    return f"{_VERSIONS}/{number:08d}.json"
