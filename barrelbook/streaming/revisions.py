"""Streaming transformations for revised and duplicate rows. A micro-batch reads state only for its own keys."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barrelbook.shipping import register_module_by_value
from barrelbook.sources.catalog import FIELD_KEY

register_module_by_value(__name__)

# Fields share state rows because the Python call for each row costs as much as updating hundreds of reports.
STATE_GROUPS = 2**14

_ENTRY_COLUMNS = (*FIELD_KEY, "month", "line_id", "figures")
_CHANGE_SCHEMA = "sign int, territory string, field_name string, month int, line_id bigint, figures string"
_STATE_SCHEMA = "entries binary"


def build_report_changelog(
    reports_df: DataFrame, newest_months: int | None = None, groups: int = STATE_GROUPS
) -> DataFrame:
    """Convert a stream of field reports to a changelog: ``sign`` is 1 for an insertion and -1 for a retraction.

    The current report for a field and month has the highest ``line_id``. The state store holds each field's current
    reports, so its size per field is bounded by the number of months. With ``newest_months``, only that many recent
    months are retained, and a change to any of them retracts and re-emits them all so they can be compared.

    Fields are hashed into ``groups`` groups, with one state row each. That number must not change across restarts.
    """
    payload_schema = reports_df.drop(*FIELD_KEY, "production_month", "line_id").schema
    serialized_df = reports_df.select(
        pmod(xxhash64(*FIELD_KEY), lit(groups)).alias("state_group"),
        *FIELD_KEY,
        unix_date("production_month").alias("month"),
        "line_id",
        # Pass the payload through Python as JSON to preserve decimal precision and keep the state a flat list.
        to_json(struct(*payload_schema.names)).alias("figures"),
    )
    grouped = serialized_df.mapInPandas(
        _keep_latest_lines, serialized_df.schema
    ).groupBy("state_group")
    changes_df = grouped.applyInPandasWithState(
        partial(_update_report_state, newest_months),
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    month = date_from_unix_date("month").alias("production_month")
    parsed_df = changes_df.select(
        "sign",
        *FIELD_KEY,
        month,
        "line_id",
        inline(array(from_json("figures", payload_schema))),
    )
    return parsed_df.select("sign", *reports_df.columns)


def deduplicate_stream(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the whole stream by ``id_column``, assuming rows with the same ID are identical.

    Streaming ``dropDuplicates`` shuffles all duplicates of an ID to one task, so each task deduplicates locally first.
    """
    return df.mapInArrow(
        partial(_deduplicate_batches, id_column), df.schema
    ).dropDuplicates([id_column])


def deduplicate_within_responses(
    records_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the first record per key in each response, without streaming state. Records must be in exploded order."""
    return records_df.mapInPandas(
        partial(_keep_first_records, ["response_id", *key]), records_df.schema
    )


def _keep_latest_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest line per field and month in each batch to reduce shuffle volume."""
    for batch in batches:
        yield batch.sort_values("line_id").drop_duplicates(
            [*FIELD_KEY, "month"], keep="last"
        )


def _update_report_state(
    newest_months: int | None,
    _group: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    entries_by_field = defaultdict(set)
    for entry in map(
        tuple, json.loads(zlib.decompress(state.get[0])) if state.exists else ()
    ):
        entries_by_field[entry[:2]].add(entry)
    updates_by_field = {}
    for batch in batches:
        for entry in zip(*[batch[name].tolist() for name in _ENTRY_COLUMNS]):
            field_key, month = entry[:2], entry[2]
            if (latest_by_month := updates_by_field.get(field_key)) is None:
                latest_by_month = updates_by_field[field_key] = {
                    stored[2]: stored for stored in entries_by_field[field_key]
                }
            latest_by_month[month] = max(entry, latest_by_month.get(month, entry))
    changes = []
    for field_key, latest_by_month in updates_by_field.items():
        before, after = entries_by_field[field_key], set(
            sorted(latest_by_month.values(), reverse=True)[:newest_months]
        )
        if after != before:
            entries_by_field[field_key], unchanged = after, (
                set() if newest_months else before & after
            )
            changes += [
                (sign, *entry)
                for sign, snapshot in ((-1, before), (1, after))
                for entry in snapshot - unchanged
            ]
    if changes:
        entries = [
            entry
            for field_entries in entries_by_field.values()
            for entry in field_entries
        ]
        state.update((zlib.compress(json.dumps(entries).encode(), 1),))
        yield pd.DataFrame(changes, columns=["sign", *_ENTRY_COLUMNS])


def _deduplicate_batches(
    id_column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch[id_column]
        yield batch.take(pc.index_in(ids.unique(), ids))


def _keep_first_records(
    key: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    carryover: list[pd.DataFrame] = []
    for batch in filter(len, batches):
        deduplicated = pd.concat([*carryover, batch]).drop_duplicates(key)
        yield deduplicated.iloc[sum(map(len, carryover)) :]
        carryover = [
            deduplicated[deduplicated["response_id"] == batch["response_id"].iloc[-1]]
        ]
