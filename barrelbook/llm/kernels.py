"""Helpers for running NumPy and Arrow kernels on text columns, in bounded memory and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from barrelbook.operators.columns import with_column_no_pushdown

# A kernel's intermediate arrays are a few dozen times its input size, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**19

# Each UDF in each task buffers several copies of a batch off-heap. Spark's default limit of 64 MB is
# too high for that, so this limit is applied unless the session already sets one.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

Kernel = Callable[..., pa.Array]


def text_of(column: str) -> Column:
    """Normalise a text column for kernels, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def make_kernel_udf(
    kernel: Kernel, return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF from a kernel that maps Arrow arrays to an array of the same length.

    The kernel is called on slices sized by the first column. These UDFs share one Python worker within a projection.
    """

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        row_slices = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                kernel(*[column[row_slice] for column in columns])
                for row_slice in row_slices
            ]
        )

    return _make_arrow_udf(apply_kernel, return_type)


def make_per_task_kernel_udf(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Like ``make_kernel_udf``, but build the kernel once per task. The UDF runs in its own Python worker."""

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_bytes):
                yield kernel(*[column[row_slice] for column in columns])

    return _make_arrow_udf(apply_kernel, return_type)


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size`` bytes or list elements. An oversized row gets its own slice."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even if downstream filters use them."""
    temp_col = unique_column_name(df, "record")
    struct_df = with_column_no_pushdown(df, temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return arrow_udf(func, return_type)
