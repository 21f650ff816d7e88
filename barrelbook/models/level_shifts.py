"""Exact change point detection for production levels, using optimal partitioning (Jackson et al., 2005)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, pandas_udf

from barrelbook.operators.series import collect_histories
from barrelbook.shipping import register_module_by_value

register_module_by_value(__name__)

MIN_SEGMENT_MONTHS = 6

# The reduction in squared deviations of log production required to justify an additional segment.
SEGMENT_PENALTY = 0.1


def segment_production(production_df: DataFrame) -> DataFrame:
    """Split each territory's producing months into the segments that minimize total cost, ignoring gaps."""
    producing_df = production_df.where("production_kbd > 0").selectExpr(
        "territory", "production_month", "double(production_kbd) AS kbd"
    )
    segment_labels = pandas_udf(_label_segments, "array<int>")("history.kbd")
    return (
        collect_histories(producing_df, ["territory"])
        .withColumn("segment_no", segment_labels)
        .selectExpr("territory", "inline(arrays_zip(history, segment_no))")
        .groupBy("territory", "segment_no")
        .agg(
            F.min("history.production_month").alias("start_month"),
            F.max("history.production_month").alias("end_month"),
            count("*").alias("observations"),
            avg("history.kbd").alias("mean_kbd"),
        )
    )


def _label_segments(series: pd.Series) -> pd.Series:
    """Return the segment number of every value, for each series in a batch."""
    lengths = series.map(len).to_numpy()
    log_values = np.zeros((len(lengths), lengths.max()))
    for row, values in zip(log_values, series):
        row[: len(values)] = np.log(values / values[0])
    return pd.Series(
        [
            _backtrack_segments(starts, length)
            for starts, length in zip(_find_last_segment_starts(log_values), lengths)
        ]
    )


def _find_last_segment_starts(log_values: np.ndarray) -> np.ndarray:
    """Return the start index of the last segment in the optimal segmentation of every prefix of each row.

    Each prefix depends only on shorter ones, so padding short rows doesn't affect their results.
    """
    num_rows, max_length = log_values.shape
    prefix_sums = np.pad(np.cumsum(log_values, axis=1), ((0, 0), (1, 0)))
    min_costs = np.full((num_rows, max_length + 1), np.inf)
    min_costs[:, 0] = 0
    starts = np.zeros((num_rows, max_length + 1), dtype=int)
    for end in range(MIN_SEGMENT_MONTHS, max_length + 1):
        num_candidates = end - MIN_SEGMENT_MONTHS + 1
        # The sum of squares is constant across segmentations, so omit it. The remaining term is higher for a better fit.
        gain = (prefix_sums[:, [end]] - prefix_sums[:, :num_candidates]) ** 2 / (
            end - np.arange(num_candidates)
        )
        costs = min_costs[:, :num_candidates] - gain + SEGMENT_PENALTY
        starts[:, end], min_costs[:, end] = costs.argmin(axis=1), costs.min(axis=1)
    return starts


def _backtrack_segments(starts: np.ndarray, length: int) -> np.ndarray:
    is_segment_start = np.zeros(length, dtype=np.int32)
    while length:
        length = starts[length]
        is_segment_start[length] = 1
    return np.cumsum(is_segment_start, dtype=np.int32)
