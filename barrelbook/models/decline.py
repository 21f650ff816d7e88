"""Hyperbolic decline curves (Arps, 1945): ``initial / (1 + exponent * rate * t) ** (1 / exponent)``.

In log space the curve is ``ln(initial) - slope * ln(1 + curvature * t)``, with ``slope = 1 / exponent`` and
``curvature = exponent * rate``. For a fixed curvature this is a linear regression with a closed-form solution,
so only one parameter needs a numerical search. Each task vectorizes the search over a batch of fields.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from barrelbook.operators.series import collect_histories, with_month_no
from barrelbook.shipping import register_module_by_value
from barrelbook.sources.catalog import FIELD_KEY

register_module_by_value(__name__)

MIN_OBSERVATIONS = 24
MIN_EXPONENT, MAX_EXPONENT = 0.05, 1.0
MAX_RATE = 1.0

# Grid search ln(curvature) in unit steps from a nearly flat curve to the steepest allowed, then refine
# by repeatedly halving the step around the best candidate.
_LOG_CURVATURE_GRID = np.arange(-21.0, 1.0)
_BISECTION_STEPS = 13

_FIT_SCHEMA = (
    "initial_kbd double, decline_rate double, exponent double, rmse_log double"
)


def decline_curves(fields_df: DataFrame) -> DataFrame:
    """Fit a decline curve by least squares in log space for each field with enough producing months."""
    producing_df = with_month_no(fields_df.where("production_kbd > 0"))
    points_df = producing_df.selectExpr(
        *FIELD_KEY, "production_month", "month_no", "ln(production_kbd) AS log_kbd"
    )
    fit = pandas_udf(_fit_curves, _FIT_SCHEMA)("history.month_no", "history.log_kbd")
    return (
        collect_histories(points_df, FIELD_KEY)
        .where(f"array_size(history) >= {MIN_OBSERVATIONS}")
        .withColumn("fit", fit)
        .selectExpr(
            *FIELD_KEY,
            "bigint(array_size(history)) AS observations",
            "history[0].production_month AS first_month",
            "fit.*",
        )
    )


class _FieldBatch:
    """Observations from multiple fields, concatenated into flat arrays for vectorized NumPy operations."""

    def __init__(self, months: pd.Series, logs: pd.Series) -> None:
        self.sizes = months.map(len).to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        flat_months = np.concatenate(months.to_list())
        flat_logs = np.concatenate(logs.to_list())
        self.t = (flat_months - self.for_each_point(flat_months[self.starts])).astype(
            float
        )
        self.mean_log = self.mean(flat_logs)
        self.y = flat_logs - self.for_each_point(self.mean_log)
        self.variance = self.mean(self.y * self.y)

    def for_each_point(self, field_values: np.ndarray) -> np.ndarray:
        return np.repeat(field_values, self.sizes)

    def mean(self, point_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(point_values, self.starts) / self.sizes

    def best_line(
        self, curvature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each field's ``ln(initial)``, slope and MSE at the given curvature, within the parameter bounds."""
        x = np.log1p(self.for_each_point(curvature) * self.t)
        mean_x = self.mean(x)
        var_x = self.mean(x * x) - mean_x**2
        neg_cov_xy = -self.mean(x * self.y)
        slope = np.clip(
            neg_cov_xy / var_x,
            1 / MAX_EXPONENT,
            np.minimum(1 / MIN_EXPONENT, MAX_RATE / curvature),
        )
        return (
            self.mean_log + slope * mean_x,
            slope,
            self.variance - 2 * slope * neg_cov_xy + slope**2 * var_x,
        )


def _fit_curves(months: pd.Series, logs: pd.Series) -> pd.DataFrame:
    batch = _FieldBatch(months, logs)
    best_log_curvature = np.zeros(len(months))
    best_mse = np.full(len(months), np.inf)

    def update_best_fit(log_curvature: np.ndarray) -> None:
        mse = batch.best_line(np.exp(log_curvature))[2]
        improved = mse < best_mse
        best_log_curvature[improved], best_mse[improved] = (
            log_curvature[improved],
            mse[improved],
        )

    for log_curvature in _LOG_CURVATURE_GRID:
        update_best_fit(np.full(len(months), log_curvature))
    for step in 0.5 ** np.arange(1, _BISECTION_STEPS + 1):
        for candidate in (best_log_curvature - step, best_log_curvature + step):
            update_best_fit(np.minimum(candidate, _LOG_CURVATURE_GRID[-1]))

    curvature = np.exp(best_log_curvature)
    log_initial, slope, _ = batch.best_line(curvature)
    # The closed-form MSE used in the search loses precision on near-perfect fits, so recompute it from the residuals.
    log_decline = batch.for_each_point(slope) * np.log1p(
        batch.for_each_point(curvature) * batch.t
    )
    residual = (
        batch.y + log_decline - batch.for_each_point(log_initial - batch.mean_log)
    )
    return pd.DataFrame(
        {
            "initial_kbd": np.exp(log_initial),
            "decline_rate": np.minimum(curvature * slope, MAX_RATE),
            "exponent": 1 / slope,
            "rmse_log": np.sqrt(batch.mean(residual**2)),
        }
    )
