"""Correlation expressions that return null, rather than an error or NaN, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, signum, sqrt, try_divide, var_pop, when

# Minimum absolute correlation classified as strong.
STRONG_CORRELATION = 0.5


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate non-null pairs to Pearson's r; null for a single pair or if either column is constant.

    Constant columns are detected with min and max, since their merged partial variances may not be exactly 0.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(both_vary, when(F.abs(r) > 1, signum(r)).otherwise(r))


def correlation_strength(r: Column, threshold: float = STRONG_CORRELATION) -> Column:
    """``Strong positive`` or ``Strong negative`` from the threshold on, else null."""
    return when(r >= threshold, "Strong positive").when(
        r <= -threshold, "Strong negative"
    )
