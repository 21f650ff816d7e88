"""Territory-level analysis jobs: quotas, source reconciliation, price response and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelbook.analyses import market, output, quotas
from barrelbook.analyses.core import BENCHMARK
from barrelbook.sources.inputs import Tables


def reconcile_production_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's production across three sources: field totals, national series and self-reported."""
    tables = Tables(spark, data_dir)
    return output.reconcile_production(tables.fields, tables.production, tables.quotas)


def quota_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each territory's streaks of consecutive months over quota and the excess barrels produced."""
    return quotas.find_breach_streaks(Tables(spark, data_dir).quotas)


def quota_shortfall_vs_shut_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of a territory's quota shortfall its shut-in capacity would cover, and the top contributor."""
    tables = Tables(spark, data_dir)
    return quotas.compute_shortfall_coverage(tables.quotas, tables.fields)


def allocate_quota_to_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each territory's monthly quota to its fields in proportion to production, capped at their capacity."""
    tables = Tables(spark, data_dir)
    return quotas.field_allocations(tables.quotas, tables.fields)


def price_lead_lag_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = BENCHMARK,
    max_lag: int = market.MAX_LAG_MONTHS,
) -> DataFrame:
    """Test whether price leads production by correlating their monthly changes at lags of up to ``max_lag`` months."""
    tables = Tables(spark, data_dir)
    return market.compute_lead_lag_correlation(
        tables.production, tables.prices, benchmark, max_lag
    )


def price_elasticity(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = BENCHMARK,
    lag: int = market.ELASTICITY_LAG_MONTHS,
) -> DataFrame:
    """Estimate each territory's price elasticity of production at a lag of ``lag`` months, controlling for trend."""
    tables = Tables(spark, data_dir)
    return market.fit_elasticity(tables.production, tables.prices, benchmark, lag)


def seasonally_adjusted_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each territory's production into trend and seasonality, and remove the seasonal component."""
    return market.compute_seasonal_adjustment(Tables(spark, data_dir).production)
