"""K-means clustering of fields into peer groups by the size, variability and frequency of their shut-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
)

from barrelbook.analyses.losses import get_rated_months
from barrelbook.sources.catalog import FIELD_KEY
from barrelbook.sources.workspace import materialize

PEER_GROUPS = 5
MIN_OBSERVATIONS = 24

_FEATURE_COLUMNS = ("mean_share", "share_sd", "high_rate")


def build_reliability_profiles(fields_df: DataFrame) -> DataFrame:
    """Compute the shut-in share's mean, standard deviation and high-month rate per field with enough rated months."""
    grouped_by_field = get_rated_months(fields_df).groupBy(*FIELD_KEY)
    return (
        grouped_by_field.agg(
            count("*").alias("observations"),
            avg("share").alias("mean_share"),
            stddev_pop("share").alias("share_sd"),
            expr("avg(int(is_high)) AS high_rate"),
        )
        .filter(f"observations >= {MIN_OBSERVATIONS}")
        .drop("observations")
    )


def assign_peer_groups(profiles_df: DataFrame, groups: int = PEER_GROUPS) -> DataFrame:
    """Add a ``cluster`` label, numbered from 0 in ascending order of mean shut-in share."""
    profiles_df = materialize(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    features_df = profiles_df.select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=groups, seed=1, initSteps=5, maxIter=100, tol=1e-4).fit(
        features_df
    )
    clustered_df = profiles_df.withColumn(
        "cluster", _nearest_centroid(model.clusterCenters())
    )
    cluster_shares = (
        clustered_df.groupBy("cluster").agg(avg("mean_share").alias("share")).collect()
    )
    cluster_order = [
        row["cluster"] for row in sorted(cluster_shares, key=lambda row: row["share"])
    ]
    return clustered_df.withColumn(
        "cluster", (array_position(lit(cluster_order), col("cluster")) - 1).cast("int")
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = [
        expr(
            " + ".join(
                f"pow({name} - {float(value)!r}D, 2)"
                for name, value in zip(_FEATURE_COLUMNS, centroid)
            )
        )
        for centroid in centroids
    ]
    return array_position(array(*distances), array_min(array(*distances)))
