"""Cluster stations into climate types with k-means on their standardised long-term means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    exists,
    get,
    lit,
    stddev_pop,
    struct,
    when,
)

from firnline.functions.statistics import has_variance
from firnline.measures import STATION_TYPES
from firnline.schemas import LOCATION_KEY
from firnline.sources.folders import materialize

_SEED = 1
_FIRST_ITERATIONS = 300
# Clustering has converged when at least this fraction of stations keep their cluster after a centroid update.
_CONVERGENCE_THRESHOLD = 0.99


def climate_clusters(station_years_df: DataFrame, n_clusters: int) -> DataFrame:
    """Return the per-measure means and the `cluster` of every station that has all four measures.

    No cluster is empty unless there are fewer distinct station profiles than clusters.
    """
    means_df = station_years_df.groupBy(*LOCATION_KEY).agg(
        *(avg(measure).alias(measure) for measure in STATION_TYPES)
    )
    points_df = _with_standard_scores(
        materialize(means_df.dropna(subset=list(STATION_TYPES)))
    )
    if (
        n_clusters < 2
        or points_df.where(exists("scores", lambda score: score != 0)).isEmpty()
    ):
        return points_df.withColumn("cluster", lit(0)).drop("scores")
    features_df = points_df.select(array_to_vector(col("scores")).alias("features"))
    model = KMeans(k=n_clusters, maxIter=_FIRST_ITERATIONS, seed=_SEED).fit(features_df)
    return _run_lloyd_iterations(
        points_df,
        [centroid.tolist() for centroid in model.clusterCenters()],
        n_clusters,
    ).drop("scores")


def _run_lloyd_iterations(
    points_df: DataFrame, centroids: list[list[float]], n_clusters: int
) -> DataFrame:
    """Run Lloyd's algorithm until the assignments converge. Each iteration reduces the total squared distance."""
    mean_scores = array(
        *(avg(get("scores", axis)) for axis in range(len(STATION_TYPES)))
    )
    while True:
        assigned_df = _assign_clusters(
            points_df, _reseed_empty_clusters(points_df, centroids, n_clusters)
        ).drop("distance")
        centroids = [
            centroid
            for _, centroid in sorted(
                assigned_df.groupBy("cluster").agg(mean_scores).collect()
            )
        ]
        reassigned_df = _assign_clusters(
            assigned_df.withColumnRenamed("cluster", "before"), centroids
        )
        if (
            reassigned_df.selectExpr("avg(int(cluster = before))").first()[0]
            >= _CONVERGENCE_THRESHOLD
        ):
            return assigned_df


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: list[list[float]], n_clusters: int
) -> list[list[float]]:
    """Reseed each cluster that k-means left empty with the point farthest from its assigned centroid."""
    while True:
        farthest_points = (
            _assign_clusters(points_df, centroids)
            .groupBy("cluster")
            .agg(F.max(struct("distance", "scores")))
            .collect()
        )
        centroids = [centroids[cluster] for cluster, _ in sorted(farthest_points)]
        distance, scores = max(point for _, point in farthest_points)
        if len(centroids) == n_clusters or distance == 0:
            return centroids
        centroids.append(scores)


def _assign_clusters(points_df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add each point's nearest `cluster` and its squared `distance` from that cluster's centroid."""

    def build_candidate(cluster: int, centroid: list[float]) -> Column:
        distance = sum(
            F.pow(get("scores", axis) - coordinate, 2)
            for axis, coordinate in enumerate(centroid)
        )
        return struct(distance.alias("distance"), lit(cluster).alias("cluster"))

    nearest = array_min(
        array(
            *(
                build_candidate(cluster, centroid)
                for cluster, centroid in enumerate(centroids)
            )
        )
    )
    return points_df.withColumn("nearest", nearest).select(
        *points_df.columns, "nearest.*"
    )


def _with_standard_scores(profiles_df: DataFrame) -> DataFrame:
    """Add `scores`, an array with the z-score of each measure, or 0 for a constant measure."""
    stats_df = profiles_df.agg(
        *(
            struct(avg(measure), when(has_variance(measure), stddev_pop(measure)))
            for measure in STATION_TYPES
        )
    )
    scores = [
        (col(measure) - mean) / stddev if stddev else lit(0.0)
        for measure, (mean, stddev) in zip(STATION_TYPES, stats_df.first())
    ]
    return profiles_df.withColumn("scores", array(*scores))
