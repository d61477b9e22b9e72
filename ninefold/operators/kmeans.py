"""Deterministic k-means (Lloyd's algorithm) starting from a given cluster assignment.

Spark's ``KMeans`` initializes from a random sample, so its result depends on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]

_CONVERGENCE_THRESHOLD = 0.98
_MAX_PASSES = 100


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_cluster_col: str,
    num_clusters: int,
) -> DataFrame:
    """Refine the 1-based assignment in ``initial_cluster_col`` and add ``cluster_id`` and ``distance``.

    Runs at least one reassignment, then stops once 98% of the points are nearest to their own cluster's
    centroid. Raises `ArithmeticError` if it does not converge. ``points`` is scanned once per iteration,
    and only one row per cluster is collected to the driver.
    """
    assignment = F.col(initial_cluster_col)
    means, _ = _update_centroids(points, features, assignment, assignment)
    for iteration in count() if means else ():
        if iteration == _MAX_PASSES:
            raise ArithmeticError(
                f"the clusters did not settle in {_MAX_PASSES} passes"
            )
        centroids = _reseed_empty_clusters(points, features, means, num_clusters)
        new_assignment = _nearest_centroid(features, centroids)
        new_means, unchanged_fraction = _update_centroids(
            points, features, new_assignment, assignment
        )
        if (
            iteration > 0
            and unchanged_fraction >= _CONVERGENCE_THRESHOLD
            and len(centroids) == len(means)
        ):
            break
        assignment, means = new_assignment, new_means

    squared_distance = F.lit(None).cast("double")
    for cluster_id, mean in means.items():
        squared_distance = F.when(
            F.col("cluster_id") == cluster_id, _squared_distance(features, mean)
        ).otherwise(squared_distance)
    return points.withColumn("cluster_id", assignment).withColumn(
        "distance", F.sqrt(squared_distance)
    )


def _squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    return sum((F.col(name) - coord) ** 2 for name, coord in zip(features, centroid))


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the nearest centroid's id. The point's squared norm is the same for every centroid, so it is omitted."""

    def distance_score(centroid: Sequence[float]) -> Column:
        return sum(coord * coord for coord in centroid) / 2 - sum(
            F.col(name) * coord for name, coord in zip(features, centroid)
        )

    candidates = [
        F.struct(distance_score(centroid).alias("far"), F.lit(cluster_id).alias("id"))
        for cluster_id, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["id"]


def _update_centroids(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[Centroids, float]:
    """Return the mean of each non-empty cluster and the fraction of points whose assignment is unchanged."""
    cluster_stats = (
        points.select(
            *features,
            assignment.alias("_cluster"),
            previous_assignment.alias("_previous"),
        )
        .groupBy("_cluster")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(_cluster = _previous) AS unmoved"),
            F.expr(
                f"array({', '.join(f'sum({name})' for name in features)}) AS totals"
            ),
        )
        .collect()
    )
    # Round away floating-point differences caused by the nondeterministic summation order across tasks.
    means = {
        row["_cluster"]: [round(total / row.size, 11) for total in row.totals]
        for row in sorted(cluster_stats)
    }
    return means, sum(row.unmoved for row in cluster_stats) / max(
        1, sum(row.size for row in cluster_stats)
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], means: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from all centroids, unless every point is at a centroid."""
    centroids = dict(means)
    for cluster_id in sorted(set(range(1, num_clusters + 1)) - set(means)):
        min_squared_distance = F.array_min(
            F.array(
                *(
                    _squared_distance(features, centroid)
                    for centroid in centroids.values()
                )
            )
        )
        squared_distance, farthest_point = points.agg(
            F.max(F.struct(min_squared_distance, F.array(*features)))
        ).first()[0]
        if squared_distance < 1e-18:
            break
        centroids[cluster_id] = farthest_point
    return centroids
