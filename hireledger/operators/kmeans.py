"""Deterministic k-means that returns the same non-empty clusters for any input partitioning.

MLlib's version seeds by partition and may leave a cluster empty. Here the initial centres are
sampled by hashing and the means use exact decimal sums. Each iteration is one aggregation over
the points, and only the k centres are collected to the driver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centre = list[float]

# Distances up to this value are floating-point noise and are treated as zero.
_EPSILON = 1e-12


def _distances_sql(centres: list[Centre]) -> str:
    """Build SQL for the array of Euclidean distances from ``profile`` to each of ``centres``."""
    centres_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centre)})" for centre in centres
    )
    squared_diffs = "zip_with(profile, centre, (x, y) -> (x - y) * (x - y))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return f"transform(array({centres_sql}), centre -> {distance})"


def _assign_clusters(points: DataFrame, centres: list[Centre]) -> DataFrame:
    return points.selectExpr("*", f"{_distances_sql(centres)} AS distances").selectExpr(
        "* EXCEPT (distances)",
        "int(array_position(distances, array_min(distances))) AS cluster",
        "array_min(distances) AS distance",
    )


def _init_centres(points: DataFrame, centres: list[Centre], k: int) -> list[Centre]:
    """Add centres with k-means++ until there are ``k`` or every point coincides with one."""
    centres = list(centres)
    while len(centres) < k:
        candidates = (
            _assign_clusters(points, centres)
            if centres
            else points.selectExpr("*", "1D AS distance")
        )
        # Weighted sampling with exponential keys: probability is proportional to squared distance.
        uniform = f"(shiftrightunsigned(xxhash64(profile, {len(centres)}), 12) + 0.5D) / pow(2, 52)"
        weighted_sample = F.expr(
            f"max_by(profile, distance * distance / -ln({uniform}))"
        )
        next_centre = (
            candidates.filter(f"distance > {_EPSILON}").agg(weighted_sample).first()[0]
        )
        if next_centre is None:
            break
        centres.append(next_centre)
    return centres


def _cluster_means(assigned: DataFrame, num_dims: int) -> list[Centre]:
    decimal_means = (
        f"avg(CAST(profile[{dim}] AS DECIMAL(24, 18)))" for dim in range(num_dims)
    )
    centre = F.expr(f"CAST(array({', '.join(decimal_means)}) AS ARRAY<DOUBLE>)")
    return [
        mean for _, mean in sorted(assigned.groupBy("cluster").agg(centre).collect())
    ]


def kmeans(points: DataFrame, k: int, tolerance: float = 1e-4) -> DataFrame:
    """Cluster points by their ``profile`` array, adding ``cluster`` and ``distance`` to its mean.

    Produces ``k`` clusters, or one per distinct profile if there are fewer. Iterates until no
    centre moves by more than ``tolerance``, so ``points`` should be materialized. At convergence,
    no point is closer to another cluster's mean by more than twice the tolerance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    centres = _init_centres(points, [], k)
    if not centres:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    while True:
        assigned = _assign_clusters(points, centres)
        means = _cluster_means(assigned, len(centres[0]))
        if (
            len(means) == len(centres)
            and max(map(math.dist, centres, means)) <= tolerance
        ):
            distance_to_mean = f"element_at({_distances_sql(means)}, cluster)"
            return assigned.withColumn("distance", F.expr(distance_to_mean))
        centres = _init_centres(points, means, len(centres))
