"""K-means clustering of requests by standardised latency, CPU and memory.

Lloyd's algorithm needs dozens of passes from a cold start, so it first runs on a coarse, fixed-size
grid of counts with several initialisations. Full passes over the requests then refine the best
solution until the centroids converge, which usually takes one or two passes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.numeric import sum_or_zero, total, varies
from logtally.functions.requests import is_server_error
from logtally.models.features import has_features, resource_features
from logtally.schema import COST
from logtally.sources.scratch import materialize

_AXES = ("latency", "cpu", "memory")

# 4 grid cells per standard deviation, clamped at 4 deviations: at most 33 ** 3 cells for any input.
_CELLS_PER_DEVIATION = 4
_MAX_CELL_INDEX = 16

_RANDOM_STARTS = 3

# Points closer than this many standard deviations are indistinguishable by distance.
_SAME_POINT_TOLERANCE = 1e-9


def cluster_requests(logs: DataFrame, k: int = 4, tolerance: float = 0.02) -> DataFrame:
    """Return each cluster's centroid, request count, server error count and spend.

    Clusters are numbered by ascending latency. Each request is assigned to its nearest centroid,
    and each centroid is within ``tolerance`` standard deviations of its cluster's mean. Fewer than
    ``k`` clusters are returned only if there are fewer than ``k`` distinct points.
    """
    points = _standardise(logs)
    centroids = _initial_centres(points, k)
    while True:
        centroids = np.unique(centroids, axis=0)
        clusters_df = materialize(_assign_clusters(points, centroids))
        stats = sorted(clusters_df.select("cluster_id", "mean", "extent").collect())
        if not stats:
            break
        means = np.array([cluster.mean for cluster in stats])
        extents = np.array([cluster.extent for cluster in stats])
        if len(stats) < k and extents.max() > _SAME_POINT_TOLERANCE:
            centroids = _split_widest_cluster(means, extents)
        elif (
            len(stats) < len(centroids)
            or np.linalg.norm(means - centroids, axis=1).max() > tolerance
        ):
            centroids = means
        else:
            break
    return clusters_df.drop("mean", "extent")


def _standardise(logs: DataFrame) -> DataFrame:
    points = logs.filter(has_features()).select(
        "http_status", COST, *resource_features()
    )
    points = points.toDF("http_status", COST, *_AXES)
    stats = [
        F.struct(F.avg(axis), F.when(varies(axis), F.stddev_samp(axis)))
        for axis in _AXES
    ]
    return points.withColumns(
        {
            axis: (F.col(axis) - mean) / stddev if stddev else F.lit(0.0)
            for axis, (mean, stddev) in zip(
                _AXES, points.agg(*stats).first(), strict=True
            )
        }
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each point to its nearest centroid (the first on ties) and aggregate per cluster."""

    def squared_distance(centroid: list[float]) -> Column:
        deltas = [
            F.col(axis) - value for axis, value in zip(_AXES, centroid, strict=True)
        ]
        return total(delta * delta for delta in deltas)

    distances = F.array(*map(squared_distance, centroids.tolist()))
    cluster_id = F.array_position("distances", F.array_min("distances")).cast("int")
    centroid_cols = [
        F.element_at(F.lit(values), F.col("cluster_id")).alias(f"centre_{axis}")
        for axis, values in zip(_AXES, centroids.T.tolist(), strict=True)
    ]
    return (
        points.withColumn("distances", distances)
        .withColumn("cluster_id", cluster_id)
        .groupBy("cluster_id")
        .agg(
            *centroid_cols,
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
            sum_or_zero(COST).alias("total_cost_usd"),
            F.array(*map(F.avg, _AXES)).alias("mean"),
            F.array(*(F.max(axis) - F.min(axis) for axis in _AXES)).alias("extent"),
        )
    )


def _split_widest_cluster(means: np.ndarray, extents: np.ndarray) -> np.ndarray:
    """Replace the widest cluster's centroid with two, one on each side of its mean."""
    cluster, axis = np.unravel_index(extents.argmax(), extents.shape)
    delta = np.eye(len(_AXES))[axis] * extents[cluster, axis] / 1000
    new_centroids = [means[cluster] - delta, means[cluster] + delta]
    return np.vstack([np.delete(means, cluster, axis=0), *new_centroids])


def _initial_centres(points: DataFrame, k: int) -> np.ndarray:
    """Return the best k-means centroids on the grid, trying latency-band and random starts."""
    max_index = F.lit(_MAX_CELL_INDEX)
    indices = [F.floor(F.col(axis) * _CELLS_PER_DEVIATION) for axis in _AXES]
    cell = [F.greatest(-max_index, F.least(max_index, index)) for index in indices]
    grid = np.array(
        sorted(points.groupBy(*cell).agg(F.count("*"), *map(F.avg, _AXES)).collect())
    )
    if not len(grid):
        return np.zeros((1, len(_AXES)))
    weights = grid[:, len(_AXES)]
    cells = grid[:, -len(_AXES) :]

    # The cells are sorted by latency, so equal-weight groups form latency bands.
    bands = ((np.cumsum(weights) - weights / 2) * k / weights.sum()).astype(int)
    inits = [_weighted_means(cells, weights, bands)]
    rng = np.random.default_rng(0)
    for _ in range(_RANDOM_STARTS):
        size = min(k, len(cells))
        inits.append(rng.choice(cells, size, replace=False, p=weights / weights.sum()))
    return min(
        (_lloyd(cells, weights, init) for init in inits), key=lambda fit: fit[0]
    )[1]


def _lloyd(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations to convergence and return ``(inertia, centroids)``."""
    prev_inertia = np.inf
    while True:
        distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        inertia = np.sum(weights * distances.min(axis=1))
        if not inertia < prev_inertia * (1 - 1e-6):
            return inertia, centroids
        prev_inertia = inertia
        centroids = _weighted_means(cells, weights, distances.argmin(axis=1))


def _weighted_means(
    cells: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    masks = (labels == label for label in np.unique(labels))
    return np.array(
        [np.average(cells[mask], axis=0, weights=weights[mask]) for mask in masks]
    )
