"""Cluster tickers with k-means on their four profile scores.

MLlib initializes k-means by sampling each partition, so its clusters depend on partitioning. Here
the initial centroids come from a fixed-size histogram of the unit cube with exact counts.
Lloyd's algorithm then runs over all points, using one small aggregation per iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    floor,
    lit,
    sqrt,
    struct,
)

from marketlake.operators.comparison import PROFILE_AXES
from marketlake.runtime import materialize

AXES = tuple(PROFILE_AXES)
CELLS_PER_AXIS = 12
SEED_TRIALS = 8
SEED_STEPS = 100
CONVERGENCE_FRACTION = 0.005

# Round means so that Spark's floating-point summation order cannot change a cluster assignment.
_MEAN_DECIMAL_PLACES = 12
_SAME_POINT_TOLERANCE = 1e-22


def cluster_profiles(scores_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each ticker's ``cluster`` and its ``distance`` from the cluster mean.

    Clusters are never empty and are numbered in order of their alphabetically first ticker. Fewer
    than ``k`` clusters are returned only if there are fewer than ``k`` distinct points.
    """
    points_df = materialize(scores_df)
    centroids = _seeds(points_df, k)
    if not len(centroids):
        return points_df.selectExpr("ticker", "0 AS cluster", "0.0D AS distance")

    centroids, clusters = _run_kmeans(points_df, centroids, k)
    first_tickers = sorted(cluster.first_ticker for cluster in clusters)
    cluster_ids = lit(
        [first_tickers.index(cluster.first_ticker) for cluster in clusters]
    )
    sq_distances = _squared_distances(_cluster_means(clusters))
    nearest = _nearest_centroid(centroids)
    return points_df.select(
        "ticker",
        cluster_ids[nearest].alias("cluster"),
        sqrt(sq_distances[nearest]).alias("distance"),
    )


def _run_kmeans(
    points_df: DataFrame, seeds: np.ndarray, k: int
) -> tuple[np.ndarray, list[Row]]:
    """Iterate until few points would be reassigned, then return centroids and cluster summaries.

    Each iteration reduces the sum of squared distances, so no iteration limit is needed.
    """
    centroids, clusters = _reseed_empty_clusters(
        points_df, seeds, _summarize_clusters(points_df, seeds, seeds), k
    )
    while True:
        means = _cluster_means(clusters).round(_MEAN_DECIMAL_PLACES)
        new_clusters = _summarize_clusters(points_df, means, centroids)
        if sum(c.arrivals for c in new_clusters) <= CONVERGENCE_FRACTION * sum(
            c.size for c in clusters
        ):
            return centroids, clusters
        centroids, clusters = _reseed_empty_clusters(points_df, means, new_clusters, k)


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: np.ndarray, clusters: list[Row], k: int
) -> tuple[np.ndarray, list[Row]]:
    """Drop empty clusters and reseed up to ``k`` with the points farthest from their centroids."""
    while True:
        centroids = centroids[[cluster.centre for cluster in clusters]]
        farthest = max(cluster.farthest for cluster in clusters)
        if len(clusters) == k or farthest.gap < _SAME_POINT_TOLERANCE:
            return centroids, clusters
        centroids = np.vstack([centroids, farthest.point])
        clusters = _summarize_clusters(points_df, centroids, centroids)


def _seeds(points_df: DataFrame, k: int) -> np.ndarray:
    """Return initial centroids from the best weighted k-means++ run over non-empty grid cells."""
    cell = array(*(floor(col(axis) * CELLS_PER_AXIS) for axis in AXES))
    cells = sorted(points_df.groupBy(cell).agg(F.count("*"), _mean_point()).collect())
    weights = np.array([count for _, count, _ in cells], dtype=float)
    cell_means = np.array([mean for _, _, mean in cells]).round(_MEAN_DECIMAL_PLACES)
    if len(cells) <= k:
        return cell_means
    trials = (
        _cluster_cells(cell_means, weights, k, seed) for seed in range(SEED_TRIALS)
    )
    return min(trials, key=lambda trial: trial[0])[1]


def _cluster_cells(
    cell_means: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = rng.choice(cell_means, 1, p=weights / weights.sum())
    while (
        len(centroids) < k
        and (costs := weights * compute_sq_distances(centroids).min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(cell_means, p=costs / costs.sum())]
        )

    labels = None
    for _ in range(SEED_STEPS):
        labels, prev_labels = compute_sq_distances(centroids).argmin(axis=1), labels
        if np.array_equal(labels, prev_labels):
            break
        for label in np.unique(labels):
            centroids[label] = np.average(
                cell_means[labels == label], 0, weights[labels == label]
            )
    return round(weights @ compute_sq_distances(centroids).min(axis=1), 9), centroids


def _summarize_clusters(
    points_df: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    """Summarize the points nearest each centroid, including how many were reassigned to it."""
    min_sq_distance = array_min(_squared_distances(centroids)).alias("gap")
    summaries_df = points_df.groupBy(_nearest_centroid(centroids).alias("centre")).agg(
        F.count("*").alias("size"),
        _mean_point().alias("mean"),
        F.min("ticker").alias("first_ticker"),
        F.max(struct(min_sq_distance, array(*AXES).alias("point"))).alias("farthest"),
        count_if(
            _nearest_centroid(centroids) != _nearest_centroid(prev_centroids)
        ).alias("arrivals"),
    )
    return sorted(summaries_df.collect())


def _cluster_means(clusters: list[Row]) -> np.ndarray:
    return np.array([cluster.mean for cluster in clusters])


def _mean_point() -> Column:
    return array(*map(avg, AXES))


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        deltas = (
            f"{axis} - {coord!r}D" for axis, coord in zip(AXES, centroid, strict=True)
        )
        return " + ".join(f"pow({delta}, 2)" for delta in deltas)

    return expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    sq_distances = _squared_distances(centroids)
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")
