"""Spherical k-means with results that are independent of the input partitioning."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from textmatrix.functions.arrow import to_matrix
from textmatrix.operators.matrix.vectors import sum_over_rows, l2_normalize

FINE_CLUSTERS = 1024
SEEDING_TRIALS = 16


def fit_centroids(
    df: DataFrame, k: int, min_gain: float = 1e-3, seed: int = 0
) -> np.ndarray:
    """Fit ``k`` unit-length centroids to a non-empty, materialized ``(i, vector)`` DataFrame.

    One pass aggregates all rows into fine-grained clusters, and the best of several trials on those
    provides the initial centroids. Full passes then refine them until the relative gain in total
    cosine similarity is at most ``min_gain``. Empty clusters get a zero centroid.
    """
    sample = df.orderBy(xxhash64(lit(seed), "i")).limit(FINE_CLUSTERS).toArrow()

    def compute_cluster_sums(centres: np.ndarray) -> np.ndarray:
        return sum_over_rows(
            df, lambda x: [_sum_by_cluster(l2_normalize(x), centres)], centres.shape
        )[0]

    fine_sums = compute_cluster_sums(l2_normalize(to_matrix(sample["vector"])))
    rng = np.random.default_rng(seed)
    trials = [
        _refine_centroids(
            partial(_sum_by_cluster, fine_sums),
            _kmeans_plus_plus(fine_sums, k, rng),
            min_gain,
        )
        for _ in range(SEEDING_TRIALS)
    ]
    initial_centres = max(
        trials, key=lambda trial: (fine_sums @ trial.T).max(axis=1).sum().round(6)
    )
    return _refine_centroids(compute_cluster_sums, initial_centres, min_gain)


def one_hot_assignments(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a one-hot encoding of each point's nearest centroid."""
    return np.eye(len(centres))[_nearest_centroid(points, centres)]


def _nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (l2_normalize(points) @ centres.T).round(9).argmax(axis=1)


def _sum_by_cluster(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum the points by nearest centroid."""
    sums = np.zeros_like(centres)
    np.add.at(sums, _nearest_centroid(points, centres), points)
    return sums


def _refine_centroids(
    compute_cluster_sums: Callable[[np.ndarray], np.ndarray],
    centres: np.ndarray,
    min_gain: float,
) -> np.ndarray:
    """Run Lloyd's algorithm. It terminates as total cosine similarity is monotonic and bounded."""
    while True:
        sums = compute_cluster_sums(centres)
        prev_objective = (sums * centres).sum()
        centres = l2_normalize(sums)
        if not prev_objective < (1 - min_gain) * (sums * centres).sum():
            return centres


def _kmeans_plus_plus(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centroids weighted by point norm and distance (Arthur and Vassilvitskii, 2007)."""
    centres = np.zeros((k, points.shape[1]))
    norms = np.linalg.norm(points, axis=1)
    for i in range(k):
        distances = (norms - (points @ centres.T).max(axis=1)).clip(1e-9)
        centres[i] = rng.choice(l2_normalize(points), p=distances / distances.sum())
    return centres
