"""Approximate nearest neighbours of unit vectors using an IVF index (Sivic and Zisserman, 2003).

Each of n vectors is assigned to the inverted list of the nearest of about sqrt(n) centroids, and
each query probes the lists of its nearest centroids. The number of probes is tuned on a sample to
reach the target recall, so recall holds at any input size and the cost grows like n^1.5.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textmatrix.cluster.partitioning import repartition_if_needed
from textmatrix.cluster.scratch import materialize, ensure_materialized
from textmatrix.functions.arrow import from_matrix, to_matrix
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix.best_products import (
    AUDIT_ROWS,
    PRODUCTS_PER_STEP,
    Search,
    best_among,
    best_products,
    check_recall,
    hashed_sample,
    without_spare_copies,
)
from textmatrix.operators.matrix.sparse import top_k_per_row
from textmatrix.operators.matrix.vectors import l2_normalize

# K-means training sample size: vectors per centroid, and a cap on the total number of elements.
SAMPLE_PER_CENTRE, MAX_SAMPLE_VALUES = 32, 1 << 23
KMEANS_ITERATIONS = 6
# Approximate minimum number of candidates per query, regardless of the estimated recall.
MIN_CANDIDATES = 512


def find_nearest_neighbours(
    vectors_df: DataFrame, k: int, recall: float = 0.95
) -> Search:
    """Find ``k`` neighbours of each ``(i, vector)``, ranked by descending exact dot product.

    ``recall`` is the target fraction of true neighbours; 1 runs a brute-force search. Every vector
    is both indexed and queried. IDs may be of any sortable type.
    """
    check_recall(recall)
    vectors_df = ensure_materialized(vectors_df.select("i", "vector"))
    n_rows = vectors_df.count()
    if recall == 1 or n_rows < 2:
        return best_products(vectors_df, k, _pairwise_dot_products)

    centroids = _fit_centroids(vectors_df, n_rows)
    index_df = materialize(
        _assign_ivf_lists(without_spare_copies(vectors_df, k), centroids, 1)
    )
    n_probes = _estimate_n_probes(
        hashed_sample(vectors_df, n_rows, AUDIT_ROWS), index_df, centroids, k, recall
    )
    n_probes = min(
        len(centroids),
        max(n_probes, math.ceil(MIN_CANDIDATES * len(centroids) / n_rows)),
    )
    queries_df = materialize(
        _assign_ivf_lists(repartition_if_needed(vectors_df, "i"), centroids, n_probes)
    )
    select_exprs = "i", "vector", "explode(lists) AS list"
    candidates = best_among(
        queries_df.selectExpr(*select_exprs),
        index_df.selectExpr(*select_exprs),
        k,
        _pairwise_dot_products,
    )
    return Search(top_k_per_row(candidates.rows, k), candidates.n_pairs)


def _fit_centroids(vectors_df: DataFrame, n_rows: int) -> np.ndarray:
    """Fit spherical k-means centroids on a bounded, deduplicated sample."""
    n_centroids = math.isqrt(n_rows)
    max_sample_rows = MAX_SAMPLE_VALUES // len(vectors_df.first().vector)
    sample_df = hashed_sample(
        vectors_df, n_rows, min(SAMPLE_PER_CENTRE * n_centroids, max_sample_rows)
    )
    points = np.unique(to_matrix(sample_df.toArrow()["vector"]), axis=0)
    centroids = l2_normalize(np.random.default_rng(0).permutation(points)[:n_centroids])
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
        )
    return centroids


def _estimate_n_probes(
    sample_df: DataFrame,
    index_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many lists the queries in ``sample_df`` must probe to reach ``recall``."""
    ground_truth = top_k_per_row(
        best_among(sample_df, index_df.drop("lists"), k, _pairwise_dot_products).rows, k
    )
    queries_by_neighbour = (
        ground_truth.groupBy("j").agg({"i": "collect_list"}).toDF("j", "seekers")
    )
    neighbour_lists = attach(
        index_df.selectExpr("i AS j", "lists[0] AS home"), queries_by_neighbour, ["j"]
    )
    pairs = (
        neighbour_lists.selectExpr("explode(seekers) AS i", "home")
        .join(sample_df, "i")
        .toArrow()
    )
    probe_ranks = [
        np.count_nonzero((similarities := centroids @ vector) >= similarities[list_id])
        for vector, list_id in zip(to_matrix(pairs["vector"]), pairs["home"].to_numpy())
    ]
    return int(np.quantile(probe_ranks, recall, method="higher"))


def _assign_ivf_lists(
    vectors_df: DataFrame, centroids: np.ndarray, n_lists: int
) -> DataFrame:
    def assign_lists(batches):
        for batch in batches:
            list_ids = _nearest_centroids(
                to_matrix(batch["vector"]), centroids, n_lists
            )
            yield batch.append_column("lists", from_matrix(list_ids.astype(np.int32)))

    id_type = dict(vectors_df.dtypes)["i"]
    return vectors_df.mapInArrow(
        assign_lists, f"i {id_type}, vector array<double>, lists array<int>"
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each point's top ``n`` centroids by dot product."""
    score_batches = _batched_dot_products(points, centroids)
    return np.concatenate(
        [np.argpartition(scores, -n, axis=1)[:, -n:].copy() for scores in score_batches]
    )


def _pairwise_dot_products(left: pa.Table, right: pa.Table) -> Iterator[np.ndarray]:
    return _batched_dot_products(to_matrix(left["vector"]), to_matrix(right["vector"]))


def _batched_dot_products(x: np.ndarray, y: np.ndarray) -> Iterator[np.ndarray]:
    batch_size = max(1, PRODUCTS_PER_STEP // len(y))
    y_transposed = y.T.copy()
    for start in range(0, len(x), batch_size):
        yield x[start : start + batch_size] @ y_transposed
