"""Tests for indexed nearest-neighbour search (checked against NumPy) and the tiling it uses."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows
from textmatrix.cluster.scratch import create_local_df, materialize
from textmatrix.operators.matrix.nearest import find_nearest_neighbours
from textmatrix.operators.tiling import cogroup_by_tile


def recall_at_five(search_result, x):
    """Verify the dot products for every tenth row of `x` and return recall@5 on that sample."""
    neighbours = search_result.found.toArrow().to_pandas()
    assert neighbours.i.nunique() == len(x) and (neighbours.i != neighbours.j).all()
    assert not neighbours.duplicated(["i", "j"]).any()
    sample = neighbours[neighbours.i % 10 == 0]
    dot_products = x[::10] @ x.T
    np.testing.assert_allclose(sample.v, dot_products[sample.i // 10, sample.j])
    thresholds = np.partition(dot_products, -6)[:, -6]
    return np.count_nonzero(sample.v >= thresholds[sample.i // 10] - 1e-9) / (
        5 * len(dot_products)
    )


def search_vectors(spark, x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors_df = create_local_df(
        spark, "i long, vector array<double>", {"i": range(len(x)), "vector": [*x]}
    )
    search_result = find_nearest_neighbours(materialize(vectors_df), 5)
    return recall_at_five(search_result, x), search_result.n_compared


def make_topic_counts(n_files, n_words=3000):
    """Generate word counts for files of widely varying length, mixing common and topic words."""
    rng = np.random.default_rng(n_files)
    zipf_weights = 1 / np.arange(1, n_words + 1)
    topics = np.array(
        [zipf_weights + rng.permutation(zipf_weights) / 2 for _ in range(8)]
    )
    word_probs = (topics / topics.sum(axis=1, keepdims=True))[
        rng.integers(8, size=n_files)
    ]
    return rng.multinomial(5 + rng.lognormal(3, 1, n_files).astype(int), word_probs)


def test_vector_search_maintains_recall_with_subquadratic_comparisons(spark):
    x = np.random.default_rng(0).normal(size=(24_000, 10))
    (small_recall, small_comparisons), (large_recall, large_comparisons) = (
        search_vectors(spark, y) for y in (x[::8], x)
    )
    assert min(small_recall, large_recall) >= 0.9
    assert (
        large_comparisons < 8**1.6 * small_comparisons
        and large_comparisons < 0.15 * len(x) ** 2
    )


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, as_if_large):
    x = np.random.default_rng(1).normal(size=(12_000, 4))
    x[:6000] = x[0]
    recall, n_compared = search_vectors(spark, x)
    assert recall >= 0.9 and n_compared < 0.2 * 6000**2


def test_rejects_out_of_range_recall(spark):
    with pytest.raises(ValueError, match="recall"):
        find_nearest_neighbours(
            create_local_df(spark, "i long, vector array<double>"), 5, recall=1.5
        )


def test_cogroup_splits_skewed_list_into_tiles_and_emits_each_pair_once(spark):
    def cross_join(left: pa.Table, right: pa.Table) -> pa.Table:
        i, j = np.meshgrid(left["id"], right["id"])
        return pa.table(
            {"i": i.ravel(), "j": j.ravel(), "side": np.full(i.size, max(i.shape))}
        )

    skewed_df = spark.range(300).selectExpr(
        "id", "if(id < 200, 0, id div 2) AS list", "1 AS load"
    )
    result = cogroup_by_tile(
        skewed_df,
        skewed_df.where("id < 290"),
        cross_join,
        "i long, j long, side long",
        max_load=20,
    )
    actual = rows(result.rows)
    expected_pairs = [
        (i, j) for i, j in np.ndindex(300, 290) if max(i, j) < 200 or i // 2 == j // 2
    ]
    assert [row[:2] for row in actual] == expected_pairs and result.n_pairs == len(
        expected_pairs
    )
    assert max(row[2] for row in actual) <= 40
