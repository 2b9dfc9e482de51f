"""Compare approximate query results with exact results."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import rows
from textmatrix.cluster.scratch import materialize
from textmatrix.operators.text import sketches
from textmatrix.plans import matrices


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def total(counters):
    merged = Counter()
    for counter in counters:
        merged.update(counter)
    return merged


def check_similar_files(result_df, data_dir, min_score_ratio):
    counts = brute_force.count_matrix(data_dir)
    weights = brute_force.normalized_weights(counts)
    similarities = weights @ weights.T - np.eye(len(weights))
    actual = result_df.toPandas()
    assert not actual.duplicated(["file_id", "other_id"]).any()
    assert actual.groupby("file_id").size().max() <= 5 and actual.cosine.min() > 0
    indices = tuple(
        counts.index.get_indexer(actual[column]) for column in ("file_id", "other_id")
    )
    np.testing.assert_allclose(actual.cosine, similarities[indices])
    assert actual.cosine.sum() >= min_score_ratio * np.sort(similarities)[:, -5:].sum()


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "if(id % 1000 = 0, 'heavy', if(id % 2500 = 1, 'light', string(id)))"
    (row,) = sketches.find_heavy_hitters(
        spark.range(500_000).selectExpr(f"{word_expr} AS text")
    ).collect()
    assert (row.word, row.n_tokens) == ("heavy", 500_000)
    assert abs(row.estimate - 500) <= 250


def test_product_row_size_estimates_are_within_tolerance(spark, data_dir):
    a, b = (
        brute_force.cells(data_dir, "sparse_cells", tag).reset_index() for tag in (0, 1)
    )
    exact = (
        a.merge(b, left_on="j", right_on="i")
        .groupby("i_x")
        .j_y.agg(["size", "nunique"])
    )
    estimates = rows(matrices.approx_product_size(spark, data_dir))
    assert [row[:2] for row in estimates] == list(exact["size"].items())
    for (_, n_terms, n_cells), exact_n_cells in zip(estimates, exact["nunique"]):
        assert 1 <= n_cells <= n_terms
        assert n_cells == pytest.approx(exact_n_cells, rel=0.1, abs=1)
