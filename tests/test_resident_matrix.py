"""Tests for multiplying by an executor-resident matrix split across multiple partitions."""

import numpy as np
import pytest

from tests.brute_force import to_cells
from tests.comparison import rows
from textmatrix.cluster.scratch import create_local_df
from textmatrix.operators.matrix import resident
from textmatrix.operators.matrix.resident import COLUMNS, resident_matrix


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(resident, "MIN_PART_CELLS", 150)
    monkeypatch.setattr(resident, "MAX_PART_CELLS", 150)


def make_skewed_triangle():
    """Build an upper triangular matrix with only rows 0-2 populated. NaN marks a missing cell."""
    i, j = np.indices((200, 200))
    return np.where(
        (i < 3) & (i <= j), np.random.default_rng(0).normal(size=i.shape), np.nan
    )


@pytest.mark.parametrize("symmetric", [False, True])
def test_multi_partition_products_match_numpy(spark, symmetric):
    m = np.nan_to_num(make_skewed_triangle())
    x = np.random.default_rng(1).normal(size=(200, 4))
    m = m + np.triu(m, 1).T if symmetric else m[:3]
    x_df = create_local_df(
        spark, "j long, vector array<double>", {"j": range(200), "vector": [*x]}
    )
    with resident_matrix(to_cells(spark, make_skewed_triangle()), symmetric) as matrix:
        gram_product = matrix.times(matrix.times(matrix.load(COLUMNS, x_df)))
        actual = matrix.table(gram_product, lambda vectors: vectors)
    np.testing.assert_allclose([vector for _, vector in rows(actual)], m.T @ m @ x)


def test_only_hot_key_vectors_are_sent_to_other_partitions(spark):
    ones = spark.range(200).selectExpr("id AS j", "array(1D) AS vector")
    with resident_matrix(
        to_cells(spark, make_skewed_triangle()), symmetric=True
    ) as matrix:
        partitions = matrix.times(matrix.load(COLUMNS, ones)).homes.collect()
    replicated_keys = {
        key
        for partition_id, partition in partitions
        for consumer_id, positions in partition.places_by_user.items()
        for key in partition.keys.take(positions).to_pylist()
        if consumer_id != partition_id
    }
    assert len(partitions) == 4 and replicated_keys == {0, 1, 2}
