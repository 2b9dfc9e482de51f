"""Tests for the iterative matrix and graph operators against dense NumPy reference results."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import distinct_indices, to_square_matrix, to_cells
from tests.comparison import rows
from textmatrix.cluster.session import configured
from textmatrix.operators.matrix import graph, krylov
from textmatrix.plans import matrices


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the sample data directory, or the edge-case one with large-scale code paths forced."""
    if request.param == "sample":
        return request.getfixturevalue("tiny_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def a(data_dir):
    return brute_force.cells(data_dir, "sparse_cells", tag=0)


def all_pairs_distances(weights):
    """Compute all-pairs shortest distances with Floyd-Warshall. A weight of 0 means no edge."""
    distances = np.where(weights > 0, weights, np.inf)
    np.fill_diagonal(distances, 0)
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    return distances


def check_singular_vectors(result, matrix):
    actual = result.toPandas().sort_values("idx")
    u, w = (actual.weight[actual.axis == axis].to_numpy() for axis in ("row", "column"))
    (sigma,) = set(actual.sigma)
    assert sigma == pytest.approx(np.linalg.norm(matrix, 2), rel=1e-4)
    assert [u @ u, w @ w] == pytest.approx([1, 1])
    assert np.linalg.norm(matrix @ w - sigma * u) <= 1e-3 * sigma
    assert np.linalg.norm(matrix.T @ u - sigma * w) <= 1e-3 * sigma
    assert w.sum() >= 0


def test_partition_factors_are_merged_before_collect(spark, monkeypatch):
    monkeypatch.setattr(krylov, "MAX_COLLECTED_FACTORS", 2)
    initial = spark.range(500).selectExpr("id AS i", "sin(id) AS v")
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        basis, r = krylov._build_krylov_basis(
            lambda x: x.selectExpr("i", "v * cos(i) AS v"), initial, 2
        )
    vectors = np.array(basis.toArrow()["vector"].to_pylist())
    assert basis.rdd.getNumPartitions() > 2
    np.testing.assert_allclose(r.T @ r, vectors.T @ vectors, atol=1e-9)


def test_pagerank(spark, data_dir, a):
    nodes = distinct_indices(a[a > 0])
    adjacency = to_square_matrix(a[a > 0], nodes)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    indices, scores = zip(*rows(matrices.stationary_rank(spark, data_dir)))
    assert list(indices) == nodes
    np.testing.assert_allclose(
        scores, np.linalg.matrix_power(transition, 512)[0], rtol=1e-6
    )


def test_solve_linear_system(spark, data_dir, a):
    rhs = brute_force.cells(data_dir, "vector_cells")
    nodes = sorted({*distinct_indices(a), *rhs.index})
    weights = to_square_matrix(a, nodes)
    weights = weights / np.abs(weights).sum(axis=1, keepdims=True).clip(1e-300)
    indices, b, x = map(
        np.array, zip(*rows(matrices.solve_linear_system(spark, data_dir)))
    )
    assert list(indices) == nodes
    np.testing.assert_array_equal(b, rhs.reindex(nodes, fill_value=0))
    assert np.abs(b + 0.5 * weights @ x - x).max() <= 1e-5 * np.abs(b).max()


def test_leading_singular_vectors(spark, data_dir, a):
    result = matrices.leading_singular_vectors(spark, data_dir)
    check_singular_vectors(result, a.unstack().fillna(0).to_numpy())


@pytest.mark.parametrize(
    "matrix",
    [np.zeros((2, 3)), np.array([[1e200, -1e200]]), np.diag([1, -1, 0.99, 0.9, 0.5])],
    ids=["zero", "huge and orthogonal to ones", "tied"],
)
def test_singular_vectors_of_degenerate_matrices(spark, matrix):
    result = krylov.leading_singular_vectors(to_cells(spark, matrix))
    scale = np.abs(matrix).max() or 1
    check_singular_vectors(
        result.withColumn("sigma", result.sigma / scale), matrix / scale
    )


def test_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(krylov, "MAX_CYCLES", 2)
    initial = spark.createDataFrame([(0, 1.0)], "i long, v double")
    with krylov.multiplying_by(to_cells(spark, 0.9 * np.eye(9, k=-1))) as shift:
        with pytest.raises(krylov.ConvergenceError):
            krylov.solve_fixed_point(shift, initial, 1e-9, depth=1, stride=1)


def test_shortest_paths(spark, data_dir, a):
    nodes = distinct_indices(a)
    weights = to_square_matrix(a, nodes).clip(0)
    source = (weights > 0).sum(axis=1).argmax()
    expected = zip(
        nodes,
        all_pairs_distances(weights)[source],
        all_pairs_distances(np.sign(weights))[source],
    )
    reachable = [row for row in expected if np.isfinite(row[1])]
    assert rows(matrices.shortest_paths(spark, data_dir)) == reachable


def test_shortest_paths_prefers_cheaper_multi_hop_path_over_direct_edge(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "HOPS_PER_FOLD", 5)
    chain = [(k, k + 1, 0.5) for k in range(12)]
    edges = spark.createDataFrame([*chain, (0, 11, 50.0)], "i long, j long, v double")
    actual = rows(graph.shortest_paths(edges, graph.max_degree_row(edges)))
    assert actual[-3:] == [(10, 5.0, 10), (11, 5.5, 1), (12, 6.0, 2)]


def test_connected_components(spark, data_dir, a):
    nodes = distinct_indices(a)
    adjacency = np.abs(to_square_matrix(a, nodes))
    connected = np.isfinite(all_pairs_distances(adjacency + adjacency.T))
    assert rows(matrices.independent_blocks(spark, data_dir)) == [
        (node, nodes[members.argmax()], members.sum())
        for node, members in zip(nodes, connected)
    ]


def test_connected_components_converge_on_long_chains(spark):
    chains = spark.range(2000).selectExpr("id AS i", "id + 2 AS j", "1D AS v")
    assert rows(graph.independent_blocks(chains)) == [
        (i, i % 2, 1001) for i in range(2002)
    ]
