"""Test that matrix division, QR factors and eigenpairs satisfy their defining equations."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import read_output_lines, to_cells, write_files
from tests.comparison import rows
from textmatrix.jobs import multiplication
from textmatrix.operators.matrix import division, qr
from textmatrix.operators.matrix.eigen import leading_eigenpairs
from textmatrix.plans import matrices


def make_conditioned_matrix(n, condition_number):
    u, _, vt = np.linalg.svd(np.random.default_rng(n).normal(size=(n, n)))
    return u * np.geomspace(1, condition_number, n) @ vt


def pivot_to_dense(cells, index="i", columns="j"):
    return cells.pivot(index=index, columns=columns, values="v").to_numpy()


@pytest.mark.parametrize("side", [division.TILE_SIDE, 4])
def test_division_solves_well_conditioned_pairs_and_reports_the_rest(spark, side):
    solvable = [
        np.array([[2.0]]),
        np.eye(11)[::-1],
        make_conditioned_matrix(9, 1e8),
        make_conditioned_matrix(5, 9),
    ]
    solvable += [
        1e150 * make_conditioned_matrix(8, 10),
        make_conditioned_matrix(18, 100),
    ]
    ill_conditioned = [
        make_conditioned_matrix(7, 2e12),
        np.ones((6, 6)),
        np.diag([1.0, 0]),
    ]
    rng = np.random.default_rng(0)
    systems = [(a, rng.normal(size=(len(a), 5))) for a in solvable + ill_conditioned]
    entries = [
        (pair_id, tag, i, j, v)
        for pair_id, system in enumerate(systems)
        for tag, matrix in enumerate(system)
        for (i, j), v in np.ndenumerate(matrix)
    ]
    cells = spark.createDataFrame(
        pd.DataFrame(entries, columns=["pair_id", "tag", *"ijv"])
    )
    shapes = [(k, len(a), len(a), 5) for k, (a, _) in enumerate(systems)] + [
        (99, 2, 3, 1)
    ]
    pairs = spark.createDataFrame(pd.DataFrame(shapes, columns=["pair_id", *"mnp"]))

    solved_df, unsolved_df = division.solve_pairs(cells, pairs, side=side)
    assert rows(unsolved_df) == [
        (6, "ill_conditioned"),
        (7, "ill_conditioned"),
        (8, "empty_row"),
    ]
    solutions = dict(list(solved_df.toPandas().groupby("pair_id")))
    assert sorted(solutions) == list(range(len(solvable)))
    for pair_id, solution in solutions.items():
        (a, b), x = systems[pair_id], pivot_to_dense(solution)
        assert np.linalg.norm(a @ x - b) <= 1e-13 * np.linalg.norm(a) * np.linalg.norm(
            x
        )


def test_divide_pair_files_end_to_end(spark, tmp_path):
    lines = ["0,0,1,1", "0,0,1,1", "0,1,0,4", "1,0,0,1", "1,1,1,1", "0,5,5,1", "header"]
    input_dir = write_files(
        tmp_path / "in", {"pair": "\n".join(f"0\t{line}" for line in lines)}
    )
    multiplication.build_single_pair(spark, 2, 2, 2).write.parquet(f"{tmp_path}/pairs")
    multiplication.divide_pair_files(
        spark, input_dir, f"{tmp_path}/pairs", f"{tmp_path}/out"
    )
    expected_inverse = ["0\t0,0,0.0", "0\t0,1,0.25", "0\t1,0,0.5", "0\t1,1,0.0"]
    assert sorted(read_output_lines(tmp_path / "out" / "quotient")) == expected_inverse
    assert spark.read.parquet(f"{tmp_path}/out/unsolved").isEmpty()


def check_qr(q, r, x):
    np.testing.assert_allclose(q.T @ q, np.eye(min(x.shape)), atol=1e-12)
    np.testing.assert_allclose(q @ r, x, atol=1e-12 * np.linalg.norm(x))
    assert not np.tril(r, -1).any() and (r.diagonal() >= 0).all()


@pytest.mark.parametrize("n_rows", [3, 200])
def test_multilevel_qr_with_zero_and_dependent_columns(spark, monkeypatch, n_rows):
    monkeypatch.setattr(qr, "GROUP_VALUES", 1)
    x = np.random.default_rng(0).normal(size=(n_rows, 5))
    x[:, 1], x[:, 3] = 0, x[:, 0] - x[:, 2]
    q, r = qr.tall_qr(to_cells(spark, x))
    check_qr(
        pivot_to_dense(q.toPandas(), "i", "k"),
        pivot_to_dense(r.toPandas(), "k", "j"),
        x,
    )


def test_qr_of_edge_case_matrix(spark, awkward_dir):
    factors = dict(
        list(matrices.tall_qr(spark, awkward_dir).toPandas().groupby("factor"))
    )
    x = brute_force.cells(awkward_dir, "tall_cells").unstack().fillna(0).to_numpy()
    check_qr(
        pivot_to_dense(factors["Q"], "idx", "k"),
        pivot_to_dense(factors["R"], "k", "idx"),
        x,
    )


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 600), [*[0] * 598, 3, 1e6]])
def test_leading_eigenpairs_with_flat_spectrum_or_low_rank(spectrum):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(600, 600))).Q
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = leading_eigenpairs(matrix.dot, 600, 4)
    np.testing.assert_allclose(eigenvalues, spectrum[:-5:-1], atol=1e-7)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-7
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(4), atol=1e-12)
