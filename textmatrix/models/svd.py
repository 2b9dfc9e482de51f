"""Truncated singular value decomposition of a sparse matrix with many rows and many columns."""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from textmatrix.cluster.scratch import ensure_materialized
from textmatrix.operators.matrix.cells import indices
from textmatrix.operators.matrix.krylov import ConvergenceError
from textmatrix.operators.matrix.resident import COLUMNS, resident_matrix

# Extra basis vectors beyond the requested rank, to speed up convergence.
N_OVERSAMPLES = 16
# Gram matrix eigenvalues below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-12
MAX_PASSES = 200


class Factors(NamedTuple):
    """Factors that approximate M as ``left @ right.T``. Columns beyond the rank of M are zero."""

    left: DataFrame  # (i, vector): U, with orthonormal columns
    right: DataFrame  # (j, vector): M.T @ U
    singular_values: np.ndarray


def truncated_svd(
    cells: DataFrame,
    rank: int,
    min_gain: float = 0.02,
    seed: int = 0,
    symmetric: bool = False,
) -> Factors:
    """Compute the top ``rank`` SVD components of cells ``(i, j, v)`` with indices of any type.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011), stopping when the
    relative increase in the sum of squared singular values is at most ``min_gain``. Both factors
    stay distributed; only their small Gram matrices are collected. The cells are partitioned once,
    and each iteration transfers only the vectors that other partitions need. If ``symmetric`` is
    set, pass only one triangle of the matrix.
    """
    cells = ensure_materialized(cells)
    subspace_dim = rank + N_OVERSAMPLES
    columns = indices(cells).toDF("j") if symmetric else cells.select("j").distinct()
    with resident_matrix(cells, symmetric) as matrix:
        projection = matrix.load(
            COLUMNS, _with_random_vectors(columns, subspace_dim, seed)
        )
        whitening, prev_sum_squares = None, 0.0
        for _ in range(MAX_PASSES):
            basis = matrix.times(projection, whitening)
            projection = matrix.times(basis)
            basis_gram, projection_gram = (
                factor.total(lambda x: x.T @ x, np.zeros((subspace_dim, subspace_dim)))
                for factor in (basis, projection)
            )
            whitening = _whitening_matrix(basis_gram)
            eigenvalues, eigenvectors = np.linalg.eigh(
                whitening.T @ projection_gram @ whitening
            )
            eigenvalues, eigenvectors = (
                eigenvalues[::-1][:rank].clip(0),
                eigenvectors[:, ::-1][:, :rank],
            )
            if eigenvalues.sum() - prev_sum_squares <= min_gain * eigenvalues.sum():
                rotate = partial(_matmul, matrix=whitening @ eigenvectors)
                left, right = (
                    matrix.table(factor, rotate) for factor in (basis, projection)
                )
                return Factors(left, right, np.sqrt(eigenvalues))
            prev_sum_squares = eigenvalues.sum()
    raise ConvergenceError(f"the singular values still move after {MAX_PASSES} passes")


def _with_random_vectors(columns: DataFrame, vector_size: int, seed: int) -> DataFrame:
    """Assign each column a hash-based pseudorandom vector that is independent of partitioning."""
    elements_sql = ", ".join(
        f"xxhash64(column_hash, {k}) / 9e18" for k in range(vector_size)
    )
    hashed = columns.selectExpr("j", f"xxhash64({seed}, j) AS column_hash")
    return hashed.selectExpr("j", f"array({elements_sql}) AS vector")


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes vectors with the given Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > RANK_TOLERANCE * eigenvalues[-1], eigenvalues, np.inf)
    )


def _matmul(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return x @ matrix
