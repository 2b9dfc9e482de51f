"""Matrix-free solver for the leading eigenpairs of a distributed symmetric matrix."""

from collections.abc import Callable

import numpy as np

from textmatrix.operators.matrix.krylov import ConvergenceError

MAX_PRODUCTS = 1000
# Each matrix product takes three blocks of vectors. Wider blocks converge in fewer products, so use
# the widest block allowed by these limits on vector count and element count.
MAX_BLOCK, MAX_BLOCK_VALUES = 128, 1 << 20


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    size: int,
    count: int,
    tolerance: float = 1e-10,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` eigenvalues, descending, and orthonormal eigenvectors as columns.

    Uses LOBPCG (Knyazev, 2001): each iteration applies Rayleigh-Ritz to the span of the current
    vectors, their residuals and the previous vectors. Zero eigenvalues are supported. Converges
    when each residual is within ``tolerance`` times its eigenvalue, or within the rounding error
    of the largest eigenvalue.
    """
    block_size = min(size, max(2 * count, min(MAX_BLOCK, MAX_BLOCK_VALUES // size)))
    subspace = np.random.default_rng(0).normal(size=(size, 3 * block_size))
    vectors = subspace[:, :block_size]
    for _ in range(MAX_PRODUCTS):
        basis = np.linalg.qr(subspace).Q
        product = multiply(basis)
        values, coefficients = np.linalg.eigh(basis.T @ product)
        values = values[::-1][:block_size]
        coefficients = coefficients[:, ::-1][:, :block_size]
        prev_vectors = vectors
        vectors = basis @ coefficients
        residuals = product @ coefficients - vectors * values
        thresholds = tolerance * np.abs(values) + 1e-14 * np.abs(values).max()
        if (
            basis.shape[1] == size
            or (np.linalg.norm(residuals, axis=0) <= thresholds)[:count].all()
        ):
            return values[:count], vectors[:, :count]
        subspace = np.hstack([vectors, residuals, prev_vectors])
    raise ConvergenceError(f"the eigenvectors still move after {MAX_PRODUCTS} products")
