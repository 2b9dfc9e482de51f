"""Krylov subspace methods for linear systems and singular vectors of large sparse matrices.

Each matrix-vector product is a join and an aggregation, so the number of products dominates the
cost at scale. Each cycle therefore keeps the full Krylov basis r, Mr, M^2 r, ... and takes the
optimal linear combination instead of only the last vector. Computing the weights needs only the
inner products of the basis vectors, a matrix of a few hundred values.

Matrices have one row ``(i, j, v)`` per cell and vectors one row ``(i, v)`` per index.
"""

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from textmatrix.cluster.scratch import (
    IterationScratch,
    materialize,
    ensure_materialized,
)
from textmatrix.functions.arrow import from_matrix, to_matrix
from textmatrix.functions.numeric import uniform_hash
from textmatrix.operators.grouping import grand_total, sum_by_key
from textmatrix.operators.joins import attach, repeated_attach
from textmatrix.operators.matrix.cells import indices, transpose

MAX_CYCLES = 200
# Above this many partitions, R factors are merged on the executors before being collected.
MAX_COLLECTED_FACTORS = 64

Operator = Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver fails to converge. Partial results are never returned."""


def compute_pagerank(
    a: DataFrame, damping: float = 0.85, tolerance: float = 5e-7
) -> DataFrame:
    """Compute weighted PageRank ``(i, score)``, using the positive cells of A as edges.

    The random walk follows an edge, chosen by weight, with probability ``damping``. Otherwise, and
    always at dangling nodes, it teleports. Teleportation is uniform, so the scores are proportional
    to the solution of x = 1 + damping * P^T x. ``tolerance`` bounds each entry's relative error.
    """
    edges = ensure_materialized(a.filter("v > 0"))
    ones = materialize(indices(edges).withColumn("v", lit(1.0)))
    with multiplying_by(transpose(_normalize_rows(edges, damping))) as matvec:
        ranks = solve_fixed_point(matvec, ones, tolerance, depth=13)
    return ranks.select("i", (col("v") / grand_total(ranks, "sum(v)")).alias("score"))


def solve_damped_average(
    a: DataFrame, b: DataFrame, damping: float = 0.5, tolerance: float = 5e-6
) -> DataFrame:
    """Return ``(i, b, x)`` solving x = b + damping * Px, where P is A with L1-normalized rows."""
    a = ensure_materialized(a)
    b = ensure_materialized(b)
    with multiplying_by(_normalize_rows(a, damping)) as matvec:
        x = solve_fixed_point(matvec, b, tolerance, depth=6)
    combined = (
        indices(a)
        .selectExpr("i", "0D AS b", "0D AS x")
        .union(b.selectExpr("i", "v", "0D"))
        .union(x.selectExpr("i", "0D", "v"))
    )
    return sum_by_key(combined, ["i"], "b", "x")


def solve_fixed_point(
    operator: Operator, b: DataFrame, tolerance: float, depth: int, stride: int = 3
) -> DataFrame:
    """Solve x = b + Mx for a linear contraction M and return the materialized solution.

    Converges when every residual entry is within ``tolerance`` * max|b|. Only every ``stride``-th
    product is materialized: with s = ``stride``, this solves y = b + M^s y and then computes
    x = y + My + ... + M^(s-1) y, which has the same residual.
    """

    def apply_power(x: DataFrame) -> DataFrame:
        for _ in range(stride):
            x = operator(x)
        return x

    x = y = materialize(_solve_gmres(apply_power, b, tolerance, depth))
    for _ in range(stride - 1):
        x = sum_by_key(y.union(operator(x)), ["i"], "v")
    return ensure_materialized(x)


def leading_singular_vectors(
    a: DataFrame, tolerance: float = 5e-4, depth: int = 6
) -> DataFrame:
    """Compute A's largest singular value and its left and right unit singular vectors.

    Returns ``(axis, idx, weight, sigma)``. Residuals are within ``tolerance`` * sigma, and the sign
    is chosen so that the ``column`` weights have a non-negative sum.
    """
    a = ensure_materialized(a)
    scale = _max_abs_value(a)
    rows = a.select("i").distinct()
    columns = transpose(a).select("i").distinct()
    if scale == 0:
        sigma, left, right = 0.0, *(
            side.withColumn("v", lit(1.0)) for side in (rows, columns)
        )
    else:
        scaled = a.withColumn("v", col("v") / scale)
        start = materialize(columns.withColumn("v", 0.5 + uniform_hash("i")))
        with multiplying_by(scaled) as matvec, multiplying_by(
            transpose(scaled)
        ) as rmatvec:
            eigenvalue, right = _leading_eigenpair(
                lambda x: rmatvec(matvec(x)), start, tolerance, depth
            )
            sigma, left = scale * eigenvalue**0.5, materialize(matvec(right))
    sign = when(grand_total(right, "sum(v)") < 0, -1).otherwise(1)

    def normalize(axis: str, vector: DataFrame) -> DataFrame:
        weight = sign * col("v") / grand_total(vector, "sqrt(sum(v * v))")
        return vector.select(lit(axis), "i", weight, lit(sigma))

    return (
        normalize("row", left)
        .union(normalize("column", right))
        .toDF("axis", "idx", "weight", "sigma")
    )


def _solve_gmres(
    operator: Operator, b: DataFrame, tolerance: float, depth: int
) -> DataFrame:
    """Run restarted GMRES (Saad and Schultz, 1986) with up to ``depth`` vectors per cycle.

    If GMRES stalls, fall back to fixed-point iteration, which converges for any contraction.
    """
    error = _max_abs_value(b)
    threshold = tolerance * error
    residual = b
    solution = b.withColumn("v", lit(0.0))
    n_steps = depth
    stalled = False
    scratch = IterationScratch(b.sparkSession)
    for _ in range(MAX_CYCLES):
        if error <= threshold:
            return solution
        with scratch.next():
            basis, r = _build_krylov_basis(operator, residual, n_steps)
            solution = ensure_materialized(solution)
        weights = np.ones(n_steps)
        if not stalled:
            # Adding basis vector v[k] to x subtracts v[k] - v[k + 1] from the residual.
            residual_deltas = r[:, :-1] - r[:, 1:]
            directions, coefficients = _orthonormalize(residual_deltas, 1e-12)
            weights += coefficients @ (directions.T @ r[:, -1])
            residual_norm = np.linalg.norm(r[:, 0] - residual_deltas @ weights)
            stalled = n_steps == depth and residual_norm > 0.99 * abs(r[0, 0])
        solution = sum_by_key(
            solution.union(_linear_combination(basis, weights)), ["i"], "v"
        )
        residual = _linear_combination(
            basis, np.append(1, weights) - np.append(weights, 0)
        )
        prev_error = error
        error = _max_abs_value(residual)
        # Try a half-length cycle if the current convergence rate suggests it will be enough.
        nearly_converged = (
            n_steps == depth and error * (error / prev_error) ** 0.5 <= threshold
        )
        n_steps = (depth + 1) // 2 if nearly_converged else depth
    raise ConvergenceError(f"the residual is still {error} after {MAX_CYCLES} cycles")


def _leading_eigenpair(
    operator: Operator, vector: DataFrame, tolerance: float, depth: int
) -> tuple[float, DataFrame]:
    """Find the top eigenpair of a symmetric positive semidefinite operator.

    Uses restarted Rayleigh-Ritz.
    """
    scratch = IterationScratch(vector.sparkSession)
    for _ in range(MAX_CYCLES):
        with scratch.next():
            basis, r = _build_krylov_basis(operator, vector, depth)
        directions, coefficients = _orthonormalize(r[:, :-1], 1e-9)
        projected = directions.T @ r[:, 1:] @ coefficients
        eigenvalues, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
        eigenvalue = float(eigenvalues[-1])
        weights = coefficients @ eigenvectors[:, -1]
        vector = _linear_combination(basis, weights)
        if (
            np.linalg.norm((r[:, 1:] - eigenvalue * r[:, :-1]) @ weights)
            <= tolerance * eigenvalue
        ):
            return eigenvalue, vector
    raise ConvergenceError(
        f"no eigenvector within {tolerance} after {MAX_CYCLES} cycles"
    )


def _normalize_rows(a: DataFrame, target_norm: float) -> DataFrame:
    """Scale each non-zero row of A to an L1 norm of ``target_norm``."""
    row_sums = a.filter("v != 0").groupBy("i").agg(F.sum(F.abs("v")).alias("row_sum"))
    return attach(a, row_sums, ["i"]).select(
        "i", "j", (target_norm * expr("v / row_sum")).alias("v")
    )


@contextmanager
def multiplying_by(matrix: DataFrame) -> Iterator[Operator]:
    """Yield a matrix-vector product function, partitioning the matrix once for all calls."""
    with repeated_attach(matrix, ["j"]) as join:

        def matvec(x: DataFrame) -> DataFrame:
            terms = join(x.selectExpr("i AS j", "v AS x"))
            return terms.groupBy("i").agg(expr("sum(v * x) AS v"))

        yield matvec


def _build_krylov_basis(
    operator: Operator, start: DataFrame, depth: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the Krylov basis as ``(i, vector)`` rows and the R factor of its QR decomposition.

    The basis columns are start, M * start, ...; the columns of R preserve their norms and angles.
    """
    krylov_vectors = [start]
    for _ in range(depth):
        krylov_vectors.append(materialize(operator(krylov_vectors[-1])))
    stacked = functools.reduce(
        DataFrame.union,
        [x.selectExpr("i", "v", f"{k} AS k") for k, x in enumerate(krylov_vectors)],
    )
    pivot_exprs = ", ".join(f"sum(if(k = {k}, v, 0))" for k in range(depth + 1))
    basis = materialize(
        stacked.groupBy("i").agg(expr(f"array({pivot_exprs}) AS vector"))
    )

    def factorize_partition(batches):
        r = np.zeros((depth + 1, depth + 1))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, to_matrix(batch["vector"])]), mode="r")
        yield pa.record_batch({"vector": from_matrix(r)})

    factors = basis.select("vector").mapInArrow(
        factorize_partition, "vector array<double>"
    )
    if basis.rdd.getNumPartitions() > MAX_COLLECTED_FACTORS:
        repartitioned = factors.repartition(MAX_COLLECTED_FACTORS, "vector")
        factors = repartitioned.mapInArrow(factorize_partition, factors.schema)
    return basis, np.linalg.qr(to_matrix(factors.toArrow()["vector"]), mode="r")


def _orthonormalize(
    columns: np.ndarray, cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal directions and coefficients with ``directions = columns @ coefficients``.

    Directions with a relative singular value of at most ``cutoff`` are dropped as rounding noise.
    """
    norms = np.linalg.norm(columns, axis=0)
    norms[norms == 0] = 1
    u, s, vt = np.linalg.svd(columns / norms, full_matrices=False)
    is_significant = s > cutoff * s[0]
    return (
        u[:, is_significant],
        vt[is_significant].T / s[is_significant] / norms[:, None],
    )


def _linear_combination(basis: DataFrame, weights: np.ndarray) -> DataFrame:
    terms = " + ".join(
        f"vector[{k}] * {weight!r}D" for k, weight in enumerate(weights.tolist())
    )
    return basis.selectExpr("i", f"{terms} AS v")


def _max_abs_value(df: DataFrame) -> float:
    return df.selectExpr("max(abs(v))").first()[0] or 0.0
