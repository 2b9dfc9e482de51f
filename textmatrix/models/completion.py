"""Matrix completion using low-rank factors and column offsets."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from textmatrix.cluster.scratch import create_local_df, materialize
from textmatrix.functions.arrow import from_matrix
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix import vectors
from textmatrix.operators.matrix.eigen import leading_eigenpairs
from textmatrix.operators.matrix.krylov import ConvergenceError

COLUMN_FACTORS_SCHEMA = "j long, offset double, vector array<double>"
MAX_PASSES = 200
# Convergence tolerances for the per-iteration change in each model variance, relative to that
# variance and to the data variance, respectively.
MIN_RELATIVE_GAIN, MIN_GAIN = 0.05, 1e-4
# Minimum noise variance as a fraction of the data variance. Keeps the linear systems nonsingular.
NOISE_FLOOR = 1e-9
# Minimum initial noise fraction, because EM barely updates the factors when noise is near zero.
INITIAL_NOISE = 0.01
# Noise follows Student's t distribution, whose heavy tails make the fit robust to outliers.
DEGREES_OF_FREEDOM = 3
REWEIGHTING_STEPS = 4


class LowRankModel(NamedTuple):
    """Models cell (i, j) as the column ``offset`` plus the dot product of the two ``vector``s."""

    rows: DataFrame
    columns: DataFrame


class _ColumnParams(NamedTuple):
    offsets: np.ndarray
    factors: np.ndarray
    noise: float

    def variances(self) -> np.ndarray:
        """Return the model variance along each factor direction, then the noise variance."""
        return (
            np.append(np.linalg.svd(self.factors, compute_uv=False) ** 2, 0)
            + self.noise
        )


def fit_low_rank(cells: DataFrame, rank: int = 8) -> LowRankModel:
    """Fit a low-rank model to deduplicated, materialized cells ``(i, j, v)``.

    A null ``v`` registers its row and column without adding an observation. Uses probabilistic PCA
    (Tipping and Bishop, 1999). Each task aggregates its own rows, so values are never grouped by
    column. Raises ``ConvergenceError`` if the fit does not converge.
    """
    columns = vectors.collect_column_indices(cells)
    spark = cells.sparkSession
    if not len(columns):
        empty_df = create_local_df(spark, "i long, vector array<double>")
        return LowRankModel(empty_df, create_local_df(spark, COLUMN_FACTORS_SCHEMA))

    rows = materialize(
        vectors.assemble_row_vectors(cells, columns, absent="NULL"), len(columns)
    )
    params, data_variance = _initialize_params(rows, len(columns), rank)
    for _ in range(MAX_PASSES):
        prev_variances, params = params.variances(), _em_step(
            rows, params, NOISE_FLOOR * data_variance
        )
        if np.allclose(
            params.variances(),
            prev_variances,
            MIN_RELATIVE_GAIN,
            MIN_GAIN * data_variance,
        ):
            break
    else:
        raise ConvergenceError(f"the variances still move after {MAX_PASSES} passes")
    column_data = {
        "j": columns,
        "offset": params.offsets,
        "vector": from_matrix(params.factors),
    }
    return LowRankModel(
        vectors.map_vectors(rows, lambda x: _posterior(x, params)[0]),
        create_local_df(spark, COLUMN_FACTORS_SCHEMA, column_data),
    )


def estimate_cells(model: LowRankModel, positions: DataFrame) -> DataFrame:
    """Add an ``estimate`` column with the model's prediction for each ``(i, j)`` position."""
    with_row_factors = attach(
        positions, model.rows.withColumnRenamed("vector", "left"), ["i"], "left"
    )
    dot_expr = "aggregate(zip_with(left, vector, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    return attach(with_row_factors, model.columns, ["j"], "left").selectExpr(
        *positions.columns, f"coalesce(offset, 0) + coalesce({dot_expr}, 0) AS estimate"
    )


def _initialize_params(
    rows: DataFrame, n_cols: int, rank: int
) -> tuple[_ColumnParams, float]:
    """Return initial parameters and the mean column variance.

    Factors are initialized from the leading eigenvectors of the observed cells' covariance matrix.
    """
    n_rows, counts, sums = vectors.sum_over_rows(
        rows,
        lambda x: (len(x), (~np.isnan(x)).sum(0), np.nansum(x, 0)),
        (),
        (n_cols,),
        (n_cols,),
    )
    means = sums / counts.clip(1)
    density = counts.clip(1) / n_rows

    def center_and_scale(x: np.ndarray) -> np.ndarray:
        return np.nan_to_num(x - means) / density

    (sum_squares,) = vectors.sum_over_rows(
        rows, lambda x: [np.square(center_and_scale(x)).sum(0)], (n_cols,)
    )

    def apply_covariance(block: np.ndarray) -> np.ndarray:
        (product,) = vectors.sum_over_rows(
            rows,
            lambda x: [center_and_scale(x).T @ (center_and_scale(x) @ block)],
            block.shape,
        )
        # Diagonal terms depend on only one observed cell, so undo the extra density scaling.
        return (product - (sum_squares * (1 - density))[:, None] * block) / n_rows

    variances, eigenvectors = leading_eigenpairs(
        apply_covariance, n_cols, rank, tolerance=0.05
    )
    variances = variances.clip(0)
    total_variance = sum_squares @ density / n_rows
    factors = np.zeros((n_cols, rank))
    factors[:, :n_cols] = eigenvectors * np.sqrt(variances)
    mean_variance = total_variance / n_cols or 1.0
    noise = (
        (total_variance - variances.sum()) / (n_cols - rank)
        if n_cols > rank
        else variances[-1]
    )
    return (
        _ColumnParams(means, factors, max(noise, INITIAL_NOISE * mean_variance)),
        mean_variance,
    )


def _posterior(
    x: np.ndarray, params: _ColumnParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the posterior mean and covariance of each row's factors, and its cell weights.

    Missing cells have weight 0. Outliers, such as double-counted cells, are downweighted by
    iteratively reweighted least squares.
    """
    n_cols, rank = params.factors.shape
    outer_products = np.einsum("jk,jl->jkl", params.factors, params.factors).reshape(
        n_cols, -1
    )
    targets = np.nan_to_num(x - params.offsets)
    weights = observed = ~np.isnan(x)
    for _ in range(REWEIGHTING_STEPS):
        precision = (weights @ outer_products).reshape(
            -1, rank, rank
        ) + params.noise * np.eye(rank)
        precision_inv = np.linalg.inv(precision)
        means = np.einsum(
            "ikl,il->ik", precision_inv, (weights * targets) @ params.factors
        )
        scaled_sq_error = np.square(targets - means @ params.factors.T) / params.noise
        scaled_sq_error += precision_inv.reshape(len(x), -1) @ outer_products.T
        weights = (
            observed * (DEGREES_OF_FREEDOM + 1) / (DEGREES_OF_FREEDOM + scaled_sq_error)
        )
    return means, params.noise * precision_inv, weights


def _em_step(rows: DataFrame, params: _ColumnParams, min_noise: float) -> _ColumnParams:
    """Run one EM iteration, regressing each column's observed cells on the expected row factors."""
    n_cols, rank = params.factors.shape

    def compute_sufficient_stats(x: np.ndarray):
        means, covariances, weights = _posterior(x, params)
        design = np.column_stack([means, np.ones(len(x))])
        second_moments = np.einsum("ik,il->ikl", design, design)
        second_moments[:, :rank, :rank] += covariances
        targets = np.nan_to_num(x - params.offsets)
        gram = weights.T @ second_moments.reshape(len(x), -1)
        rhs = (weights * targets).T @ design
        sum_squares = (weights * np.square(targets)).sum()
        return (
            gram,
            rhs,
            second_moments.sum(axis=0),
            sum_squares,
            np.count_nonzero(weights),
        )

    gram_shape = (rank + 1, rank + 1)
    gram, rhs, second_moments, sum_squares, n_observed = vectors.sum_over_rows(
        rows,
        compute_sufficient_stats,
        (n_cols, *gram_shape),
        (n_cols, rank + 1),
        gram_shape,
        (),
        (),
    )
    solution = np.einsum("jkl,jl->jk", np.linalg.pinv(gram, hermitian=True), rhs)
    noise = (sum_squares - (solution * rhs).sum()) / max(n_observed, 1)
    factors = solution[:, :rank]
    offsets = params.offsets + solution[:, rank]
    # Standard EM is slow to shrink unused factors. Parameter expansion (Liu, Rubin and Wu, 1998)
    # does it in one step by absorbing the row factors' mean and covariance into the columns.
    second_moments = second_moments / second_moments[rank, rank]
    mean = second_moments[rank, :rank]
    cov_cholesky = np.linalg.cholesky(
        second_moments[:rank, :rank] - np.outer(mean, mean)
    )
    return _ColumnParams(
        offsets + factors @ mean, factors @ cov_cholesky, max(noise, min_noise)
    )
