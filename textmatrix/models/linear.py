"""Ridge regression and PCA for a tall matrix X, given as raw cells.

Missing cells are treated as 0. Both methods use the scatter matrix of X's columns. For a narrow X
it is a small local array; otherwise it is stored and processed on the cluster.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from textmatrix.cluster.scratch import create_local_df, materialize
from textmatrix.functions.arrow import from_matrix, to_matrix
from textmatrix.functions.matrix_text import TAG_A, TAG_B
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix import vectors
from textmatrix.operators.matrix.cells import sum_duplicate_cells, filter_valid_cells
from textmatrix.operators.matrix.division import solve_pairs
from textmatrix.operators.matrix.eigen import leading_eigenpairs
from textmatrix.operators.matrix.gram import compute_moments, shift_columns

WEIGHTS_SCHEMA = "j long, weight double"
FIT_SCHEMA = f"{WEIGHTS_SCHEMA}, intercept double, rmse double, n_rows long"
LOADINGS_SCHEMA = "component int, j long, loading double, variance double"
COORDINATES_SCHEMA = "i long, vector array<double>"
# Loadings equal to this many decimals are treated as tied when normalizing a component's sign.
SIGN_DECIMALS = 12


class PcaResult(NamedTuple):
    """Principal component loadings and the projected coordinates of each row."""

    loadings: DataFrame
    coordinates: DataFrame


def least_squares(x: DataFrame, y: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression and return ``(j, weight, intercept, rmse, n_rows)``.

    Minimizes ``||y - c - Xw||^2 + penalty * ||w||^2`` over the rows present in both X and the
    vector y. Returns an empty DataFrame if there are no such rows.
    """
    x = filter_valid_cells(x)
    y = sum_duplicate_cells(y)
    columns = vectors.collect_columns_if_narrow(x)
    result = (
        _fit_narrow(x, y, columns, penalty) if columns else _fit_wide(x, y, penalty)
    )
    if result is None:
        return create_local_df(x.sparkSession, FIT_SCHEMA)
    weights, intercept, rmse, n_rows = result
    return weights.withColumns(
        {
            "intercept": lit(intercept),
            "rmse": lit(rmse),
            "n_rows": lit(n_rows).cast("long"),
        }
    )


def principal_components(x: DataFrame, n_components: int = 4) -> PcaResult:
    """Compute the top ``n_components`` principal components.

    Components are numbered from 1, and the largest-magnitude loading of each is positive. The
    result is empty if X has fewer than two rows.
    """
    x = filter_valid_cells(x)
    columns = vectors.collect_columns_if_narrow(x)
    result = (
        _pca_narrow(x, columns, n_components) if columns else _pca_wide(x, n_components)
    )
    return result or PcaResult(
        *(
            create_local_df(x.sparkSession, schema)
            for schema in (LOADINGS_SCHEMA, COORDINATES_SCHEMA)
        )
    )


def _fit_narrow(
    x: DataFrame, y: DataFrame, columns: pa.Array, penalty: float
) -> tuple[DataFrame, float, float, int] | None:
    labelled = vectors.assemble_row_vectors(x, columns).join(y, "i")
    rows = materialize(labelled.selectExpr("array_append(vector, v) AS vector"))
    moments = compute_moments(rows)
    if moments is None:
        return None
    normal_matrix = moments.scatter[:-1, :-1] + penalty * np.eye(len(columns))
    weights = np.linalg.solve(normal_matrix, moments.scatter[:-1, -1])
    intercept = float(moments.mean[-1] - moments.mean[:-1] @ weights)
    # Compute the error from residuals: the moments suffer catastrophic cancellation on a close fit.
    (squared_error,) = vectors.sum_over_rows(
        rows,
        lambda xy: [np.square(xy[:, -1] - intercept - xy[:, :-1] @ weights).sum()],
        (),
    )
    weights_df = create_local_df(
        x.sparkSession, WEIGHTS_SCHEMA, {"j": columns, "weight": weights}
    )
    return (
        weights_df,
        intercept,
        float(np.sqrt(squared_error / moments.n_rows)),
        moments.n_rows,
    )


def _fit_wide(
    x: DataFrame, y: DataFrame, penalty: float
) -> tuple[DataFrame, float, float, int] | None:
    y = materialize(y.join(x.select("i").distinct(), "i", "semi"))
    if y.isEmpty():
        return None
    # Append y as an extra column that sorts after the features.
    labels = y.selectExpr("i", "struct(true AS is_label, 0L AS j) AS j", "v")
    features = attach(x, y.select("i"), ["i"], "semi")
    xy = shift_columns(
        labels.union(features.selectExpr("i", "struct(false AS is_label, j)", "v"))
    )
    solution = _solve_normal_equations(xy.scatter(), xy.width - 1, penalty)
    coefficients = materialize(
        attach(xy.columns, solution, ["column"], "left").selectExpr(
            "j.*", "column", "shift", "if(j.is_label, 1, -weight) AS factor"
        )
    )
    residuals = attach(xy.cells, coefficients, ["column"]).selectExpr(
        "row", "v * factor AS v"
    )
    residuals = sum_by_key(residuals.union(xy.rows.selectExpr("row", "0D")), ["row"])
    mean_residual, rmse = residuals.selectExpr("avg(v)", "stddev_pop(v)").first()
    intercept = (
        mean_residual + coefficients.selectExpr("sum(shift * factor)").first()[0]
    )
    weights = coefficients.filter("NOT is_label").selectExpr("j", "-factor AS weight")
    return (
        sum_by_key(weights.union(x.selectExpr("j", "0D")), ["j"]),
        intercept,
        rmse,
        xy.n_rows,
    )


def _solve_normal_equations(
    scatter: DataFrame, n_features: int, penalty: float
) -> DataFrame:
    """Solve for ``(column, weight)`` given the scatter matrix of X's columns followed by y."""
    system = scatter.filter(f"i < {n_features}").selectExpr(
        "0L AS pair_id",
        f"if(j < {n_features}, {TAG_A}, {TAG_B}) AS tag",
        "i",
        f"j % {n_features} AS j",
        f"v + if(i = j, {penalty!r}D, 0) AS v",
    )
    shape = {"pair_id": [0], "m": [n_features], "n": [n_features], "p": [1]}
    pair = create_local_df(
        scatter.sparkSession, "pair_id long, m long, n long, p long", shape
    )
    weights, unsolved = solve_pairs(system, pair, max_condition=np.inf)
    if not unsolved.isEmpty():
        raise np.linalg.LinAlgError("Singular matrix")
    return weights.selectExpr("i AS column", "v AS weight")


def _pca_narrow(x: DataFrame, columns: pa.Array, n_components: int) -> PcaResult | None:
    rows = materialize(vectors.assemble_row_vectors(x, columns))
    moments = compute_moments(rows)
    if moments is None or moments.n_rows < 2:
        return None
    variances, components = np.linalg.eigh(moments.scatter / (moments.n_rows - 1))
    variances, components, mean = (
        variances[::-1][:n_components],
        _normalize_signs(components[:, ::-1][:, :n_components]),
        moments.mean,
    )
    return PcaResult(
        create_local_df(
            x.sparkSession, LOADINGS_SCHEMA, _loadings(columns, variances, components)
        ),
        vectors.map_vectors(rows, lambda batch: (batch - mean) @ components),
    )


def _pca_wide(x: DataFrame, n_components: int) -> PcaResult | None:
    columns = vectors.collect_column_indices(x)
    spark = x.sparkSession
    if not len(columns) or (x := shift_columns(x)).n_rows < 2:
        return None
    scatter_rows = (
        x.scatter()
        .groupBy("i")
        .agg(expr("sort_array(collect_list(struct(j, v))).v vector"))
    )
    scatter = materialize(scatter_rows, x.width)

    def apply_covariance(block: np.ndarray) -> np.ndarray:
        product = (
            vectors.map_vectors(scatter, lambda batch: batch @ block)
            .toArrow()
            .sort_by("i")
        )
        return to_matrix(product["vector"]) / (x.n_rows - 1)

    variances, components = leading_eigenpairs(apply_covariance, x.width, n_components)
    components = _normalize_signs(components)
    projected_mean = (
        x.totals.toArrow().sort_by("column")["total"].to_numpy() / x.n_rows @ components
    )
    column_loadings = {"column": np.arange(x.width), "vector": from_matrix(components)}
    terms = attach(
        x.cells.union(x.rows.selectExpr("row", "0L", "0D")),
        create_local_df(spark, "column long, vector array<double>", column_loadings),
        ["column"],
    )
    projected_rows = attach(
        vectors.weighted_sums(terms, "row", len(variances)), x.rows, ["row"]
    )
    return PcaResult(
        create_local_df(
            spark, LOADINGS_SCHEMA, _loadings(columns, variances, components)
        ),
        vectors.map_vectors(
            projected_rows.select("i", "vector"), lambda batch: batch - projected_mean
        ),
    )


def _normalize_signs(components: np.ndarray) -> np.ndarray:
    max_abs_idx = np.abs(components).round(SIGN_DECIMALS).argmax(axis=0)
    return components * np.sign(components[max_abs_idx, np.arange(components.shape[1])])


def _loadings(columns: pa.Array, variances: np.ndarray, components: np.ndarray) -> dict:
    column_idx, component_idx = np.indices(components.shape).reshape(2, -1)
    return {
        "component": component_idx + 1,
        "j": columns.take(column_idx),
        "loading": components.ravel(),
        "variance": variances.clip(0)[component_idx],
    }
