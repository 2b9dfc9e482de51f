"""Tests at and just above the column limit for collecting a scatter matrix to the driver."""

import numpy as np
import pytest

from tests.brute_force import to_cells
from tests.conditions import settings
from textmatrix.cluster.scratch import materialize
from textmatrix.models import completion, linear
from textmatrix.operators.matrix.gram import column_products
from textmatrix.operators.matrix.vectors import MAX_COLUMNS

pytestmark = pytest.mark.parametrize("width", [MAX_COLUMNS, MAX_COLUMNS + 1])


@pytest.fixture
def store_cells(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield lambda matrix: materialize(to_cells(spark, matrix))


def noise(*shape):
    return np.random.default_rng(shape).normal(size=shape)


def test_covariance_is_numerically_stable_with_large_means(store_cells, width):
    x = 1e8 + noise(20, width)
    x[:, 3], x[5:, 4] = 1e8 + 0.1, np.nan
    actual = column_products(store_cells(x)).where("j_b < 40").toPandas()
    expected = np.cov((np.nan_to_num(x) - x[0])[:, :40].T)
    np.testing.assert_allclose(
        actual.covariance, expected[actual.j_a, actual.j_b], 1e-9, 1e-9
    )
    assert list(actual.correlation.isna()) == list(
        (actual.j_a == 3) | (actual.j_b == 3)
    )


def test_pca_returns_four_components_for_rank_two_matrix(store_cells, width):
    x = 1e8 + (noise(20, 2) * [50, 5]).round() @ (4 * noise(2, width)).round()
    actual = linear.principal_components(store_cells(x)).loadings.toPandas()
    actual = actual.pivot(index="j", columns="component")
    axes = actual.loading.to_numpy()
    variances = actual.variance.iloc[0]
    covariance = np.cov(x.T)
    np.testing.assert_allclose(
        variances, np.linalg.eigvalsh(covariance)[:-5:-1], atol=1e-5
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(
        covariance @ axes, axes * variances.to_numpy(), atol=1e-5
    )


def test_regression_on_unevenly_scaled_columns(store_cells, width):
    x = noise(100, width) * np.geomspace(1e-3, 1e3, width)
    y = noise(100, 1)
    x[:, 7] += 1e8
    actual = linear.least_squares(store_cells(x), store_cells(y).drop("j")).toPandas()
    centred = x - x.mean(axis=0)
    weights = centred.T @ np.linalg.solve(
        centred @ centred.T + np.eye(100), y[:, 0] - y.mean()
    )
    np.testing.assert_allclose(actual.sort_values("j").weight, weights, atol=1e-9)
    residuals = y[:, 0] - x @ actual.sort_values("j").weight.to_numpy()
    np.testing.assert_allclose(actual.intercept, residuals.mean(), atol=1e-8)
    np.testing.assert_allclose(actual.rmse, residuals.std(), atol=1e-9)


def test_matrix_completion_downweights_outliers(store_cells, width):
    ground_truth = 5 + noise(40, 2) @ noise(2, width)
    draws = noise(width, 40).T
    observed = np.where(
        draws < -1.3,
        np.nan,
        ground_truth + 0.05 * noise(40, width) + 20 * (draws > 2.5),
    )
    model = completion.fit_low_rank(store_cells(observed), rank=2)
    estimates = completion.estimate_cells(
        model, store_cells(np.where(np.isnan(observed), ground_truth, np.nan))
    )
    assert estimates.selectExpr("sqrt(avg(pow(estimate - v, 2)))").first()[0] < 0.1
