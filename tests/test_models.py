"""Tests for the fitted models against dense NumPy reference results and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests import brute_force
from tests.brute_force import to_cells
from tests.comparison import rows
from tests.conditions import settings
from textmatrix.jobs import training
from textmatrix.models import linear
from textmatrix.models.svd import truncated_svd
from textmatrix.models.word_vectors import fit_word_vectors, related_words
from textmatrix.operators.matrix.krylov import ConvergenceError
from textmatrix.operators.matrix.tall import tall_product
from textmatrix.sources.reports import read_report


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check_components(components, x):
    variances, axes = np.linalg.eigh(np.cov(x.T))
    variances = variances[::-1][:4]
    axes = axes[:, ::-1][:, :4]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])
    actual = components.loadings.toPandas().pivot(index="j", columns="component")
    np.testing.assert_allclose(actual.loading, axes, atol=1e-6)
    np.testing.assert_allclose(actual.variance.iloc[0], variances)
    coordinates = [vector for _, vector in rows(components.coordinates)]
    np.testing.assert_allclose(coordinates, (x - x.mean(axis=0)) @ axes, atol=1e-5)


def low_rank_matrix(n_rows, n_columns, rank):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=(n_rows, rank)) @ rng.normal(size=(rank, n_columns))
    return 5 + signal + 0.05 * rng.normal(size=signal.shape)


def test_principal_components(spark, data_dir):
    x = brute_force.cells(data_dir, "tall_cells").unstack().fillna(0).to_numpy()
    cells = spark.read.parquet(f"{data_dir}/tall_cells.parquet")
    check_components(linear.principal_components(cells), x)


def test_principal_components_with_iterative_solver(spark, as_if_wide):
    x = low_rank_matrix(50, 30, rank=5)
    check_components(linear.principal_components(to_cells(spark, x)), x)


def test_principal_components_of_narrow_matrix_with_large_mean_and_of_single_row(spark):
    x = 1e9 + low_rank_matrix(20, 2, rank=2)
    check_components(linear.principal_components(to_cells(spark, x)), x)
    assert linear.principal_components(to_cells(spark, x[:1])).loadings.isEmpty()


def test_tall_product_with_rows_spanning_multiple_column_blocks(spark):
    x = low_rank_matrix(4, 70, rank=3)
    w = low_rank_matrix(70, 2, rank=2)
    x[1, 32:64] = x[2, :40] = np.nan
    actual = [
        v for _, _, v in rows(tall_product(to_cells(spark, x), to_cells(spark, w)))
    ]
    np.testing.assert_allclose(actual, (np.nan_to_num(x) @ w).ravel())


def test_matrix_completion_does_not_leak_holdout_values(spark, tmp_path):
    x = low_rank_matrix(60, 20, rank=2)
    is_holdout = expr("(i + j) % 10 = 0")
    perturbed = np.where(np.indices(x.shape).sum(axis=0) % 10 == 0, 99, x)
    first, second = (
        rows(
            training.complete_matrix(
                to_cells(spark, values), is_holdout, str(tmp_path / name)
            )
        )
        for name, values in (("first", x), ("second", perturbed))
    )
    np.testing.assert_allclose(first, second)
    assert read_report(spark, str(tmp_path / "first"))["rmse"] < 0.2
    assert spark.read.parquet(f"{tmp_path}/first/rows").count() == 60
    assert spark.read.parquet(f"{tmp_path}/first/columns").count() == 20


def test_matrix_completion_on_square_matrix(spark, tmp_path):
    x = to_cells(spark, low_rank_matrix(40, 40, rank=2))
    output_dir = str(tmp_path / "out")
    training.complete_matrix(x, expr("(i + j) % 10 = 0"), output_dir)
    assert read_report(spark, output_dir)["rmse"] < 0.2


def test_svd_factors_beyond_matrix_rank_are_zero(spark):
    x = np.outer([1, 2, 3, 4], [1, 0, 2]) + np.outer([1, -1, 0, 0], [0, 1, 1])
    factors = truncated_svd(to_cells(spark, x), rank=4)
    left, right = (
        np.array([vector for _, vector in rows(factor)]) for factor in factors[:2]
    )
    np.testing.assert_allclose(left.T @ left, np.diag([1, 1, 0, 0]), atol=1e-9)
    np.testing.assert_allclose(left @ right.T, x, atol=1e-9)


@pytest.mark.parametrize(("topics", "expected"), [("qpq", "q"), ([None] * 3, None)])
def test_unseen_words_fall_back_to_majority_topic_or_null(
    spark, tmp_path, topics, expected
):
    labelled = [(k, "known", topic) for k, topic in enumerate(topics)]
    files = spark.createDataFrame(
        [*labelled, (9, "unheard", None)], "file_id long, text string, topic string"
    )
    predictions = training.train_topic_classifier(
        files, lit(False), str(tmp_path / "out")
    )
    assert rows(predictions)[-1] == (9, expected)


def test_words_with_shared_context_are_related(spark):
    rng = np.random.default_rng(0)
    lines = [
        " ".join(f"{group}{k}" for k in rng.integers(8, size=10))
        for group in "abcd" * 100
    ]
    files = spark.createDataFrame(
        [("\n".join([*lines, "a1 a9 a2 a3", "alone"]),)], "text string"
    )
    vectors = fit_word_vectors(files)
    norms = {word: np.linalg.norm(vector) for word, vector in vectors.collect()}
    assert norms.pop("alone") == 0 and list(norms.values()) == pytest.approx([1] * 33)
    related = related_words(vectors).collect()
    assert len(related) == 33 * 5
    assert all(
        row.word[0] == row.related[0] and row.word != row.related for row in related
    )


def test_full_recall_returns_exact_nearest_neighbours_for_large_vocabulary(spark):
    x = np.random.default_rng(0).normal(size=(20_000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        [(str(k), vector) for k, vector in enumerate(x.tolist())],
        "word string, vector array<double>",
    )
    actual = (
        related_words(vectors, recall=1)
        .toPandas()
        .astype({"word": int, "related": int})
    )
    related = actual.sort_values(["word", "pos"]).related.to_numpy().reshape(len(x), 5)
    np.testing.assert_array_equal(related[::100], np.argsort(-x[::100] @ x.T)[:, 1:6])


def test_approximate_nearest_neighbours_are_accurate_and_independent_of_partitioning(
    spark,
):
    x = np.random.default_rng(0).normal(size=(3000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        [(str(k), vector) for k, vector in enumerate(x.tolist())],
        "word string, vector array<double>",
    )
    actual = rows(related_words(vectors))
    assert (
        0.97
        <= sum(row[-1] for row in actual) / np.sort(x @ x.T)[:, -6:-1].sum()
        <= 1 + 1e-9
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "99",
    }
    with settings(spark, conf_overrides):
        assert rows(related_words(vectors.repartition(5))) == actual
