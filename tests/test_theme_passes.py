"""Tests that theme model iterations write no tables and partitioning does not affect the fit."""

from unittest import mock

import numpy as np

from tests.comparison import rows
from tests.test_indexed_search import make_topic_counts
from textmatrix.cluster import scratch
from textmatrix.cluster.scratch import create_local_df, materialize
from textmatrix.models import themes
from textmatrix.operators.matrix import resident


def iter_reference_mixtures(counts, initial_mixtures):
    expected_counts = counts.T @ initial_mixtures
    prev_log_likelihood = -np.inf
    file_ids, word_ids = np.nonzero(counts)
    while True:
        weights = (expected_counts + themes.SMOOTHING) / (
            expected_counts + themes.SMOOTHING
        ).sum(axis=0)
        mixtures = themes._fit_mixtures(
            weights[word_ids], counts[file_ids, word_ids], np.bincount(file_ids)
        )
        word_probs = mixtures @ weights.T
        log_likelihood = (counts * np.log(word_probs)).sum()
        if log_likelihood - prev_log_likelihood <= 1e-3 * abs(log_likelihood):
            return mixtures
        expected_counts = weights * ((counts / word_probs).T @ mixtures)
        prev_log_likelihood = log_likelihood


def test_partitioned_fit_writes_no_intermediate_tables_and_matches_dense_fit(
    spark, monkeypatch
):
    counts = make_topic_counts(60, n_words=80)
    initial_mixtures = np.eye(3)[np.arange(60) % 3]
    counts = counts[:, counts.any(axis=0)]
    file_ids, word_ids = np.nonzero(counts)
    cells = {
        "file_id": file_ids,
        "word": word_ids.astype(str),
        "cnt": counts[file_ids, word_ids],
    }
    counts_df = materialize(
        create_local_df(spark, "file_id long, word string, cnt long", cells)
    )
    clusters = {"file_id": range(60), "vector": [*initial_mixtures]}
    clusters = create_local_df(spark, "file_id long, vector array<double>", clusters)
    monkeypatch.setattr(themes, "_clusters", lambda *_: clusters)
    monkeypatch.setattr(resident, "MAX_PART_CELLS", len(file_ids) // 2 - 1)

    with mock.patch.object(
        scratch, "write_table", wraps=scratch.write_table
    ) as write_spy:
        model = themes.fit_themes(counts_df, n_themes=3)
    assert write_spy.call_count == len(model)
    actual = [mixture for _, _, mixture in rows(model.files)]
    np.testing.assert_allclose(
        actual, iter_reference_mixtures(counts, initial_mixtures), atol=1e-9
    )
