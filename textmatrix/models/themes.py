"""Topic modelling by non-negative factorization of the file-by-word count matrix.

Models each file as a mixture of themes (topics) using probabilistic latent semantic analysis
(Hofmann, 1999). Random initialization needs dozens of iterations and often merges two themes, so
the model is initialized by clustering the files' singular vectors. Both factors are DataFrames,
and the full vocabulary is used.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from textmatrix.cluster.scratch import create_local_df
from textmatrix.models.clustering import fit_centroids, one_hot_assignments
from textmatrix.models.svd import truncated_svd
from textmatrix.operators.matrix.krylov import ConvergenceError
from textmatrix.operators.matrix.resident import (
    COLUMNS,
    ROWS,
    MatrixPartition,
    resident_matrix,
)
from textmatrix.operators.matrix.vectors import map_vectors
from textmatrix.operators.text.weights import unit_rows

# Pseudocount added to every word in every theme to avoid zero probabilities.
SMOOTHING = 0.1
# A file's mixture has converged once every proportion changes by less than this in one iteration.
SHARE_TOLERANCE = 1e-3
MAX_PASSES = 200
# Approximate number of (file, word) entries in each batch of files.
WORDS_PER_STEP = 1 << 15


class Themes(NamedTuple):
    """The fitted file-theme and theme-word distributions."""

    files: (
        DataFrame  # (file_id, theme, shares); theme is the index of the largest share
    )
    words: DataFrame  # (theme, word, weight); the weights of a theme sum to 1


def fit_themes(
    counts: DataFrame, n_themes: int = 8, min_gain: float = 1e-3, seed: int = 0
) -> Themes:
    """Fit themes to materialized ``(file_id, word, cnt)`` counts using EM.

    Stops when the relative improvement in log-likelihood is at most ``min_gain``. Raises
    ``ConvergenceError`` if the fit does not converge.
    """
    if counts.isEmpty():
        return Themes(
            create_local_df(
                counts.sparkSession, "file_id long, theme int, shares array<double>"
            ),
            create_local_df(
                counts.sparkSession, "theme int, word string, weight double"
            ),
        )
    clusters = _clusters(counts, n_themes, seed)
    prev_log_likelihood = None
    cells = counts.selectExpr("file_id AS i", "word AS j", "cnt AS v")
    # Rows are safe to keep whole: each holds one file's distinct words, from a single row of text.
    with resident_matrix(cells, whole_rows=True) as matrix:
        sums = matrix.times(matrix.load(ROWS, clusters))
        for _ in range(MAX_PASSES):
            totals = sums.total(lambda x: (x + SMOOTHING).sum(axis=0))
            file_stats, expected_counts = matrix.apply(
                partial(_e_step, totals), sums, [ROWS, COLUMNS]
            )
            log_likelihood = file_stats.total(lambda x: x[:, -1].sum())
            if (
                prev_log_likelihood is not None
                and log_likelihood - prev_log_likelihood
                <= min_gain * abs(log_likelihood)
            ):
                mixtures = matrix.table(file_stats, lambda x: x[:, :-1]).toDF(
                    "file_id", "shares"
                )
                weights = matrix.table(sums, partial(_word_weights, totals)).toDF(
                    "word", "vector"
                )
                return _as_themes(mixtures, weights)
            sums, prev_log_likelihood = expected_counts, log_likelihood
    raise ConvergenceError(f"the themes still improve after {MAX_PASSES} passes")


def _as_themes(mixtures: DataFrame, weights: DataFrame) -> Themes:
    files = mixtures.selectExpr(
        "file_id",
        "int(array_position(shares, array_max(shares)) - 1) AS theme",
        "shares",
    )
    words = weights.selectExpr("word", "posexplode(vector) AS (theme, weight)")
    return Themes(files, words.select("theme", "word", "weight"))


def _clusters(counts: DataFrame, n_themes: int, seed: int) -> DataFrame:
    """Return each file's one-hot cluster assignment as ``(file_id, vector)``."""
    cells = unit_rows(counts).selectExpr("file_id AS i", "word AS j", "weight AS v")
    # Request an extra component, because the first captures the words common to all themes.
    coordinates = truncated_svd(cells, n_themes + 1, seed=seed).left
    centroids = fit_centroids(coordinates, n_themes, seed=seed)
    return map_vectors(coordinates, lambda x: one_hot_assignments(x, centroids)).toDF(
        "file_id", "vector"
    )


def _word_weights(totals: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Compute P(word | theme) from the word-theme counts and the smoothed theme totals."""
    return (sums + SMOOTHING) / totals


def _e_step(
    totals: np.ndarray, part: MatrixPartition, sums: np.ndarray
) -> list[np.ndarray]:
    """Fit each file's theme mixture and allocate its word counts to the themes.

    Returns two arrays: each file's theme proportions followed by its log-likelihood, and the
    expected theme counts summed by word.
    """
    weights = _word_weights(totals, sums)
    lengths = np.bincount(part.i.places)
    file_stats = []
    expected_counts = np.zeros_like(weights)
    batch_boundaries = np.flatnonzero(np.diff(lengths.cumsum() // WORDS_PER_STEP)) + 1
    batches = np.split(
        np.argsort(part.i.places), lengths.cumsum()[batch_boundaries - 1]
    )
    for cell_idx, batch_lengths in zip(batches, np.split(lengths, batch_boundaries)):
        word_idx = part.j.places[cell_idx]
        counts = part.v[cell_idx]
        mixtures = _fit_mixtures(weights[word_idx], counts, batch_lengths)
        joint_probs = weights[word_idx] * mixtures.repeat(batch_lengths, axis=0)
        marginal_probs = np.einsum("wk->w", joint_probs)
        log_likelihood = np.add.reduceat(
            counts * np.log(marginal_probs), batch_lengths.cumsum() - batch_lengths
        )
        file_stats.append(np.column_stack([mixtures, log_likelihood]))
        np.add.at(
            expected_counts, word_idx, joint_probs * (counts / marginal_probs)[:, None]
        )
    return [np.concatenate(file_stats), expected_counts]


def _fit_mixtures(
    word_probs: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Fit theme mixtures for a batch of files using vectorized EM.

    Each file stops updating once it converges, so its result is independent of the other files.
    """
    mixtures = np.full((len(lengths), word_probs.shape[1]), 1 / word_probs.shape[1])
    active_files = np.arange(len(lengths))
    while len(active_files):
        expected_counts = word_probs * mixtures[active_files].repeat(lengths, axis=0)
        expected_counts *= (counts / np.einsum("wk->w", expected_counts))[:, None]
        updated = np.add.reduceat(expected_counts, lengths.cumsum() - lengths)
        updated /= updated.sum(axis=1, keepdims=True)
        unconverged = (
            np.abs(updated - mixtures[active_files]).max(axis=1) >= SHARE_TOLERANCE
        )
        mixtures[active_files], cell_mask = updated, unconverged.repeat(lengths)
        word_probs = word_probs[cell_mask]
        counts = counts[cell_mask]
        active_files = active_files[unconverged]
        lengths = lengths[unconverged]
    return mixtures
