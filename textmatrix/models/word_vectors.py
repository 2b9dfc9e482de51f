"""Word embeddings from the co-occurrence matrix, and nearest-neighbour search over them."""

import numpy as np
from pyspark.sql import DataFrame

from textmatrix.cluster.scratch import materialize
from textmatrix.models.svd import truncated_svd
from textmatrix.operators.matrix.nearest import find_nearest_neighbours
from textmatrix.operators.matrix.vectors import map_vectors, l2_normalize
from textmatrix.operators.text.counts import word_counts
from textmatrix.operators.text.neighbours import word_cooccurrence

# Round so that floating-point summation order does not break ties between equally similar words.
DECIMALS = 7


def fit_word_vectors(
    files: DataFrame, vector_size: int = 16, window_size: int = 3, seed: int = 0
) -> DataFrame:
    """Return a ``(word, vector)`` embedding for every word in the files.

    Factorizes the positive pointwise mutual information (PPMI) matrix (Levy and Goldberg, 2014),
    so words with similar contexts get similar vectors. Vectors have unit length, except that a
    word with no positive PMI, such as one that always occurs alone, gets the zero vector.
    """
    # Each occurrence has up to 2 * window_size neighbours, which is the lift of independent words.
    pmi = word_cooccurrence(files, window_size).selectExpr(
        "word_a AS i", "word_b AS j", f"ln(lift / {2 * window_size}) AS v"
    )
    ppmi_upper = materialize(pmi.filter("v > 0"))
    left, _, singular_values = truncated_svd(
        ppmi_upper, vector_size, seed=seed, symmetric=True
    )
    embeddings = map_vectors(
        left, lambda u: l2_normalize(u * np.sqrt(singular_values)).round(DECIMALS)
    )
    return (
        word_counts(files)
        .join(embeddings.toDF("word", "vector").hint("merge"), "word", "left")
        .selectExpr(
            "word", f"coalesce(vector, array_repeat(0D, {vector_size})) AS vector"
        )
    )


def related_words(vectors: DataFrame, k: int = 5, recall: float = 0.95) -> DataFrame:
    """Return the ``k`` nearest neighbours of each word as ``(word, pos, related, cosine)``.

    ``recall`` is the approximate fraction of true neighbours found; 1 compares all pairs. Words
    with a zero vector are excluded, because their cosine similarity is undefined.
    """
    nonzero_vectors = vectors.filter("exists(vector, x -> x != 0)").selectExpr(
        "word AS i", "vector"
    )
    return find_nearest_neighbours(nonzero_vectors, k, recall).found.toDF(
        "word", "pos", "related", "cosine"
    )
