"""Bigram and co-occurrence matrices for nearby words on the same line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    octet_length,
)

from textmatrix.cluster.partitioning import fits_broadcast
from textmatrix.cluster.scratch import materialize
from textmatrix.functions.text import split_lines_keep_ends, words
from textmatrix.operators.grouping import grand_total
from textmatrix.operators.joins import attach
from textmatrix.operators.text.counts import with_share, word_counts

# These limits cap the broadcast part of a large vocabulary at a few MB for any corpus.
MAX_COMMON_WORDS = 50_000
MAX_COMMON_WORD_BYTES = 32


def extract_skipgrams(df: DataFrame, reach: int, text: str = "text") -> DataFrame:
    """Return ``(word, next_word)`` for each token pair 1 to ``reach`` positions apart on a line.

    Each line is zipped with shifted copies of itself, so the cost is linear in its length.
    """
    return (
        df.select(explode(split_lines_keep_ends(text)).alias("line"))
        .select(words("line").alias("words"))
        .selectExpr("words", f"explode(sequence(1, {reach})) AS gap")
        .filter("gap < size(words)")
        .selectExpr(
            "slice(words, 1, size(words) - gap) AS word",
            "slice(words, gap + 1, size(words) - gap) AS next_word",
        )
        .select(inline(arrays_zip("word", "next_word")))
    )


def word_pair_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Return bigram counts and conditional probabilities as ``(word, next_word, cnt, prob)``."""
    bigrams = extract_skipgrams(df, 1, text).groupBy("word", "next_word")
    return with_share(bigrams.agg(count("*").alias("cnt")), ["word"], "prob")


def word_cooccurrence(df: DataFrame, reach: int = 3, text: str = "text") -> DataFrame:
    """Return ``(word_a, word_b, cnt, lift)`` for unordered pairs within ``reach`` positions.

    ``lift`` is the co-occurrence count divided by the count expected from the words' frequencies.
    """
    cooccurrences = (
        extract_skipgrams(df, reach, text)
        .groupBy(
            least("word", "next_word").alias("word_a"),
            greatest("word", "next_word").alias("word_b"),
        )
        .agg(count("*").alias("cnt"))
    )
    counts = materialize(word_counts(df, text))
    lift = col("cnt") * grand_total(counts, "double(sum(cnt))") / expr("double(a) * b")
    return _with_word_counts(cooccurrences, counts).select(
        "word_a", "word_b", "cnt", lift.alias("lift")
    )


def _with_word_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``a`` and ``b``, the ``counts`` of ``word_a`` and ``word_b``.

    If the vocabulary is too large to broadcast, only its most frequent words are broadcast.
    A pair is then shuffled once for each of its words that the broadcast join did not match.
    """
    if fits_broadcast(counts):
        for side in "ab":
            pairs = attach(pairs, counts.toDF(f"word_{side}", side), [f"word_{side}"])
        return pairs

    pairs = materialize(pairs)
    frequent_words = materialize(_most_frequent_words(counts))
    for side in "ab":
        pairs = pairs.join(
            broadcast(frequent_words.toDF(f"word_{side}", side)), f"word_{side}", "left"
        )
    has_both_counts = expr("a IS NOT NULL AND b IS NOT NULL")
    first_pass = materialize(
        _fill_next_missing_count(pairs.filter(~has_both_counts), counts)
    )
    second_pass = _fill_next_missing_count(first_pass.filter(~has_both_counts), counts)
    return (
        pairs.filter(has_both_counts)
        .unionByName(first_pass.filter(has_both_counts))
        .unionByName(second_pass)
    )


def _most_frequent_words(counts: DataFrame) -> DataFrame:
    short_words = counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    return short_words.orderBy(desc("cnt"), "word").limit(MAX_COMMON_WORDS)


def _fill_next_missing_count(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Look up the count ``a`` where it is null, and ``b`` otherwise."""
    # Swap the words instead of adding a join key column, to avoid shuffling an extra copy of one.
    keyed_pairs = pairs.selectExpr(
        "if(a IS NULL, word_a, word_b) AS word",
        "if(a IS NULL, word_b, word_a) AS other",
        "cnt",
        "coalesce(a, b) AS n_other",
    )
    return attach(keyed_pairs, counts.toDF("word", "n"), ["word"]).selectExpr(
        "least(word, other) AS word_a",
        "greatest(word, other) AS word_b",
        "cnt",
        "if(word <= other, n, n_other) AS a",
        "if(word >= other, n, n_other) AS b",
    )
