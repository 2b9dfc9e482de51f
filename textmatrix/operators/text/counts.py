"""Word counts of a text column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, posexplode

from textmatrix.cluster.scratch import materialize
from textmatrix.functions.text import fold, split_passages, words
from textmatrix.operators.grouping import grand_total, sum_by_key
from textmatrix.operators.joins import attach


def tokenize(df: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Return one ``(*keep, pos, word)`` row per token, with its 1-based position in the text."""
    tokens = df.select(*keep, posexplode(words(text)).alias("pos", "word"))
    return tokens.withColumn("pos", expr("pos + 1L"))


def occurrences(
    df: DataFrame, text: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``tokenize``, but without positions, so very large texts can be processed in chunks."""
    chunks = df.select(*keep, explode(split_passages(text)).alias("_passage"))
    return chunks.select(*keep, explode(words("_passage")).alias("word"))


def word_counts(df: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, word, cnt)``. Map-side aggregation limits the shuffle for frequent words."""
    return occurrences(df, text, by).groupBy(*by, "word").agg(count("*").alias("cnt"))


def word_and_text_counts(
    df: DataFrame, text: str = "text", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, word, cnt, n_texts)``, where ``n_texts`` is the word's document frequency.

    Each input row is a document and emits its words followed by its distinct words. This avoids
    the shuffle by row id that a distinct count would need.
    """
    tokens = df.select(*by, words(text).alias("_words")).selectExpr(
        *by,
        "size(_words) AS _length",
        "posexplode(concat(_words, array_distinct(_words))) AS (_at, word)",
    )
    return tokens.groupBy(*by, "word").agg(
        expr("count_if(_at < _length) AS cnt"),
        expr("count_if(_at >= _length) AS n_texts"),
    )


def with_share(
    counts: DataFrame, by: Sequence[str], output_col: str = "share"
) -> DataFrame:
    """Add each row's ``cnt`` as a fraction of its group's total."""
    counts = materialize(counts)
    totals = counts.groupBy(*by).agg(F.sum("cnt").alias("_total"))
    return attach(counts, totals, by).select(
        *counts.columns, expr("cnt / _total").alias(output_col)
    )


def invert_counts(counts: DataFrame) -> DataFrame:
    """Return ``(cnt, word)`` with the count as key. Words with equal counts stay separate rows."""
    return counts.select("cnt", "word")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the saved ``(word, cnt)`` records with a non-null word and a positive count."""
    return records.filter("word IS NOT NULL AND cnt > 0").select("word", "cnt")


def sum_counts_by_word(records: DataFrame) -> DataFrame:
    """Return ``(word, cnt)`` with the counts summed per word."""
    return sum_by_key(records, ["word"], "cnt")


def merge_word_variants(counts: DataFrame) -> DataFrame:
    """Merge the counts of variants that differ only in case and surrounding punctuation.

    ``n_forms`` counts a word's variants and ``top_form`` is the most frequent one. Normalization
    follows counting, so it runs once per variant instead of once per occurrence.
    """
    variants = counts.select(
        col("word").alias("form"), fold("word").alias("word"), "cnt"
    )
    return (
        variants.filter("word != ''")
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("n_forms"),
            expr("min_by(form, struct(-cnt, form)) AS top_form"),
        )
    )


def outer_join_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(word, old_cnt, new_cnt)`` for words in either input, with 0 for missing counts."""
    combined = old.selectExpr("word", "cnt AS old_cnt", "0L AS new_cnt").union(
        new.selectExpr("word", "0L", "cnt")
    )
    return sum_by_key(combined, ["word"], "old_cnt", "new_cnt")


def compare_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each word ``new``, ``gone`` or ``both`` and compute its change in relative frequency.

    ``ratio`` is the new relative frequency divided by the old one. Both use add-one smoothing, so
    the ratio is defined for words that appear in only one input.
    """
    joined = materialize(outer_join_counts(old, new))
    scale = grand_total(joined, "sum(old_cnt + 1D) / sum(new_cnt + 1D)")
    status = (
        "CASE WHEN old_cnt = 0 THEN 'new' WHEN new_cnt = 0 THEN 'gone' ELSE 'both' END"
    )
    return joined.withColumns(
        {
            "status": expr(status),
            "ratio": expr("(new_cnt + 1D) / (old_cnt + 1D)") * scale,
        }
    )
