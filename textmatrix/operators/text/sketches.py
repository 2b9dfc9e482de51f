"""Mergeable sketches for corpora whose vocabulary is too large to shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    zeroifnull,
)

from textmatrix.functions.text import count_words, split_lines_keep_ends
from textmatrix.operators.joins import attach
from textmatrix.operators.text.counts import occurrences
from textmatrix.operators.text.vocabulary import union_scopes

# 2^14 HyperLogLog registers take 16 KiB and give a standard error of 0.8%.
REGISTER_BITS = 14
# Count-min sketch depth and width (Cormode and Muthukrishnan, 2005). The overestimate exceeds
# e / COUNTER_COLUMNS of the total token count with probability at most exp(-COUNTER_ROWS).
COUNTER_ROWS, COUNTER_COLUMNS = 5, 2**15
# Per-partition frequent-item sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def build_vocabulary_sketches(files: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each folder's words as ``(folder, n_tokens, sketch)``."""
    return (
        occurrences(files, keep=["folder"])
        .groupBy("folder")
        .agg(
            count("*").alias("n_tokens"),
            hll_sketch_agg("word", REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct words per folder and overall. A folder may have multiple sketches."""
    aggregations = [
        F.sum("n_tokens").alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    ]
    sizes = union_scopes(
        sketches.groupBy("folder").agg(*aggregations), sketches.agg(*aggregations)
    )
    return sizes.fillna(0, ["n_tokens"])


def find_heavy_hitters(
    df: DataFrame, min_share: float = 0.001, text_col: str = "text"
) -> DataFrame:
    """Return ``(word, estimate, n_tokens)`` for frequent words, in one pass with bounded memory.

    Every word with at least ``min_share`` of all tokens is reported, and none below half of that.
    The sketch error is under a quarter of ``min_share``, so the threshold is set at the midpoint.
    """
    max_tracked = math.ceil(16 / min_share)
    max_reported = math.ceil(2 / min_share)
    partial_sketches = (
        occurrences(df, text_col)
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            count("*").alias("n_tokens"),
        )
    )
    # Group by a constant key so that empty partitions emit no partial sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (word, estimate)",
        "n_tokens",
    ).filter(col("estimate") >= 0.75 * min_share * col("n_tokens"))


def _explode_counters() -> Column:
    """Explode each word into its count-min counter indices, one per hash function."""
    counters = ", ".join(
        f"{row * COUNTER_COLUMNS} + pmod(xxhash64({row}, word), {COUNTER_COLUMNS})"
        for row in range(COUNTER_ROWS)
    )
    return expr(f"explode(array({counters})) AS counter")


def build_count_min_sketch(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Build a count-min sketch ``(counter, cnt)``, bounded in size regardless of the vocabulary."""
    counters = occurrences(df, text_col).select(_explode_counters())
    return counters.groupBy("counter").agg(count("*").alias("cnt"))


def estimate_counts(sketch: DataFrame, query_words: DataFrame) -> DataFrame:
    """Return ``(word, estimate)`` for each distinct query word. Counts are never underestimated."""
    probes = (
        query_words.select("word")
        .dropna()
        .distinct()
        .select("word", _explode_counters())
    )
    joined = attach(probes, sketch, ["counter"], "left")
    return joined.groupBy("word").agg(F.min(zeroifnull("cnt")).alias("estimate"))


def line_length_quantiles(
    files: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Return each folder's words-per-line percentiles as ``(folder, pct, n_lines, n_tokens)``.

    Uses a histogram of line lengths, which is mergeable like a sketch but gives exact results.
    It has at most about sqrt(2T) entries for T words.
    """
    histogram = (
        files.select("folder", explode(split_lines_keep_ends("text")).alias("line"))
        .groupBy("folder", count_words("line").alias("n_tokens"))
        .agg(count("*").alias("equal"))
    )
    folder_window = Window.partitionBy("folder")
    return (
        histogram.withColumn("n_lines", F.sum("equal").over(folder_window))
        .withColumn("up_to", F.sum("equal").over(folder_window.orderBy("n_tokens")))
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(
            "100 * (up_to - equal) < pct * n_lines AND pct * n_lines <= 100 * up_to"
        )
        .select("folder", "pct", "n_lines", "n_tokens")
    )
