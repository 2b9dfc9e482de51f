"""Vocabulary statistics: top words, frequency distribution and growth over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from textmatrix.cluster.scratch import materialize
from textmatrix.functions.numeric import utc_date
from textmatrix.operators.grouping import grand_total, sum_by_key, top_k
from textmatrix.operators.ordering import frequency_order, with_row_number
from textmatrix.operators.ranges import expand_range
from textmatrix.operators.text.counts import sum_counts_by_word, word_counts


def union_scopes(per_folder: DataFrame, overall: DataFrame) -> DataFrame:
    """Union per-folder rows (scope ``folder``) with overall rows (``corpus``, empty folder name)."""
    return per_folder.selectExpr("'folder' AS scope", "*").unionByName(
        overall.selectExpr("'corpus' AS scope", "'' AS folder", "*")
    )


def top_words(files: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words per folder and overall, with their share of tokens."""
    counts = materialize(word_counts(files, by=["folder"]))
    group_cols = ["scope", "folder"]
    top = top_k(
        union_scopes(counts, sum_counts_by_word(counts)),
        k,
        group_cols,
        frequency_order(),
    )
    sizes = counts.selectExpr("folder", "cnt AS total")
    totals = union_scopes(
        sum_by_key(sizes, ["folder"], "total"), sum_by_key(sizes, [], "total")
    )
    return top.join(totals, group_cols).selectExpr(
        *group_cols, "pos", "word", "cnt", "cnt / total AS share"
    )


def frequency_histogram(counts: DataFrame) -> DataFrame:
    """Count the words that occur exactly (``n_words``) and at least (``n_at_least``) ``cnt`` times."""
    histogram = counts.groupBy("cnt").agg(count("*").alias("n_words"))
    ranked = with_row_number(histogram, [desc("cnt")], running="n_words")
    return ranked.selectExpr("cnt", "n_words", "running_n_words AS n_at_least")


def vocabulary_coverage(counts: DataFrame) -> DataFrame:
    """Rank words by frequency and add the cumulative share of tokens covered at each rank."""
    ranked = with_row_number(counts, frequency_order(), running="cnt")
    return ranked.withColumn(
        "coverage", col("running_cnt") / grand_total(ranked, "sum(cnt)")
    )


def vocabulary_growth(files: DataFrame) -> DataFrame:
    """Count files, tokens, distinct words and first-seen words per UTC day of ``added_at``."""
    dated_files = files.withColumn("added_on", utc_date("added_at"))
    counts = materialize(word_counts(dated_files, by=["added_on"]))
    first_seen = counts.groupBy("word").agg(F.min("added_on").alias("added_on"))
    measures = ["n_files", "n_tokens", "n_distinct", "new_words"]
    contributions = (
        dated_files.selectExpr("added_on", "1L", "0L", "0L", "0L")
        .union(counts.selectExpr("added_on", "0L", "cnt", "1L", "0L"))
        .union(first_seen.selectExpr("added_on", "0L", "0L", "0L", "1L"))
        .toDF("added_on", *measures)
    )
    daily_totals = sum_by_key(contributions, ["added_on"], *measures)
    ranked = with_row_number(daily_totals, ["added_on"], running="new_words")
    return ranked.selectExpr("added_on", *measures, "running_new_words AS vocabulary")


def fit_zipf(counts: DataFrame, by: str) -> DataFrame:
    """Fit ``ln(cnt) = intercept - exponent * ln(rank)`` to the words of each group.

    Only distinct counts are ranked (fewer than sqrt(2T) for T tokens), so a large group is never
    sorted in a single task. Groups whose words all have the same count are omitted.
    """
    rank_window = Window.partitionBy(by).orderBy(desc("cnt"))
    histogram = (
        counts.groupBy(by, "cnt")
        .agg(count("*").alias("tied"))
        .withColumn("last_rank", F.sum("tied").over(rank_window))
    )
    points = expand_range(histogram, "tied", "back").selectExpr(
        by, "cnt", "ln(cnt) AS y", "ln(last_rank - back) AS x"
    )
    fits = points.groupBy(by).agg(
        count("*").alias("n_words"),
        (-regr_slope("y", "x")).alias("exponent"),
        regr_intercept("y", "x").alias("intercept"),
        regr_r2("y", "x").alias("r2"),
        expr("min(cnt) < max(cnt) AS sloped"),
    )
    return fits.filter("sloped").drop("sloped")
