"""Find the top collocations for each language using branch and bound.

Splitting a phrase with count ``a`` gives two parts with counts ``l`` and ``r``. The phrase's score
is the minimum of a^2/(l*r) over all splits. Since r >= a, ``a`` divided by the count of the first
word is an upper bound on the score of the phrase and of any phrase that starts with it. Candidates
are kept in a frontier with that bound. Each iteration takes a batch with the highest bounds and
counts their extensions in one scan. The search stops when no frontier phrase can beat or tie the
top-k cutoff, so most longer phrases are never counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    struct,
)

from textmatrix.cluster.partitioning import repartition_if_needed
from textmatrix.cluster.scratch import (
    IterationScratch,
    create_local_df,
    materialize,
    shuffle_cleanup,
    ensure_materialized,
)
from textmatrix.llm.corpus import sanitize_text
from textmatrix.llm.phrase_counts import (
    PHRASE_KEY,
    count_around,
    count_short_phrases,
    phrase_filter,
)
from textmatrix.operators.joins import attach
from textmatrix.operators.ordering import with_row_number

UNDETERMINED = "und"
SCALE = 1_000_000
# Batch size multiplier per iteration. The first batch has about WAVE_GROWTH * top phrases.
WAVE_GROWTH = 16

_RANKED = "lang string, phrase string, a long, l long, r long, score long, pos long"
_N_WORDS = "size(split(phrase, ' '))"
_WITHOUT_LAST = f"substring_index(phrase, ' ', {_N_WORDS} - 1)"
_WITHOUT_FIRST = f"substring_index(phrase, ' ', 1 - {_N_WORDS})"


def find_top_phrases(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
    absorbing_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` phrases per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    ``docs`` has columns ``(lang, text)``. Candidates have 2 to ``max_words`` words and occur at
    least ``min_count`` times, including overlaps. A candidate is dropped if a longer one containing
    it has at least ``absorbing_percent`` percent of its count. ``score`` is in integer millionths,
    rounded down exactly; if splits tie for the minimum, the first is used. ``n`` is the language's
    total word count. Ties in score are broken by ``a`` descending, then by the phrase's UTF-8 bytes.

    A null language is treated as ``und`` and a null text as empty. Rows are neither deduplicated
    nor truncated. An empty table, or a language without candidates, produces no rows.
    """
    if min(top, min_count) < 1 or max_words < 2:
        raise ValueError("top and min_count must be positive, and max_words at least 2")
    spark = docs.sparkSession
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
    texts = repartition_if_needed(
        ensure_materialized(docs.select(lang.alias("lang"), sanitize_text()))
    )

    with shuffle_cleanup(spark):
        counts = count_short_phrases(texts, min_count)
        unigrams, bigrams = (
            counts.filter(f"phrase != '' AND {_N_WORDS} = {size}") for size in (1, 2)
        )
        bigram_filter = phrase_filter(bigrams)
        frontier = materialize(
            _expand_phrases(unigrams.withColumn("lefts", array()), bigrams)
        )
        ranked, batch_size, scratch = (
            create_local_df(spark, _RANKED),
            top,
            IterationScratch(spark),
        )
        while not frontier.isEmpty():
            with scratch.next():
                batch, remaining = _split_frontier(
                    frontier, batch_size := WAVE_GROWTH * batch_size
                )
                batch_filter = phrase_filter(_with_suffixes(batch))
                extension_counts = count_around(
                    texts, batch_filter, bigram_filter, max_words, min_count
                )
                children = materialize(_expand_phrases(batch, extension_counts))
                can_extend = F.size("lefts") + 1 < max_words
                retained = _drop_subsumed(batch, extension_counts, absorbing_percent)
                scored = _score_phrases(
                    retained.unionByName(children.filter(~can_extend)),
                    counts,
                    extension_counts,
                )
                ranked = materialize(
                    _rank_phrases(ranked.drop("pos").unionByName(scored), top)
                )
                frontier = remaining.unionByName(children.filter(can_extend))
                frontier = materialize(
                    _prune_frontier(frontier, ranked.filter(col("pos") == top))
                )

    totals = counts.filter("phrase = ''").selectExpr("lang", "a AS n")
    return attach(ranked, materialize(totals), ["lang"]).selectExpr(
        "lang", "pos AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def split_score(a: Column, left: Column, right: Column) -> Column:
    """Compute ``floor(SCALE * a^2 / (left * right))``, using decimals to avoid 64-bit overflow."""
    a, left, right = (count.cast("decimal(19, 0)") for count in (a, left, right))
    return call_function("div", SCALE * a * a, left * right)


def _expand_phrases(parents: DataFrame, counts: DataFrame) -> DataFrame:
    """Return frontier rows for the phrases in ``counts`` that extend a parent by one word.

    ``lefts`` holds the counts of a phrase's proper prefixes, shortest first.
    """
    prefixes = parents.selectExpr(
        "lang", "phrase AS prefix", "concat(lefts, array(a)) AS lefts"
    )
    extensions = counts.withColumn("prefix", expr(_WITHOUT_LAST))
    children = attach(extensions, prefixes, ["lang", "prefix"])
    bound = split_score(col("a"), col("lefts")[0], col("a"))
    return children.select(*PHRASE_KEY, "a", "lefts", bound.alias("bound"))


def _split_frontier(frontier: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Split the frontier into roughly the top ``size`` phrases by bound per language, and the rest.

    The cutoff comes from a histogram, so no single task has to sort an entire language.
    """
    frontier = frontier.withColumn("level", expr("int(8 * log2(1 + bound))"))
    cutoffs = (
        frontier.groupBy("lang", "level")
        .count()
        .withColumn(
            "so_far", expr("sum(count) OVER (PARTITION BY lang ORDER BY level DESC)")
        )
        .filter(col("so_far") - col("count") < float(size))
        .groupBy("lang")
        .agg(F.min("level").alias("lowest"))
    )
    joined = attach(frontier, cutoffs, ["lang"])
    in_batch = col("level") >= col("lowest")
    batch, remaining = (
        joined.filter(condition).drop("level", "lowest")
        for condition in (in_batch, ~in_batch)
    )
    return materialize(batch), remaining


def _with_suffixes(batch: DataFrame) -> DataFrame:
    """Return the phrases and their suffixes, whose extensions cover each split's right part."""
    sizes = batch.withColumn("size", expr(f"explode(sequence(2, {_N_WORDS}))"))
    return sizes.selectExpr("lang", "substring_index(phrase, ' ', -size) AS phrase")


def _drop_subsumed(
    batch: DataFrame, extension_counts: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase with at least ``percent`` percent of their count.

    Checking one-word extensions is enough, since adding more words cannot increase the count.
    """
    max_counts = (
        extension_counts.withColumn(
            "phrase", expr(f"explode(array({_WITHOUT_LAST}, {_WITHOUT_FIRST}))")
        )
        .groupBy(*PHRASE_KEY)
        .agg(F.max("a").alias("most"))
    )
    should_keep = isnull("most") | (100 * col("most") < percent * col("a"))
    return (
        batch.join(max_counts.hint("merge"), PHRASE_KEY, "left")
        .filter(should_keep)
        .drop("most")
    )


def _score_phrases(
    phrases: DataFrame, short: DataFrame, extension_counts: DataFrame
) -> DataFrame:
    """Return ``(lang, phrase, a, l, r, score)`` for each phrase's lowest-scoring split."""
    splits = phrases.selectExpr(
        *PHRASE_KEY, "a", "posexplode(lefts) AS (cut, l)"
    ).withColumn("rest", expr(f"substring_index(phrase, ' ', cut + 1 - {_N_WORDS})"))
    suffix_counts = short.union(extension_counts).toDF("lang", "rest", "r")
    score = split_score(col("a"), col("l"), col("r")).alias("score")
    return (
        attach(splits, suffix_counts, ["lang", "rest"])
        .groupBy(*PHRASE_KEY, "a")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select(*PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _rank_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with rank ``pos``, using one distributed sort."""
    numbered = with_row_number(
        materialize(scored), ["lang", desc("score"), desc("a"), "phrase"]
    )
    offsets = numbered.groupBy("lang").agg((F.min("pos") - 1).alias("before"))
    ranked = attach(numbered, offsets, ["lang"]).withColumn(
        "pos", col("pos") - col("before")
    )
    return ranked.filter(col("pos") <= top).drop("before")


def _prune_frontier(frontier: DataFrame, cutoff_rows: DataFrame) -> DataFrame:
    """Keep phrases that can still beat or tie their language's top-k cutoff, if it has one yet."""
    thresholds = cutoff_rows.selectExpr("lang", "struct(score AS bound, a) AS bar")
    joined = attach(frontier, thresholds, ["lang"], "left")
    return joined.filter("bar IS NULL OR struct(bound, a) >= bar").drop("bar")
