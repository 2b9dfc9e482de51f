"""Word statistics over streaming text.

A feed is a stream of ``(line_id, channel, line, written_at, received_at)``, in which a line may
be delivered more than once. These jobs use no watermark unless the caller sets one: results must
not depend on arrival order, so late data cannot be dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery

from textmatrix.cluster.scratch import cached, materialize
from textmatrix.operators.grouping import (
    earliest_by_key,
    latest_by_key,
    sum_by_key,
    top_k,
)
from textmatrix.operators.joins import attach
from textmatrix.operators.ordering import frequency_order
from textmatrix.operators.text.counts import (
    occurrences,
    word_and_text_counts,
    word_counts,
)
from textmatrix.operators.text.lines import (
    line_token_counts,
    lines_with_offsets,
    filter_visible_files,
)
from textmatrix.sources.positioned_lines import escape_glob, read_positioned_lines
from textmatrix.sources.store import Commit, Store, Table
from textmatrix.sources.tables import SCHEMAS
from textmatrix.streaming.deliveries import start_deduplicated_query
from textmatrix.streaming.runner import start_incremental_query

WINDOW_KEY = ["window_start", "channel"]

WORD_COUNTS = Table(
    "word_counts", "word string, cnt long, n_lines long", ["word"], sum_by_key
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_start timestamp, word string, cnt long",
    ["hour_start", "word"],
    sum_by_key,
)
QUARANTINED_LINES = Table("set_aside", f"{SCHEMAS['feed_lines']}, reason string")
SLIDE_COUNTS = Table(
    "slide_counts",
    "slide_start timestamp, channel string, word string, cnt long",
    ["slide_start", "channel", "word"],
    sum_by_key,
)
# Counts only increase, so each revision overwrites every rank in the previous one.
TOP_WORDS = Table(
    "top_words",
    "window_start timestamp, channel string, pos int, word string, cnt long, revision long",
    [*WINDOW_KEY, "pos"],
    partial(latest_by_key, order=["revision"]),
)
NEW_WORDS = Table(
    "new_words",
    "word string, line_id long, channel string, received_at timestamp",
    ["word"],
    partial(earliest_by_key, order=["received_at", "line_id"]),
)
OFFSET_TOTALS = Table(
    "offset_totals",
    "byte_offset long, n_files long, n_tokens long",
    ["byte_offset"],
    sum_by_key,
)


def count_words(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``WORD_COUNTS``: each word's total count and the number of lines containing it."""

    def update(lines: DataFrame, commit: Commit) -> None:
        counts = word_and_text_counts(lines, "line").withColumnRenamed(
            "n_texts", "n_lines"
        )
        commit.write(WORD_COUNTS, counts, merged=True)

    return start_deduplicated_query(feed, store, update, interval)


def count_words_hourly(
    feed: DataFrame,
    store: Store,
    max_delay: str = "1 hour",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``HOURLY_COUNTS`` per UTC hour of ``written_at``.

    Late and undated lines go to ``QUARANTINED_LINES``. Lateness depends only on a line's
    ``written_at`` and ``received_at``, so it is deterministic across replays.
    """
    is_late = expr(f"received_at > written_at + INTERVAL '{max_delay}'")
    reason = when(isnull("written_at"), "undated").when(is_late, "late")

    def update(lines: DataFrame, commit: Commit) -> None:
        with cached(lines.withColumn("reason", reason)) as classified:
            commit.write(QUARANTINED_LINES, classified.filter("reason IS NOT NULL"))
            valid = classified.filter("reason IS NULL").withColumn(
                "hour_start", F.window("written_at", "1 hour").start
            )
            commit.write(
                HOURLY_COUNTS,
                word_counts(valid, "line", by=["hour_start"]),
                merged=True,
            )

    return start_deduplicated_query(feed, store, update, interval)


def rank_words(
    feed: DataFrame,
    store: Store,
    k: int = 10,
    length: str = "24 hours",
    slide: str = "6 hours",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``TOP_WORDS``: the ``k`` most frequent words per channel and sliding window.

    Windows are based on ``written_at``. Counts are pre-aggregated per slide, so ``length`` must be
    a multiple of ``slide``. Each batch re-ranks only the affected windows, regardless of their age.
    """

    window = F.window("slide_start", length, slide)

    def update(lines: DataFrame, commit: Commit) -> None:
        lines_with_slide = lines.withColumn(
            "slide_start", F.window("written_at", slide).start
        )
        counts = word_counts(lines_with_slide, "line", by=["slide_start", "channel"])
        added = commit.write(SLIDE_COUNTS, counts, merged=True).select(
            "slide_start", "channel"
        )
        affected_windows = materialize(
            added.distinct().select(window, "channel").distinct()
        )
        start, end = affected_windows.selectExpr(
            "unix_micros(min(window.start))", "unix_micros(max(window.end))"
        ).first()
        # This range filter is pushed down to the scan, so counts outside it are never merged.
        in_range = col("slide_start").between(
            *(timestamp_micros(lit(t)) for t in (start, end))
        )
        slides = (
            commit.read(SLIDE_COUNTS)
            .filter(in_range)
            .select(window, "channel", "word", "cnt")
        )
        matched = attach(
            slides, affected_windows, ["window", "channel"], "semi"
        ).selectExpr("window.start AS window_start", "channel", "word", "cnt")
        top = top_k(
            sum_by_key(matched, [*WINDOW_KEY, "word"]), k, WINDOW_KEY, frequency_order()
        )
        commit.write(
            TOP_WORDS,
            top.selectExpr("*", f"{commit.version}L AS revision"),
            merged=True,
        )

    return start_deduplicated_query(
        feed.filter("written_at IS NOT NULL"), store, update, interval
    )


def report_new_words(
    feed: DataFrame, known: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``NEW_WORDS``: each word not in ``known`` and the first received line containing it.

    Duplicates do not change which line is earliest, so this job needs no deduplication state.
    A stored word is rewritten only if a batch contains an earlier occurrence.
    """

    def update(lines: DataFrame, commit: Commit) -> None:
        words = occurrences(lines, "line", keep=["line_id", "channel", "received_at"])
        new_words = NEW_WORDS.merge(words).join(
            known.select("word").distinct(), "word", "anti"
        )
        if store.version():
            new_words = materialize(new_words)
            stored_words = attach(
                store.read(NEW_WORDS), new_words.select("word"), ["word"], "semi"
            )
            stored_words = materialize(stored_words)
            new_words = NEW_WORDS.merge(new_words.unionByName(stored_words)).join(
                stored_words.hint("merge"), ["word", "line_id"], "anti"
            )
        commit.write(NEW_WORDS, new_words, merged=True)

    return start_incremental_query(feed, store, update, interval)


def count_tokens_per_offset(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``OFFSET_TOTALS`` from a stream of whole files ``(file_name, body)``."""

    def update(batch: DataFrame, commit: Commit) -> None:
        _update_offset_totals(
            commit, lines_with_offsets(filter_visible_files(batch), "body")
        )

    return start_incremental_query(files, store, update, interval)


def count_tokens_in_files(
    paths: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``OFFSET_TOTALS`` from ``stream_file_paths``. Large files are read in splits."""

    def update(batch: DataFrame, commit: Commit) -> None:
        # Deduplicate paths because Spark repeats a batch's files if one name looks like a glob.
        # Escape them because readers expand globs.
        if files := sorted({escape_glob(row.path) for row in batch.collect()}):
            _update_offset_totals(commit, read_positioned_lines(store.spark, files))

    return start_incremental_query(paths, store, update, interval)


def _update_offset_totals(commit: Commit, lines: DataFrame) -> None:
    counts = line_token_counts(lines).selectExpr(
        "byte_offset", "1L AS n_files", "n_tokens"
    )
    commit.write(OFFSET_TOTALS, counts)
