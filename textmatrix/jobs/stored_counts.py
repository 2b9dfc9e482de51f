"""Incremental maintenance of a word count table as files are added, updated and deleted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from textmatrix.operators.grouping import latest_by_key, sum_by_key
from textmatrix.operators.text.counts import occurrences, word_counts
from textmatrix.operators.text.lines import filter_visible_files
from textmatrix.sources.store import Store, Table
from textmatrix.sources.tables import SCHEMAS

CHANGE_ORDER = ["changed_at", "change_id"]

# Batches contain signed deltas. Words whose count reaches 0 are dropped.
COUNTS = Table(
    "counts",
    "word string, cnt long",
    ["word"],
    lambda rows, key: sum_by_key(rows, key, "cnt").filter("cnt != 0"),
)
# The latest applied change for each changed file.
APPLIED_CHANGES = Table(
    "applied_changes",
    SCHEMAS["file_changes"],
    ["file_id"],
    partial(latest_by_key, order=CHANGE_ORDER),
)


def merge_counts(store: Store, batch_id: str, counts: DataFrame) -> None:
    """Add ``(word, cnt)`` records to the stored counts, skipping already committed batches."""
    if not store.has(batch_id):
        with store.commit(batch_id) as commit:
            commit.write(COUNTS, counts.select("word", "cnt"))


def merge_texts(store: Store, batch_id: str, texts: DataFrame) -> None:
    """Add word counts from the ``text`` column to the table. Idempotent per ``batch_id``."""
    merge_counts(store, batch_id, word_counts(texts))


def apply_file_changes(
    store: Store, batch_id: str, files: DataFrame, changes: DataFrame
) -> None:
    """Incrementally update the counts for modified, added, renamed and deleted files.

    ``files`` is the initial snapshot the counts were built from. Only changed files are tokenized:
    their old counts are subtracted and their new counts added. A change that is not newer than the
    file's latest applied change is ignored, regardless of which batch it arrives in.
    """
    if store.has(batch_id):
        return
    applied_changes = store.read(APPLIED_CHANGES)
    applied_versions = applied_changes.select(
        "file_id", struct(*CHANGE_ORDER).alias("stamp")
    )
    new_changes = (
        APPLIED_CHANGES.merge(changes)
        .join(applied_versions, "file_id", "left")
        .filter(isnull("stamp") | (struct(*CHANGE_ORDER) > col("stamp")))
        .drop("stamp")
    )
    with store.commit(batch_id) as commit:
        after = commit.write(APPLIED_CHANGES, new_changes)
        versions = files.select("file_id", "file_name", "body").unionByName(
            applied_changes, allowMissingColumns=True
        )
        before = APPLIED_CHANGES.merge(
            versions.join(after.select("file_id"), "file_id", "semi")
        )
        deltas = before.selectExpr("file_name", "body", "-1L AS cnt").union(
            after.selectExpr("file_name", "body", "1L")
        )
        commit.write(COUNTS, occurrences(filter_visible_files(deltas), keep=["cnt"]))
