"""Helpers for selecting from and filtering document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from textmatrix.cluster.partitioning import fits_broadcast, repartition_if_needed
from textmatrix.cluster.scratch import materialize, shuffle_cleanup
from textmatrix.cluster.session import configured

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Cast column ``name`` to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, repartitioning if needed to use all cores."""
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    repartitioned = repartition_if_needed(texts, "doc_id")
    # Row order after a shuffle is nondeterministic, but a retried task must see the same batches.
    return (
        texts
        if repartitioned is texts
        else repartitioned.sortWithinPartitions("doc_id", "text")
    )


def materialize_in_batches(
    df: DataFrame, max_bytes: int, row_values: int | None = None
) -> DataFrame:
    """Materialize ``df``, limiting the Arrow batches sent to Python to about ``max_bytes``.

    The default batch of 10,000 rows takes tens of megabytes on each side for full documents.
    """
    with configured(df.sparkSession, ARROW_BATCH_SETTING, max_bytes):
        return materialize(df, row_values)


def held_out(folds: int) -> Column:
    """Return whether a document is in the one fold held out from training; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def exclude_by_doc_id(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_ids``, with all columns.

    Rows with a null id are always kept.
    """
    return _join_on_doc_id(docs, excluded_ids, "anti")


def filter_by_doc_id(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in ``included_ids``; the complement of ``exclude_by_doc_id``."""
    return _join_on_doc_id(docs, included_ids, "semi")


def _join_on_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    with shuffle_cleanup(docs.sparkSession):
        ids = materialize(doc_ids.select("doc_id").filter("doc_id IS NOT NULL"))
    ids = ids.hint("broadcast" if fits_broadcast(ids) else "merge")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
