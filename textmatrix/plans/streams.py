"""Queries that run the streaming jobs until all files in a data directory are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textmatrix.cluster.scratch import scratch_path
from textmatrix.operators.text.counts import filter_valid_records
from textmatrix.plans import inputs
from textmatrix.sources.store import Store
from textmatrix.sources.tables import SCHEMAS, read_table, table_path
from textmatrix.streaming import matrices, words
from textmatrix.streaming.runner import read_file_stream


def _run_streaming_job(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    table: str,
    *static: DataFrame,
) -> Store:
    """Run a streaming job over a table's files and return its output store."""
    store = Store(spark, scratch_path(spark, job.__name__))
    stream = read_file_stream(spark, table_path(data_dir, table), SCHEMAS[table])
    job(stream, *static, store).awaitTermination()
    return store


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running word counts for the feed, deduplicating redelivered lines."""
    return _run_streaming_job(words.count_words, spark, data_dir, "feed_lines").read(
        words.WORD_COUNTS
    )


def stream_hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time hour, dropping lines that arrive more than an hour late."""
    store = _run_streaming_job(words.count_words_hourly, spark, data_dir, "feed_lines")
    return store.read(words.HOURLY_COUNTS)


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per channel over a 24-hour window that slides every 6 hours."""
    store = _run_streaming_job(words.rank_words, spark, data_dir, "feed_lines")
    return store.read(words.TOP_WORDS).drop("revision")


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed words missing from the saved counts, with the line where each was first seen."""
    saved_counts = filter_valid_records(read_table(spark, data_dir, "saved_counts"))
    store = _run_streaming_job(
        words.report_new_words, spark, data_dir, "feed_lines", saved_counts
    )
    return store.read(words.NEW_WORDS)


def stream_tokens_per_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running token counts per line offset for a stream of whole files."""
    store = _run_streaming_job(
        words.count_tokens_per_offset, spark, data_dir, "corpus_files"
    )
    return store.read(words.OFFSET_TOTALS)


def stream_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matrix products incrementally as cells of both operands arrive in any order."""
    pairs = read_table(spark, data_dir, "matrix_pairs")
    store = _run_streaming_job(
        matrices.multiply_arriving, spark, data_dir, "matrix_lines", pairs
    )
    return store.read(matrices.PRODUCTS)


def stream_pair_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which matrix pairs have received all their cells and are ready to multiply."""
    pairs = read_table(spark, data_dir, "matrix_pairs")
    store = _run_streaming_job(
        matrices.track_readiness, spark, data_dir, "matrix_lines", pairs
    )
    return store.read(matrices.READINESS)


def stream_matrix_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the product of sparse matrix A and the vector as cells are upserted and deleted."""
    static = read_table(spark, data_dir, "sparse_cells"), inputs.vector(spark, data_dir)
    job = matrices.follow_matrix_vector_product
    return matrices.current_row_products(
        _run_streaming_job(job, spark, data_dir, "cell_updates", *static)
    )
