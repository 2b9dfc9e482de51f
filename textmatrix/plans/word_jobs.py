"""Queries that run the word-count jobs on a data directory and read back their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from textmatrix.cluster.scratch import scratch_path
from textmatrix.jobs import stored_counts, word_counts
from textmatrix.jobs.word_counts import COUNTS_FOLDER, RANKING_FOLDER
from textmatrix.operators.ordering import with_presorted_row_number, sort_by_count
from textmatrix.operators.ranges import split_by_range
from textmatrix.operators.text.counts import (
    outer_join_counts,
    sum_counts_by_word,
    filter_valid_records,
)
from textmatrix.plans import inputs
from textmatrix.sources.hadoop_formats import read_counts_seqfile
from textmatrix.sources.store import Store
from textmatrix.sources.tables import read_table
from textmatrix.sources.text_files import read_kv_text


def _run_job(job: Callable[..., None], spark: SparkSession, data_dir: str) -> str:
    """Run a job on the corpus and return its output path."""
    output_path = scratch_path(spark, job.__name__)
    job(spark, inputs.corpus_path(data_dir), output_path, input_format="parquet")
    return output_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with its count and its line number in the output, sorted by word."""
    output_path = _run_job(word_counts.word_count, spark, data_dir)
    return read_kv_text(spark, output_path, word="string", cnt="long").select(
        "word", "cnt", "pos"
    )


def word_count_inverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``word_count`` with the count first, for consumers that use it as the key."""
    output_path = _run_job(word_counts.word_count_inverted, spark, data_dir)
    return read_kv_text(spark, output_path, cnt="long", word="string").select(
        "cnt", "word", "pos"
    )


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by descending frequency and return them with their output line numbers."""
    output_path = _run_job(word_counts.words_by_frequency, spark, data_dir)
    ranking = read_kv_text(
        spark, f"{output_path}/{RANKING_FOLDER}", cnt="long", word="string"
    )
    return ranking.select("cnt", "word", "pos")


def words_by_frequency_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket words into files by count modulo 3 and return each word's bucket and line number."""
    output_path = _run_job(word_counts.words_by_frequency_bucketed, spark, data_dir)
    ranking = read_kv_text(
        spark, f"{output_path}/{RANKING_FOLDER}", cnt="long", word="string"
    )
    return ranking.selectExpr("part AS bucket", "cnt", "word", "part_pos AS pos")


def tokens_per_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts summed by each line's starting byte offset, with output line numbers."""
    output_path = _run_job(word_counts.tokens_per_offset, spark, data_dir)
    totals = read_kv_text(spark, output_path, byte_offset="long", n_tokens="long")
    return totals.select("byte_offset", "n_tokens", "pos")


def rank_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the saved counts from earlier runs by word and rank them by frequency."""
    output_path = scratch_path(spark, "rank_saved_counts")
    word_counts.rank_saved_counts(
        read_table(spark, data_dir, "saved_counts"), output_path
    )
    # A saved word may contain a line break, which only round-trips through the SequenceFile output.
    records = read_counts_seqfile(spark, f"{output_path}/{COUNTS_FOLDER}")
    return with_presorted_row_number(sort_by_count(sum_counts_by_word(records)))


def merge_word_counts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge the corpus into the saved counts in batches split by arrival time."""
    store = Store(spark, scratch_path(spark, "merge_word_counts"))
    saved_counts = filter_valid_records(read_table(spark, data_dir, "saved_counts"))
    stored_counts.merge_counts(store, "saved", saved_counts)
    old_counts = store.read(stored_counts.COUNTS)
    file_batches = split_by_range(
        inputs.corpus(spark, data_dir), unix_micros("added_at"), batches
    )
    for batch_id, files in enumerate(file_batches):
        stored_counts.merge_texts(store, f"period-{batch_id}", files)
    return outer_join_counts(old_counts, store.read(stored_counts.COUNTS)).selectExpr(
        "word", "new_cnt AS cnt", "new_cnt - old_cnt AS added_cnt"
    )


def refresh_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's stored count before and after applying the file change log."""
    store = Store(spark, scratch_path(spark, "refresh_word_counts"))
    stored_counts.merge_texts(store, "corpus", inputs.corpus(spark, data_dir))
    old_counts = store.read(stored_counts.COUNTS)
    stored_counts.apply_file_changes(
        store,
        "changes",
        read_table(spark, data_dir, "corpus_files"),
        read_table(spark, data_dir, "file_changes"),
    )
    new_counts = store.read(stored_counts.COUNTS)
    return outer_join_counts(old_counts, new_counts).withColumnRenamed("new_cnt", "cnt")
