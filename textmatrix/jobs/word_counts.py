"""Word-count jobs that read from an input path and write to an output path.

Every job fails if the output path already contains a result, and writes ``_SUCCESS`` only on
completion. ``input_format`` is ``text`` for a UTF-8 file or a directory of them, and ``parquet`` for
a table of files. Sorted output is range-partitioned, so part files read in name order are sorted.
"""

from pyspark.sql import DataFrame, SparkSession

from textmatrix.cluster import filesystem
from textmatrix.operators.ordering import (
    sort_by_count,
    sort_by_count_bucketed,
    sort_by_key,
)
from textmatrix.operators.text import lines
from textmatrix.operators.text.counts import (
    invert_counts,
    sum_counts_by_word,
    filter_valid_records,
    word_counts,
)
from textmatrix.sources.hadoop_formats import read_counts_seqfile, write_counts_seqfile
from textmatrix.sources.text_files import (
    read_lines_with_offsets,
    read_texts,
    write_kv_files,
    write_kv_text,
)

# Output subdirectories of a two-stage job: binary (cnt, word) records, then the sorted text.
COUNTS_FOLDER, RANKING_FOLDER = "out1", "out2"


def word_count(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "text"
) -> None:
    """Write a ``word<TAB>cnt`` line for every distinct word, sorted by word."""
    counts = word_counts(read_texts(spark, input_path, input_format))
    write_kv_text(sort_by_key(counts, "word"), output_path)


def word_count_inverted(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "text"
) -> None:
    """Write a ``cnt<TAB>word`` line for every distinct word, sorted by word."""
    counts = word_counts(read_texts(spark, input_path, input_format))
    write_kv_text(sort_by_key(invert_counts(counts), "word"), output_path)


def words_by_frequency(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "text"
) -> None:
    """Save the counts to ``out1``, then write them to ``out2`` sorted by descending frequency.

    When rerun after an interruption, the job resumes from ``out1`` without rereading the input.
    """
    counts_path, ranking_path = _stage_paths(output_path)
    entries = filesystem.list_names(spark, output_path)
    existing = [
        name for name in entries if not name.startswith(filesystem.ATTEMPT_PREFIX)
    ]
    if not existing:
        with filesystem.publishing(spark, counts_path) as staging_path:
            write_counts_seqfile(
                word_counts(read_texts(spark, input_path, input_format)), staging_path
            )
    elif existing != [COUNTS_FOLDER] or not filesystem.is_complete(spark, counts_path):
        raise FileExistsError(
            f"output path {output_path} already holds {', '.join(existing[:3])}"
        )
    with filesystem.publishing(spark, ranking_path) as staging_path:
        write_kv_text(
            sort_by_count(read_counts_seqfile(spark, counts_path)), staging_path
        )
    filesystem.mark_complete(spark, output_path)


def words_by_frequency_bucketed(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "text",
    buckets: int = 3,
) -> None:
    """Save the counts to ``out1``, then write one sorted file per bucket to ``out2``.

    Each word is assigned to bucket ``cnt % buckets``, so words with equal counts share a file.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be positive, not {buckets}")
    counts_path, ranking_path = _stage_paths(output_path)
    with filesystem.new_output(spark, output_path):
        write_counts_seqfile(
            word_counts(read_texts(spark, input_path, input_format)), counts_path
        )
        ranking = sort_by_count_bucketed(
            read_counts_seqfile(spark, counts_path), buckets
        )
        with filesystem.publishing(spark, ranking_path) as staging_path:
            write_kv_files(ranking, staging_path, "bucket", buckets)
            _add_empty_parts(spark, staging_path, buckets)


def tokens_per_offset(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "text"
) -> None:
    """Write ``byte_offset<TAB>n_tokens`` for every start offset of a line that contains words.

    Counts are summed across files. Offsets are sorted lexicographically: 0, 12, 6.
    """
    totals = lines.tokens_per_offset(
        read_lines_with_offsets(spark, input_path, input_format)
    )
    write_kv_text(sort_by_key(totals, "byte_offset", as_text=True), output_path)


def rank_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Sum SequenceFile counts, such as ``runs/*/out1``, and write them sorted by frequency."""
    records = filter_valid_records(read_counts_seqfile(spark, input_path))
    write_kv_text(sort_by_count(sum_counts_by_word(records)), output_path)


def rank_saved_counts(records: DataFrame, output_path: str) -> None:
    """Save the valid ``(cnt, word)`` records to ``out1`` and write their ranking to ``out2``."""
    spark = records.sparkSession
    counts_path, ranking_path = _stage_paths(output_path)
    with filesystem.new_output(spark, output_path):
        write_counts_seqfile(filter_valid_records(records), counts_path)
        rank_counts(spark, counts_path, ranking_path)


def _stage_paths(output_path: str) -> tuple[str, str]:
    return f"{output_path}/{COUNTS_FOLDER}", f"{output_path}/{RANKING_FOLDER}"


def _add_empty_parts(spark: SparkSession, folder: str, parts: int) -> None:
    """Create the part files that Spark skips for empty partitions."""
    existing = filesystem.list_names(spark, folder)
    for part in range(parts):
        stem = f"part-{part:05d}"
        if not any(name.startswith(stem) for name in existing):
            filesystem.create_file(spark, f"{folder}/{stem}.txt")
