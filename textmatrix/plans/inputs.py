"""Readers that load the tables of a data directory in the format the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from textmatrix.cluster.partitioning import repartition_if_needed
from textmatrix.cluster.scratch import materialize
from textmatrix.functions.matrix_text import TAG_A
from textmatrix.operators.matrix.cells import (
    sum_duplicate_cells,
    operand,
    split_operands,
)
from textmatrix.operators.matrix.validation import parse_valid_cells, filter_valid_pairs
from textmatrix.sources.tables import read_table, table_path
from textmatrix.sources.text_files import read_file_table, read_lines_with_offsets


def corpus_path(data_dir: str) -> str:
    """Return the path of the ``corpus_files`` table."""
    return table_path(data_dir, "corpus_files")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-hidden corpus files with their ``text``."""
    return read_file_table(spark, corpus_path(data_dir))


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-hidden corpus files as ``(file_id, byte_offset, line)`` rows."""
    return read_lines_with_offsets(spark, corpus_path(data_dir), "parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning by ``doc_id`` if needed."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def read_lines_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw input lines and declared shapes of the matrix pairs."""
    # Keep consecutive lines in the same partition so that they pack into few blocks.
    partition_key = expr("_metadata.row_index div 4096")
    lines = repartition_if_needed(
        read_table(spark, data_dir, "matrix_lines"), partition_key
    )
    return lines, read_table(spark, data_dir, "matrix_pairs")


def read_cells_and_pairs(
    spark: SparkSession, data_dir: str, with_grid: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return ``(cells, pairs)``, keeping only valid matrix pairs and their valid cells."""
    lines, pairs = read_lines_and_pairs(spark, data_dir)
    pairs = filter_valid_pairs(pairs, with_grid)
    return parse_valid_cells(lines, pairs), pairs


def read_sparse_operands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read and materialize the large sparse matrices A and B, summing duplicate cells."""
    return split_operands(
        materialize(sum_duplicate_cells(read_table(spark, data_dir, "sparse_cells")))
    )


def read_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the large sparse matrix A, summing duplicate cells."""
    return sum_duplicate_cells(
        operand(read_table(spark, data_dir, "sparse_cells"), TAG_A)
    )


def vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the column vector as one ``(i, v)`` row per index, summing duplicates."""
    return sum_duplicate_cells(read_table(spark, data_dir, "vector_cells"))
