"""A persisted inverted index that maps words to the lines containing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textmatrix.cluster.filesystem import require_absent
from textmatrix.cluster.scratch import materialize, write_table
from textmatrix.operators.text.lines import build_inverted_index


def build_index(lines: DataFrame, output_path: str, file: str = "file_id") -> DataFrame:
    """Write an inverted index of ``(file, byte_offset, line)`` rows as a table and return it.

    The table is sorted by word, so Parquet statistics let a lookup skip nearly all of the data.
    The secondary sort on file spreads a frequent word across many part files.
    """
    require_absent(lines.sparkSession, output_path)
    index = materialize(build_inverted_index(lines, file))
    return write_table(index.orderBy("word", file), output_path)


def look_up(spark: SparkSession, index_path: str, words: Sequence[str]) -> DataFrame:
    """Return the index entries for the given words."""
    return spark.read.parquet(index_path).filter(col("word").isin(list(words)))
