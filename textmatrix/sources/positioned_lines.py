"""Read text lines with their byte offsets, partitioned by input size.

Hadoop's line reader provides offsets and splits large files, but creates at least one task per
file. When there are many small files, they are grouped into buckets of similar size, and each
bucket is coalesced to a partition count proportional to its total bytes.
"""

import functools
import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    log,
    replace,
    url_decode,
    when,
)

from textmatrix.cluster.partitioning import MIN_SPLIT_BYTES
from textmatrix.functions.text import is_hidden
from textmatrix.operators.text.lines import lines_with_offsets
from textmatrix.sources.hadoop_formats import read_split_lines

SPLIT_BYTES = 32 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_BYTES = 8 * 1024
# Maximum ratio between the highest and lowest file weight (estimated read cost) in a size bucket.
CLASS_RATIO = 4
# Uncompressed files up to this size are read whole, to avoid collecting their paths on the driver.
TINY_FILE_BYTES = 512 * 1024
# Other files are passed to the line reader by path, in batches of at most this many.
MAX_NAMED_FILES = 20_000
# Compressed files are never read whole. Their uncompressed size is estimated with this ratio.
COMPRESSED_NAME = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
COMPRESSION_RATIO = 4


def filter_hidden_files(scan: DataFrame) -> DataFrame:
    """Drop hidden files from a file scan. Spark's built-in filter misses names such as ``_a=b``."""
    return scan.filter(~is_hidden(col("_metadata.file_name")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_positioned_lines(
    spark: SparkSession, paths: Sequence[str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read ``(file, byte_offset, line)`` from the text files matching the given paths or globs.

    Each task reads about ``split_bytes``, or less if that would leave cores idle.
    """
    file_size = col("_metadata.file_size")
    file_name = col("_metadata.file_name")
    is_compressed = file_name.rlike(COMPRESSED_NAME)
    weight = (
        when(is_compressed, COMPRESSION_RATIO * file_size).otherwise(file_size)
        + OPEN_BYTES
    )
    listing = filter_hidden_files(spark.read.format("binaryFile").load(list(paths)))
    parallelism = spark.sparkContext.defaultParallelism

    is_tiny = (file_size <= min(split_bytes, TINY_FILE_BYTES)) & ~is_compressed
    size_level = floor(log(float(CLASS_RATIO), least(weight, lit(split_bytes))))
    buckets = (
        listing.select(
            is_tiny.alias("tiny"), size_level.alias("level"), weight.alias("weight")
        )
        .coalesce(parallelism)
        .groupBy("tiny", "level")
        .agg(count("*").alias("n_files"), F.sum("weight").alias("weight"))
        .collect()
    )
    total_bytes = sum(bucket.weight for bucket in buckets)
    task_bytes = min(split_bytes, max(MIN_SPLIT_BYTES, total_bytes // parallelism))
    if buckets and sum(bucket.n_files for bucket in buckets) <= max(
        1, total_bytes / task_bytes
    ):
        return read_split_lines(spark, paths, task_bytes)

    dfs = []
    whole_files = filter_hidden_files(spark.read.text(list(paths), wholetext=True))
    for bucket in sorted(buckets, key=lambda bucket: -bucket.level):
        in_bucket = (is_tiny == bucket.tiny) & (size_level == bucket.level)
        if bucket.tiny:
            batches = [
                (_split_whole_files(whole_files.filter(in_bucket)), bucket.weight)
            ]
        else:
            batches = _read_file_batches(listing.filter(in_bucket), weight, task_bytes)
        dfs += [
            lines.coalesce(math.ceil(n_bytes / task_bytes))
            for lines, n_bytes in batches
        ]
    return (
        functools.reduce(DataFrame.union, dfs)
        if dfs
        else _split_whole_files(whole_files)
    )


def _file() -> Column:
    """Return the scanned file's path, URL-decoded to match the line reader's format."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "file"
    )


def _split_whole_files(whole_files: DataFrame) -> DataFrame:
    return lines_with_offsets(whole_files.select(_file(), "value"), "value", ["file"])


def _read_file_batches(
    listing: DataFrame, weight: Column, task_bytes: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the lines and total weight of each batch of up to ``MAX_NAMED_FILES`` files."""
    files = listing.select(_file(), weight.alias("weight")).toArrow().sort_by("file")
    for batch in files.combine_chunks().to_batches(MAX_NAMED_FILES):
        globs = [escape_glob(file) for file in batch["file"].to_pylist()]
        lines = read_split_lines(listing.sparkSession, globs, task_bytes)
        yield lines, batch["weight"].sum().as_py()
