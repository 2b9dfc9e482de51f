"""A two-level index that maps URL keys to record locations in archives.

The lower level stores ``key archive offset length`` lines sorted by key, in independently
compressed blocks. The upper level is a sparse directory of each block's first key and byte range.
A lookup binary-searches the directory and reads only the blocks that may contain its key.

Both levels are partitioned by the same key ranges, with one pair of files per range, so each task
loads only its own partition of the directory.
"""

import bisect
import gzip
import itertools
import math
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, concat_ws, lit

from textmatrix.llm.arrays import segment_ids, concat_ranges
from textmatrix.llm.task_files import AtomicFileWriter, as_uri, open_file

BLOCK_LINES = 1000
RANGE_LINES = 2_000_000
# Caps the size of the range list, which is sent to every lookup task.
MAX_RANGES = 20_000

_RANGES_SCHEMA = "first_key string, last_key string, blocks string, directory string"
_CAPTURES_SCHEMA = "key string, archive string, offset long, length long"


def write_index(
    captures: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index a persisted ``(key, archive, offset, length)`` table into a new ``index_dir``.

    The captures for a single key may span multiple blocks and ranges.
    """
    spark = captures.sparkSession
    sort_cols = ["key", "archive", "offset"]
    uri = as_uri(spark, index_dir)
    n_ranges = max(
        spark.sparkContext.defaultParallelism, math.ceil(captures.count() / RANGE_LINES)
    )
    (
        captures.repartitionByRange(min(n_ranges, MAX_RANGES), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(concat_ws(" ", *sort_cols, "length").alias("line"))
        .mapInArrow(
            lambda batches: _write_range(batches, uri, block_lines), _RANGES_SCHEMA
        )
        .write.parquet(f"{index_dir}/ranges")
    )


def look_up(keys: DataFrame, index_dir: str, as_prefix: bool = False) -> DataFrame:
    """Return ``(key, archive, offset, length)`` for captures matching the deduplicated ``keys``.

    With ``as_prefix``, match keys by prefix and return each capture once per matching prefix.
    """
    spark = keys.sparkSession
    uri = as_uri(spark, index_dir)
    key_ranges = sorted(
        spark.read.schema(_RANGES_SCHEMA).parquet(f"{index_dir}/ranges").collect()
    )

    def assign_ranges(batches):
        first_keys, last_keys = (
            np.array([row[i] for row in key_ranges], object) for i in (0, 1)
        )
        for batch in batches:
            low, high = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            start = np.searchsorted(last_keys, low, "left")
            n_ranges = np.searchsorted(first_keys, high, "right") - start
            replicated = batch.take(segment_ids(n_ranges))
            yield replicated.append_column(
                "range", pa.array(concat_ranges(start, n_ranges))
            )

    def search_partition(batches):
        queries = (row for batch in batches for row in batch.to_pylist())
        for range_id, rows in itertools.groupby(queries, itemgetter("range")):
            matches = _search_range(
                uri, key_ranges[range_id], map(itemgetter("low", "high"), rows)
            )
            while chunk := list(itertools.islice(matches, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk)

    high = concat("key", lit("\U0010ffff")) if as_prefix else col("key")
    return (
        keys.select("key")
        .dropna()
        .distinct()
        .select(col("key").alias("low"), high.alias("high"))
        .mapInArrow(assign_ranges, "low string, high string, range long")
        .repartition("range")
        .sortWithinPartitions("range", "low")
        .mapInArrow(search_partition, _CAPTURES_SCHEMA)
    )


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]


def _write_range(
    batches: Iterable[pa.RecordBatch], index_dir: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    if not (block := list(itertools.islice(lines, block_lines))):
        return
    first_key = _parse_key(block[0])
    blocks = AtomicFileWriter(index_dir)
    directory = AtomicFileWriter(index_dir)
    while block:
        compressed = gzip.compress(
            "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
        )
        directory.write(
            f"{_parse_key(block[0])} {blocks.write(compressed)} {len(compressed)}\n".encode()
        )
        last_key, block = _parse_key(block[-1]), list(
            itertools.islice(lines, block_lines)
        )
    files = {
        "blocks": blocks.publish(".cdx.gz"),
        "directory": directory.publish(".idx"),
    }
    yield pa.RecordBatch.from_pylist(
        [{"first_key": first_key, "last_key": last_key, **files}]
    )


def _fields(content: bytes) -> list[list[str]]:
    return [line.split(" ") for line in content.decode().split("\n")[:-1]]


def _search_range(
    index_dir: str, key_range: Row, queries: Iterable[tuple[str, str]]
) -> Iterator[dict]:
    """Yield the captures in each ``[low, high]`` interval. Sorted keys read each block only once."""
    with open_file(index_dir, key_range.directory) as file:
        directory = _fields(file.read())
    by_key = itemgetter(0)
    loaded_idx = None
    block = []
    with open_file(index_dir, key_range.blocks) as file:
        for low, high in queries:
            # A block's first key may also appear at the end of the previous block.
            first_block = max(0, bisect.bisect_left(directory, low, key=by_key) - 1)
            for block_idx in range(
                first_block, bisect.bisect_right(directory, high, key=by_key)
            ):
                if block_idx != loaded_idx:
                    start, size = map(int, directory[block_idx][1:])
                    loaded_idx, block = block_idx, _fields(
                        gzip.decompress(file.read_at(size, start))
                    )
                begin = bisect.bisect_left(block, low, key=by_key)
                end = bisect.bisect_right(block, high, key=by_key)
                for key, archive, offset, length in block[begin:end]:
                    yield {
                        "key": key,
                        "archive": archive,
                        "offset": int(offset),
                        "length": int(length),
                    }
