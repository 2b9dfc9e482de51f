"""Exact prefix filtering of lines by their rarest shingles (Xiao, Wang, Lin and Yu, 2008).

Under a global shingle ordering, the first shingle that two similar lines share must be followed by
enough others to reach the required overlap. It therefore lies in the short *indexing prefix* of the
smaller line and in the longer *probing prefix* of the other. Rare shingles sort first, so a common
template appears in the prefixes only if it alone could make the lines similar.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from textmatrix.cluster.partitioning import repartition_if_needed
from textmatrix.cluster.scratch import materialize
from textmatrix.llm.arrays import (
    segment_ids,
    concat_ranges,
    find_runs,
    slice_by_text_bytes,
)
from textmatrix.llm.minhash import MinHash
from textmatrix.operators.joins import attach
from textmatrix.operators.tiling import TILE_KEY, assign_tiles

BATCH_BYTES = 1 << 18
# Shingles are counted in a fixed-size hash table. Any ordering gives exact results, so collisions
# only affect performance.
COUNTER_BITS = 22
# Prevents floating-point rounding from making a prefix one shingle too short.
EPSILON = 1e-9

_LINE_COLUMNS = ["line_hash", "weight", "component"]
_ENTRIES_SCHEMA = (
    "line_hash long, weight long, component long, list long, size long, reach double, "
    "indexed boolean"
)


def build_prefix_index(lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Build an inverted index from prefix shingles to lines.

    Returns ``(list, size, indexed)`` plus ``_LINE_COLUMNS``. Any two similar lines in different
    components share a posting list in which the smaller line is indexed.
    """
    lines = repartition_if_needed(lines.select("line", *_LINE_COLUMNS), "line_hash")
    levels = _frequency_levels(lines, minhash)
    entries = materialize(
        lines.mapInArrow(
            lambda batches: _prefix_entries(batches, levels, minhash), _ENTRIES_SCHEMA
        )
    )
    multi_component_lists = (
        entries.groupBy("list")
        .agg(
            expr("min(size) FILTER (WHERE indexed) AS smallest"),
            expr("min(component) != max(component) AS mixed"),
        )
        .filter("mixed AND smallest IS NOT NULL")
    )
    candidates = attach(entries, multi_component_lists, ["list"]).filter(
        "reach >= smallest"
    )
    return materialize(candidates.select("list", "size", "indexed", *_LINE_COLUMNS))


def pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pair each line with the pivot (smallest indexed line) of each of its posting lists.

    Returns ``(tile, line_hash, component)``, skipping pairs already in the same component.
    """
    lines = entries.selectExpr(
        "list", "indexed", "struct(size, line_hash, component) AS own"
    )
    pivots = lines.filter("indexed").groupBy("list").agg(F.min("own").alias("pivot"))
    pairs = attach(lines, pivots, ["list"]).filter("own.component != pivot.component")
    pairs = pairs.select("own", "pivot").distinct()
    return pairs.selectExpr("xxhash64(own, pivot) AS tile", "inline(array(own, pivot))")


def unresolved_tiles(entries: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair the lines of each multi-component posting list with its indexed lines.

    Returns ``(tile, line_hash, component)``. Pairs within the pivot's component need no comparison,
    and posting lists with the same lines are deduplicated.
    """
    unresolved_lists = (
        entries.groupBy("list")
        .agg(
            expr(
                "min_by(component, struct(size, line_hash)) FILTER (WHERE indexed) AS main"
            ),
            expr("count(*) > 2 AND min(component) != max(component) AS open"),
            expr("bit_xor(xxhash64(line_hash, indexed)) AS roster"),
        )
        .filter("open")
        .groupBy("roster", "main")
        .agg(F.min("list").alias("list"))
    )
    lines = materialize(attach(entries, unresolved_lists, ["list"]))

    def select_side(condition: str, salt: int) -> DataFrame:
        join_key = f"xxhash64(list, {salt}) AS list"
        return lines.filter(condition).selectExpr(
            join_key, "line_hash", "component", "weight AS load"
        )

    probe_side = select_side("component != main", 0).union(
        select_side("component = main", 1)
    )
    index_side = select_side("indexed", 0).union(
        select_side("indexed AND component != main", 1)
    )
    left, right, _ = assign_tiles(probe_side, index_side, block_bytes)
    tile = xxhash64(*TILE_KEY).alias("tile")
    return left.unionByName(right).select(tile, "line_hash", "component").distinct()


def _frequency_levels(lines: DataFrame, minhash: MinHash) -> np.ndarray:
    """Return the integer log2 of the shingle counts, indexed by the leading bits of the hash."""

    def count_shingles(batches):
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in _split_batches(batches):
            np.add.at(
                counts, minhash.shingle_hashes(batch["line"])[0] >> 64 - COUNTER_BITS, 1
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    counter_levels = (
        lines.mapInArrow(count_shingles, "counter long, n long")
        .groupBy("counter")
        .agg(expr("tinyint(log2(sum(n))) AS level"))
        .filter("level > 0")
        .toArrow()
    )
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    levels[counter_levels["counter"].to_numpy()] = counter_levels["level"].to_numpy()
    return levels


def _prefix_entries(
    batches: Iterable[pa.RecordBatch], levels: np.ndarray, minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry for each shingle in each line's probing prefix.

    ``reach`` is the maximum size of a similar line for which this is the first shared shingle.
    """
    threshold = minhash.threshold - EPSILON
    for batch in _split_batches(batches):
        hashes, lengths = minhash.shingle_hashes(batch["line"])
        line_ids = segment_ids(lengths)
        valid_starts = np.flatnonzero(
            line_ids[: len(hashes)] == line_ids[-len(hashes) :]
        )
        keys = levels[hashes >> 64 - COUNTER_BITS].astype(np.int64) << 57 | (
            hashes >> 7
        ).view("i8")
        order = valid_starts[np.lexsort([keys[valid_starts], line_ids[valid_starts]])]
        order = order[find_runs(line_ids[order], keys[order])[0]]
        line_ids, keys, set_sizes = (
            line_ids[order],
            keys[order],
            np.bincount(line_ids[order]),
        )

        size = set_sizes[line_ids]
        remaining = set_sizes[line_ids] - concat_ranges(0, set_sizes)
        max_match_size = remaining * (1 + threshold) / threshold - size
        in_prefix = remaining >= threshold * size
        line_columns = {
            name: batch[name].to_numpy()[line_ids] for name in _LINE_COLUMNS
        }
        index_columns = {
            "list": keys,
            "size": size,
            "reach": max_match_size,
            "indexed": max_match_size >= size,
        }
        yield pa.record_batch(line_columns | index_columns).filter(in_prefix)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_text_bytes(batch["line"], BATCH_BYTES)
    )
