"""Near-duplicate line clustering: MinHash LSH, exact verification, then a distributed union-find.

Buckets are verified in blocks of bounded size, so a bucket of near-duplicates takes linear work.
Lines left outside a bucket's largest component are *unmatched*. If there are few, they are compared
with every block. If there are many, as when lines share a template but are not similar, prefix
filtering limits comparisons to lines that share one of their rarest shingles. Neither path misses a
similar pair within a bucket.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    struct,
    xxhash64,
)

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import materialize
from textmatrix.llm.arrays import mix64, find_runs, slice_by_weight, rebatch_by_key
from textmatrix.llm.blobs import BLOBS_SCHEMA, encode_blobs, decode_blobs
from textmatrix.llm.line_prefixes import (
    unresolved_tiles,
    pivot_pairs,
    build_prefix_index,
)
from textmatrix.llm.minhash import SHINGLE_CHUNK_BYTES, MinHash
from textmatrix.llm.union_find import connected_components, spanning_links
from textmatrix.operators.joins import attach

ENTRIES_PER_PART = 1_000_000
BLOCK_BYTES, BLOCK_LINES = 1 << 20, 256
# Use prefix filtering when the lines outside a bucket's largest component exceed this many blocks.
MAX_STRAY_BLOCKS = 2


def line_components(
    lines: DataFrame, n_lines: int, minhash: MinHash, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(line_hash, component)`` for each ``(line_hash, line)`` that has a near-duplicate.

    ``n_lines`` is an approximate row count, used only to size partitions.
    """
    # Add a fixed per-line overhead to the byte size to limit the number of lines in a block.
    weight = col("weight") + block_bytes // BLOCK_LINES
    members = materialize(
        _bucket_members(lines, n_lines, minhash).withColumn("weight", weight)
    )
    buckets = materialize(_distinct_buckets(members, block_bytes))
    distinct_lines = lines.dropDuplicates(["line_hash"])
    candidates = materialize(
        attach(members, buckets, ["bucket"])
        .groupBy("line_hash", "weight")
        .agg(collect_list(struct("bucket", "blocks")).alias("buckets"))
        .join(distinct_lines.hint("merge"), "line_hash")
    ).selectExpr("line_hash", "line", "weight", "inline(buckets)")
    block = expr("pmod(xxhash64(bucket, line_hash), blocks)")

    block_tiles = candidates.withColumns(
        {"tile": xxhash64("bucket", block), "component": col("line_hash")}
    )
    components = connected_components(_verify(block_tiles, minhash)).toDF(
        "line_hash", "component"
    )
    if not buckets.filter("blocks > 1").count():
        return components
    multi_block_lines = attach(
        candidates.filter("blocks > 1"), components, ["line_hash"], "left"
    )
    multi_block_lines = materialize(
        multi_block_lines.withColumns(
            {"block": block, "component": coalesce("component", "line_hash")}
        )
    )
    unresolved_buckets = materialize(
        _multi_component_buckets(multi_block_lines, block_bytes)
    )
    if unresolved_buckets.isEmpty():
        return components
    is_large = col("stray_blocks") > MAX_STRAY_BLOCKS
    edges = _verify(
        _unmatched_line_tiles(multi_block_lines, unresolved_buckets.filter(~is_large)),
        minhash,
    )
    if not (large_buckets := unresolved_buckets.filter(is_large)).isEmpty():
        large_bucket_lines = attach(multi_block_lines, large_buckets, ["bucket"])[
            ["line_hash", "line", "weight", "component"]
        ]
        large_bucket_lines = materialize(
            large_bucket_lines.dropDuplicates(["line_hash"])
        )
        edges = edges.union(
            _link_large_buckets(large_bucket_lines, minhash, block_bytes)
        )
    if (edges := materialize(edges)).isEmpty():
        return components
    return connected_components(edges.union(components)).toDF("line_hash", "component")


def _link_large_buckets(
    lines: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return edges between the components of similar ``(line_hash, line, weight, component)`` rows.

    Each posting list is first compared with its smallest indexed line, which merges in one pass all
    lines whose shared template alone makes them similar. Only the components that remain separate
    are then compared in tiles.
    """
    entries = build_prefix_index(lines, minhash)
    texts = lines.select("line_hash", "line")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return materialize(_verify(attach(tiles, texts, ["line_hash"]), minhash))

    if not (pivot_edges := verify_tiles(pivot_pairs(entries))).isEmpty():
        with_roots = attach(
            entries,
            connected_components(pivot_edges).toDF("component", "root"),
            ["component"],
            "left",
        )
        entries = materialize(
            with_roots.withColumn("component", coalesce("root", "component"))
        )
    return pivot_edges.union(verify_tiles(unresolved_tiles(entries, block_bytes)))


def _bucket_members(lines: DataFrame, n_lines: int, minhash: MinHash) -> DataFrame:
    """Return ``(bucket, line_hash, weight)`` for buckets with at least two distinct lines."""
    min_parts = math.ceil(n_lines * minhash.bands / ENTRIES_PER_PART)
    n_parts = max(4 * get_shuffle_partitions(lines.sparkSession), min_parts)
    return (
        lines.mapInArrow(
            lambda batches: _band_entries(batches, minhash, n_parts), BLOBS_SCHEMA
        )
        .groupBy("part")
        .applyInArrow(
            _filter_shared_buckets, "bucket long, line_hash long, weight long"
        )
        .distinct()
    )


def _band_entries(
    batches: Iterable[pa.RecordBatch], minhash: MinHash, n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield blobs of ``(bucket, line hash, weight)`` records, partitioned by bucket.

    To avoid skew, lines that already share a bucket within their batch are salted to another
    partition. Only a zero-weight marker goes to the bucket's unsalted partition, which therefore
    receives at most one record per batch for that bucket.
    """
    for batch in batches:
        hashes, first_index = np.unique(
            batch["line_hash"].to_numpy().view(np.uint64), return_index=True
        )
        distinct_lines = batch["line"].take(first_index)
        weights = pc.binary_length(distinct_lines).to_numpy().astype(np.uint64)
        keys = minhash.band_keys(distinct_lines).ravel()
        order = np.argsort(keys)
        line_ids = order // minhash.bands
        entries = np.column_stack([keys[order], hashes[line_ids], weights[line_ids]])

        starts, sizes = find_runs(entries[:, 0])
        markers = entries[starts[sizes > 1]] * np.array([1, 1, 0], np.uint64)
        salts = np.repeat(sizes > 1, sizes) * mix64(hashes).sum()
        part_ids = np.concatenate([entries[:, 0] ^ salts, markers[:, 0]]) % np.uint64(
            n_parts
        )
        order = np.argsort(part_ids.astype(np.min_scalar_type(n_parts)), kind="stable")
        yield encode_blobs(
            np.concatenate([entries, markers]).take(order, axis=0), part_ids[order]
        )


def _filter_shared_buckets(blobs: pa.Table) -> pa.Table:
    entries = decode_blobs(blobs, np.int64, 3)
    bucket, line_hash, weight = entries.take(np.argsort(entries[:, 0]), axis=0).T
    starts, sizes = find_runs(bucket)
    is_shared = np.logical_or.reduceat(
        line_hash != np.repeat(line_hash[starts], sizes), starts
    )
    mask = np.repeat(is_shared, sizes) & (weight > 0)
    return pa.table(
        {"bucket": bucket[mask], "line_hash": line_hash[mask], "weight": weight[mask]}
    )


def _distinct_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(bucket, blocks)``, deduplicating single-block buckets that have the same lines."""
    bucket_stats = members.groupBy("bucket").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks"),
        bit_xor(xxhash64("line_hash")).alias("roster"),
    )
    grouped = bucket_stats.groupBy(
        expr("if(blocks = 1, roster, bucket) AS identity"), "blocks"
    )
    return grouped.agg(F.min("bucket").alias("bucket")).drop("identity")


def _multi_component_buckets(
    multi_block_lines: DataFrame, block_bytes: int
) -> DataFrame:
    """Return ``(bucket, main, stray_blocks)`` for buckets with more than one component.

    ``main`` is the largest component, and ``stray_blocks`` is the block count of the other lines.
    """
    weights = multi_block_lines.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    return (
        weights.groupBy("bucket")
        .agg(
            expr("max_by(component, struct(weight, component)) AS main"),
            expr(f"ceil((sum(weight) - max(weight)) / {block_bytes}) AS stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )


def _unmatched_line_tiles(
    multi_block_lines: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Build tiles that pair each block of a bucket with each block of its unmatched lines."""
    lines = attach(multi_block_lines, unresolved_buckets, ["bucket"])
    all_lines = lines.withColumn(
        "stray_block", expr("explode(sequence(0L, stray_blocks - 1))")
    )
    unmatched_lines = (
        lines.filter("component != main")
        .withColumn("stray_block", expr("pmod(line_hash, stray_blocks)"))
        .withColumn(
            "block", expr("explode(array_remove(sequence(0L, blocks - 1), block))")
        )
    )
    tile = xxhash64("bucket", "block", "stray_block")
    return all_lines.unionByName(unmatched_lines).withColumn("tile", tile)


def _verify(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges ``(a, b)`` between the components of similar lines within each tile."""

    def verify_partition(batches):
        for table in rebatch_by_key(batches, ["tile"]):
            lines = table["line"].combine_chunks()
            groups = table["component"].to_numpy()
            starts, sizes = find_runs(table["tile"].to_numpy())
            tile_bytes = np.add.reduceat(pc.binary_length(lines).to_numpy(), starts)
            edges = []
            for chunk in slice_by_weight(tile_bytes, SHINGLE_CHUNK_BYTES):
                rows = slice(
                    starts[chunk.start], starts[chunk.start] + sizes[chunk].sum()
                )
                edges.extend(
                    minhash.similar_groups(lines[rows], groups[rows], sizes[chunk])
                )
            yield spanning_links(*map(np.concatenate, zip(*edges)))

    return (
        tiles.select("tile", "component", "line")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, "a long, b long")
    )
