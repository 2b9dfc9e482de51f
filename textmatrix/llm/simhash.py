"""Near-duplicate detection with SimHash and an inverted index of positional bytes.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The
index maps each ``(position, byte)`` to a posting list of fingerprints. A pair is counted once per
shared list, becomes a candidate if the count reaches 8 - d, and is then verified bit by bit.

A single posting list would hold 1/256 of the corpus, so the index is sharded. The bytes are split
into d + 2 blocks, and a near-duplicate pair matches in at least two of them. A shard contains the
fingerprints that match in two given blocks, counts those bytes as shared for all its pairs, and
indexes the remaining bytes. Oversized shards are split recursively on the remaining bytes, such
that every near-duplicate pair still shares at least one shard.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import materialize
from textmatrix.llm.arrays import (
    segment_ids,
    concat_ranges,
    find_runs,
    slice_by_weight,
    rebatch_by_key,
)
from textmatrix.llm.corpus import (
    select_id_and_text,
    materialize_in_batches,
    exclude_by_doc_id,
)
from textmatrix.llm.union_find import connected_components, spanning_links
from textmatrix.operators.joins import attach

HASH_SEED = 42
BATCH_BYTES = 4 << 20
# At larger distances, a near-duplicate pair may share no bytes beyond those that define its shard.
MAX_DISTANCE = 3
# At Hamming distance 2, three splits reduce any shard to at most this many fingerprints.
MAX_SHARD = 2048
# Per-task chunk sizes for unpacking shingle hashes and counting co-occurrences.
SHINGLES_AT_ONCE = 1 << 15
TALLIES_AT_ONCE = 1 << 20

_SHARD = ["mask", "shard"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, bits)``, setting each bit that is set in over half of the shingle hashes.

    Shingles are ``shingle_words`` consecutive ASCII-lowercased words, hashed with XXH64 and not
    deduplicated. A shorter text forms a single shingle. Null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def fingerprint_batches(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            bits = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bits": np.frombuffer(bits, "i8")}
            )

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id long, bits long"
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_shard: int = MAX_SHARD
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all ``(node, bits)`` pairs within ``max_distance`` bits.

    Values of ``bits`` must be unique. Transitively implied edges are omitted.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    return (
        _assign_shards(fingerprints, max_distance, max_shard)
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), *_SHARD)
        .sortWithinPartitions(*_SHARD)
        .mapInArrow(
            lambda batches: _link_shards(batches, max_distance), "a long, b long"
        )
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    ``fingerprint`` has 16 hex digits. ``component_id`` is the smallest id reachable through
    fingerprints within ``max_distance`` bits. Fingerprints are deduplicated before the search, so
    exact duplicates and repeated rows add no search cost. A row with a null id joins a component
    only through an identical fingerprint, and otherwise has none. A very long text is hashed in
    full by a single task. Empty input returns no rows.
    """
    fingerprints = materialize_in_batches(
        compute_fingerprints(docs, shingle_words), BATCH_BYTES
    )
    distinct = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("bits")
        .agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(link_similar_fingerprints(distinct, max_distance))
    labels = attach(distinct, components, ["node"], "left").selectExpr(
        "bits", "coalesce(component, node) AS component_id"
    )
    return attach(fingerprints, labels, ["bits"], "left").selectExpr(
        "doc_id", "format_string('%016x', bits) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows with the smallest id in their component or a null id."""
    groups = near_duplicates(docs, shingle_words, max_distance)
    return exclude_by_doc_id(docs, groups.filter("doc_id != component_id"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_shard: int
) -> DataFrame:
    """Return ``(node, bits, mask, shard)`` so that every near-duplicate pair shares a small shard.

    The bits that vary within an oversized shard are assigned round-robin to d + 1 blocks. A
    near-duplicate pair matches in at least one block, so each value of each block becomes a shard.
    """
    masks = array(*(lit(mask).cast("long") for mask in _shard_masks(max_distance)))
    entries = fingerprints.select("node", "bits", explode(masks).alias("mask"))
    entries = entries.withColumn("shard", expr("bits & mask"))
    finalized = []
    varying_positions = "filter(sequence(0, 63), place -> bit_get(varying, place) = 1)"
    block_positions = (
        f"filter({varying_positions}, (place, k) -> k % {max_distance + 1} = block)"
    )
    block_mask = f"aggregate({block_positions}, 0L, (bits, place) -> bits | shiftleft(1L, place))"
    while True:
        oversized = materialize(
            entries.groupBy(*_SHARD)
            .agg(count("*").alias("n"), expr("bit_or(bits) ^ bit_and(bits) AS varying"))
            .filter(f"n > {max_shard} AND bit_count(varying) > {max_distance}")
            .selectExpr(
                *_SHARD,
                f"transform(sequence(0, {max_distance}), block -> {block_mask}) blocks",
            )
        )
        if oversized.isEmpty():
            return functools.reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(attach(entries, oversized, _SHARD, "anti"))
        entries = materialize(
            attach(entries, oversized, _SHARD)
            .withColumn("block", explode("blocks"))
            .selectExpr(
                "node", "bits", "mask", "xxhash64(shard, block, bits & block) AS shard"
            )
        )


def _shard_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask covering each pair of byte blocks."""
    masks = []
    for blocks in itertools.combinations(
        np.array_split(np.arange(8), max_distance + 2), 2
    ):
        mask = np.zeros(8, np.uint8)
        mask[np.concatenate(blocks)] = 0xFF
        masks.append(int(mask.view(np.int64)[0]))
    return masks


def _link_shards(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, _SHARD):
        node, bits, mask, shard = (
            table[name].to_numpy() for name in ("node", "bits", *_SHARD)
        )
        for left, right, n_shared in _count_shared_bytes(
            bits, mask, segment_ids(find_runs(mask, shard)[1])
        ):
            is_candidate = n_shared >= 8 - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64))
                <= max_distance
            )
            yield spanning_links(node[left[is_match]], node[right[is_match]])


def _count_shared_bytes(
    bits: np.ndarray, mask: np.ndarray, shard: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that share a posting list in their shard, with their matching byte counts."""
    is_indexed = mask.view(np.uint8).reshape(-1, 8) == 0
    row, position = np.nonzero(is_indexed)
    term = (shard[row] * 8 + position) * 256 + bits.view(np.uint8).reshape(-1, 8)[
        row, position
    ]

    postings = np.argsort(term, kind="stable")
    starts, lengths = find_runs(term[postings])
    posting_idx = np.argsort(postings)
    n_later = np.repeat(starts + lengths, lengths)[posting_idx] - posting_idx - 1

    n_shard_bytes = 8 - is_indexed.sum(axis=1)
    pairs_per_row = np.bincount(row, n_later, len(bits)).astype(np.int64)
    for rows in slice_by_weight(pairs_per_row, TALLIES_AT_ONCE):
        chunk = slice(*np.searchsorted(row, [rows.start, rows.stop]))
        left = np.repeat(row[chunk], n_later[chunk])
        right = row[postings[concat_ranges(posting_idx[chunk] + 1, n_later[chunk])]]
        pairs, counts = np.unique(left * len(bits) + right, return_counts=True)
        left, right = np.divmod(pairs, len(bits))
        yield left, right, n_shard_bytes[left] + counts
