"""N-gram counting for the tables of a Kneser-Ney model, without pruning.

An n-gram's hash is derived from its prefix and suffix hashes, so counting needs no vocabulary.
N-grams are pre-aggregated within each batch and then sharded by hash, so frequent words and
contexts do not cause skew.

Below the highest order, Kneser-Ney needs the number of *distinct* words preceding an n-gram, and
statistics of the words following it. If every longer n-gram occurred exactly once, these would all
follow from the raw count. Each order therefore starts from raw counts, and only the few longer
n-grams that repeat emit corrections for their prefix and suffix.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from textmatrix.llm.arrays import (
    GOLDEN_RATIO_64,
    split_batches_by_text_size,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from textmatrix.llm.blobs import BLOBS_SCHEMA, encode_blobs, decode_blobs
from textmatrix.llm.corpus import materialize_in_batches
from textmatrix.llm.hash_arrays import HashArrays, leading_bits
from textmatrix.llm.words import string_hashes, word_hashes

BATCH_BYTES = 3 << 20
# Hashes of the start and end tokens added to each text.
START, END = string_hashes(pa.array([" start", " end"]))
# Fields of an n-gram: its count, then its statistics as a context (the sum of its continuations'
# counts, and how many of those are 1, 2 and 3+). The highest order stores only the first field.
# Below it, unigrams also store their raw count as the last field.
COUNT, TOTAL, ONCE, TWICE, OFTEN = range(5)
N_FIELDS = 5

# Record types sent to a shard. Hashes do not compress, so the many n-grams that occur only once in
# a batch are sent without a count.
_SINGLE, _COUNTED, _CORRECTIONS = range(3)
# Each shard's task returns one row of sums, plus its corrections as blobs.
_RESULT_SCHEMA = f"{BLOBS_SCHEMA}, sums array<long>"
_N_SUMS = 7


class NgramCounts(NamedTuple):
    """The count table and summary statistics for one n-gram order.

    ``occurrences`` sums the raw counts and ``total`` sums the adjusted counts. ``spectrum`` holds
    the number of n-grams with an adjusted count of 1, 2, 3, 4 and 5+.
    """

    table: HashArrays
    occurrences: int
    total: int
    spectrum: tuple[int, ...]


class Tokens(NamedTuple):
    """Concatenated token ``hashes`` and per-text ``lengths``, including start and end tokens."""

    hashes: np.ndarray
    lengths: np.ndarray

    def ngram_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for n = 1, 2 and so on."""
        hashes = self.hashes
        while True:
            yield hashes
            hashes = joined(np.roll(hashes, 1), hashes)

    def ends_ngram(self, n: int) -> np.ndarray:
        """Return a mask of the positions that end an n-gram contained in a single text."""
        mask = np.ones(len(self.hashes), bool)
        mask[
            concat_ranges(
                lengths_to_offsets(self.lengths)[:-1], np.minimum(self.lengths, n - 1)
            )
        ] = False
        return mask


def joined(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine the hashes of (n-1)-token prefixes and suffixes into n-gram hashes."""
    return mix64(prefixes * GOLDEN_RATIO_64 + suffixes)


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase A-Z, hash each word, and wrap each text in ``START`` and ``END`` tokens."""
    hashes, n_words = word_hashes(pc.ascii_lower(texts))
    boundaries = np.repeat(lengths_to_offsets(n_words), 2)[1:-1]
    return Tokens(
        np.insert(hashes, boundaries, np.tile([START, END], len(texts))), n_words + 2
    )


def count_ngrams(
    texts: DataFrame,
    n: int,
    table: HashArrays,
    corrections: DataFrame | None,
    n_slices: int,
) -> tuple[NgramCounts, DataFrame]:
    """Write the order-``n`` ``table`` and return its counts and the corrections for order n - 1.

    ``corrections`` come from order n + 1 and are ``None`` for the highest order. Above order 1, the
    shards are written in ``n_slices`` passes, each of which scans the input and shuffles only the
    records for its own shards.
    """

    def write_shard(blobs: pa.Table) -> pa.Table:
        return _store(blobs, n, table)

    n_slices = n_slices if n > 1 else 1
    results = []
    slice_bounds = [(k << table.shard_bits) // n_slices for k in range(n_slices + 1)]
    for shards in itertools.starmap(range, itertools.pairwise(slice_bounds)):
        count_partition = functools.partial(
            _count_batches, n=n, shard_bits=table.shard_bits, shards=shards
        )
        shard_blobs = texts.mapInArrow(count_partition, f"{BLOBS_SCHEMA}, kind long")
        if corrections is not None:
            slice_corrections = corrections.filter(
                col("part").between(shards[0], shards[-1])
            )
            shard_blobs = shard_blobs.union(
                slice_corrections.withColumn("kind", lit(_CORRECTIONS))
            )
        # Add a placeholder row per shard so that empty shards are written too.
        placeholders = texts.sparkSession.range(shards.start, shards.stop).toDF("part")
        by_shard = shard_blobs.unionByName(
            placeholders, allowMissingColumns=True
        ).groupBy("part")
        results.append(
            materialize_in_batches(
                by_shard.applyInArrow(write_shard, _RESULT_SCHEMA), BATCH_BYTES
            )
        )
    result = functools.reduce(DataFrame.union, results)
    sums = result.select([F.sum(col("sums")[k]) for k in range(_N_SUMS)]).first()
    return NgramCounts(table, *sums[:2], sums[2:]), result.filter("sums IS NULL").drop(
        "sums"
    )


def _sum_by_hash(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct hashes, one input index for each, and their summed counts."""
    order = np.argsort(hashes)
    starts, _ = find_runs(hashes := hashes.take(order))
    return (
        hashes[starts],
        order[starts],
        np.add.reduceat(counts.take(order, axis=0), starts),
    )


def _count_batches(
    batches: Iterable[pa.RecordBatch], n: int, shard_bits: int, shards: range
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each batch and yield the records as blobs partitioned by shard.

    A record is a word hash, or a prefix hash and a suffix hash, followed by the count if above 1.
    """
    for batch in split_batches_by_text_size(batches, 2 * BATCH_BYTES):
        tokens = tokenize(batch["text"])
        if n == 1:
            hashes = np.sort(tokens.hashes)
            starts, counts = find_runs(hashes)
            key_columns = [hashes[starts]]
        else:
            lower_order_hashes, hashes = itertools.islice(
                tokens.ngram_hashes(), n - 2, n
            )
            shard_ids = leading_bits(hashes, shard_bits)
            in_slice = (shard_ids >= shards.start) & (shard_ids < shards.stop)
            ends = np.flatnonzero(tokens.ends_ngram(n) & in_slice)
            ends = ends[np.argsort(hashes[ends])]
            starts, counts = find_runs(hashes := hashes[ends])
            key_columns = [
                lower_order_hashes[ends[starts] - 1],
                lower_order_hashes[ends[starts]],
            ]
        shard_ids = leading_bits(hashes[starts], shard_bits)
        for kind, columns in (_SINGLE, key_columns), (
            _COUNTED,
            [*key_columns, counts.view(np.uint64)],
        ):
            rows = np.flatnonzero((counts > 1) == (kind == _COUNTED))
            records = np.column_stack([column.take(rows) for column in columns])
            blobs = encode_blobs(
                records, shard_ids.take(rows), compress=kind == _COUNTED
            )
            yield blobs.append_column("kind", pa.repeat(kind, len(blobs)))


def _store(blobs: pa.Table, n: int, table: HashArrays) -> pa.Table:
    def decode_records(kind: int, width: int) -> np.ndarray:
        return decode_blobs(
            blobs.filter(blobs["kind"].to_numpy() == kind), np.uint64, width
        )

    counted_records = decode_records(_COUNTED, min(n, 2) + 1)
    key_columns = np.concatenate(
        [counted_records[:, :-1], decode_records(_SINGLE, min(n, 2))]
    ).T
    counts = np.ones(key_columns.shape[1], np.int64)
    counts[: len(counted_records)] = counted_records[:, -1]
    hashes, record_index, raw_counts = _sum_by_hash(
        functools.reduce(joined, key_columns), counts
    )
    fields = raw_counts[:, None] * ~np.isin(np.arange(table.n_fields), (TWICE, OFTEN))
    if table.n_fields > 1:
        deltas = decode_records(_CORRECTIONS, 1 + N_FIELDS)
        delta_hashes, _, deltas = _sum_by_hash(
            deltas[:, 0], deltas[:, 1:].view(np.int64)
        )
        fields[hashes.searchsorted(delta_hashes), :N_FIELDS] += deltas
    table.write_shard(blobs["part"][0].as_py(), hashes, fields)

    is_predicted = hashes != START
    counts = fields[is_predicted, COUNT]
    spectrum = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
    sums = pa.table(
        {"sums": [[raw_counts[is_predicted].sum(), counts.sum(), *spectrum]]}
    )
    repeated = np.flatnonzero((raw_counts > 1) & (n > 1))
    prefixes, suffixes = (key_columns[side][record_index[repeated]] for side in (0, -1))
    corrections = _lower_order_corrections(
        prefixes, suffixes, raw_counts[repeated], fields[repeated, COUNT]
    )
    corrections = encode_blobs(
        corrections, leading_bits(corrections[:, 0].view(np.uint64), table.shard_bits)
    )
    return pa.concat_tables([pa.table(corrections), sums], promote_options="default")


def _lower_order_corrections(
    prefixes: np.ndarray,
    suffixes: np.ndarray,
    raw_counts: np.ndarray,
    adjusted_counts: np.ndarray,
) -> np.ndarray:
    """Compute deltas for order n - 1, which initially treats each n-gram occurrence as distinct."""
    deltas = np.zeros((2, len(raw_counts), N_FIELDS), np.int64)
    prefix_deltas, suffix_deltas = deltas
    suffix_deltas[:, COUNT] = 1 - raw_counts
    prefix_deltas[:, TOTAL] = adjusted_counts - raw_counts
    prefix_deltas[:, ONCE] = (adjusted_counts == 1) - raw_counts
    prefix_deltas[:, TWICE] = adjusted_counts == 2
    prefix_deltas[:, OFTEN] = adjusted_counts >= 3
    hashes, _, summed_deltas = _sum_by_hash(
        np.r_[prefixes, suffixes], deltas.reshape(-1, N_FIELDS)
    )
    return np.column_stack([hashes.view(np.int64), summed_deltas])
