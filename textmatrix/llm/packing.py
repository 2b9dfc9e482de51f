"""Pack tokenized documents into training sequences with online, bounded-space bin packing.

Each partition keeps a fixed number of windows (bins) open. A chunk is placed in the best-fitting
window; if none fits, the fullest is evicted. Windows still open at the end are merged across
partitions by repacking their chunks with best-fit decreasing. Only those leftovers are shuffled.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, desc, expr

from textmatrix.cluster.partitioning import estimate_stored_bytes
from textmatrix.llm.arrays import split_batches_by_text_size
from textmatrix.llm.corpus import select_id_and_text, materialize_in_batches
from textmatrix.llm.tokenizing import Encoder

ID_BYTES = 4
BATCH_BYTES = 5 << 20
# Stored bytes per task. Larger tasks reuse more encoded words and leave fewer windows open.
TASK_BYTES = 128 << 20
# Target number of leftover windows per merge task.
MERGED_WINDOWS = 2048
MAX_TOKENIZER_BYTES = 64 << 20

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PACKED_SCHEMA = f"{_CHUNKS_SCHEMA}, sequence_id long, offset long, leftover boolean"
_PACKED_TYPES = [*[pa.int64()] * 4, pa.binary(), pa.int64(), pa.int64(), pa.bool_()]


class Chunk(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    open_windows: int = 256,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and pack them into sequences of at most ``capacity`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)`` for each chunk, with
    ``ids`` encoded as little-endian 32-bit integers. Chunks in a sequence are contiguous from
    offset 0; sequence ids are unique but not consecutive.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, into full sequences and a remainder. Each row is
    treated as a separate document, even if its id is null or duplicated. Ties between windows go
    to the oldest. Empty input returns no rows. ``tokenizer_file`` is read on the driver and
    broadcast to the executors.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is larger than {MAX_TOKENIZER_BYTES} bytes")
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_partition(batches):
        chunks = _chunk_documents(
            batches, Encoder(tokenizer_json.value), end_id, capacity
        )
        return _windows_to_batches(
            pack_best_fit(chunks, capacity, open_windows), merged=False
        )

    def merge_leftovers(batches):
        chunks = (Chunk(**row) for batch in batches for row in batch.to_pylist())
        return _windows_to_batches(
            pack_best_fit(chunks, capacity, 2 * MERGED_WINDOWS), merged=True
        )

    texts = select_id_and_text(docs)
    n_tasks = max(
        sc.defaultParallelism, math.ceil(estimate_stored_bytes(docs) / TASK_BYTES)
    )
    packed = texts.coalesce(min(n_tasks, 2**31 - 1)).mapInArrow(
        pack_partition, _PACKED_SCHEMA
    )
    packed = materialize_in_batches(packed, BATCH_BYTES, row_values=capacity)
    leftovers = packed.filter("leftover")
    n_merge_tasks = max(
        1, math.ceil(leftovers.filter("offset = 0").count() / MERGED_WINDOWS)
    )
    merged = (
        leftovers.repartition(n_merge_tasks, "sequence_id")
        .sortWithinPartitions(desc("length"), "doc_id", "start")
        .select(*Chunk._fields)
        .mapInArrow(merge_leftovers, _PACKED_SCHEMA)
    )
    return packed.filter("NOT leftover").union(merged).drop("leftover")


def build_sequences(chunks: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Concatenate the chunks from ``pack`` into ``(sequence_id, n_tokens, ids)`` rows.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    pad_len = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding = expr(
        f"unhex(repeat('{pad_id.to_bytes(ID_BYTES, 'little').hex()}', {pad_len}))"
    )
    return sequences.withColumn("ids", concat("ids", padding))


def pack_best_fit(
    chunks: Iterable[Chunk], capacity: int, open_windows: int
) -> Iterator[tuple[list[Chunk], bool]]:
    """Pack by best fit, yielding each window's chunks and whether it was open at end of input."""
    windows: list[tuple[int, int, list[Chunk]]] = []
    for opened_at, chunk in enumerate(chunks):
        if chunk.length == capacity:
            yield [chunk], False
            continue
        # Windows are sorted by remaining capacity, so the first is the fullest.
        best_fit = bisect.bisect_left(windows, (chunk.length,))
        if best_fit < len(windows):
            remaining, opened_at, window_chunks = windows.pop(best_fit)
        else:
            if len(windows) == open_windows:
                yield windows.pop(0)[2], False
            remaining, window_chunks = capacity, []
        window_chunks.append(chunk)
        if remaining == chunk.length:
            yield window_chunks, False
        else:
            bisect.insort(windows, (remaining - chunk.length, opened_at, window_chunks))
    for _, _, window_chunks in windows:
        yield window_chunks, True


def _chunk_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[Chunk]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in split_batches_by_text_size(batches, 2 * BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, (begin, end) in zip(
            batch["doc_id"].to_pylist(), itertools.pairwise(offsets)
        ):
            doc_bytes = ids[begin:end].astype("<u4", copy=False).tobytes() + end_bytes
            n_tokens = len(doc_bytes) // ID_BYTES
            for start in range(0, n_tokens, capacity):
                chunk_bytes = doc_bytes[
                    start * ID_BYTES : (start + capacity) * ID_BYTES
                ]
                yield Chunk(
                    doc_id, start, len(chunk_bytes) // ID_BYTES, n_tokens, chunk_bytes
                )


def _windows_to_batches(
    windows: Iterator[tuple[list[Chunk], bool]], merged: bool
) -> Iterator[pa.RecordBatch]:
    """Convert windows to record batches, assigning sequence ids that are unique across tasks."""
    numbered = enumerate(windows, (2 * TaskContext.get().partitionId() + merged) << 32)
    while window_batch := list(itertools.islice(numbered, 256)):
        rows = [
            (*chunk, sequence_id, end - chunk.length, is_leftover)
            for sequence_id, (chunks, is_leftover) in window_batch
            for chunk, end in zip(
                chunks, itertools.accumulate(c.length for c in chunks)
            )
        ]
        columns = [
            pa.array(column, dtype) for column, dtype in zip(zip(*rows), _PACKED_TYPES)
        ]
        yield pa.record_batch(
            columns, [*Chunk._fields, "sequence_id", "offset", "leftover"]
        )
