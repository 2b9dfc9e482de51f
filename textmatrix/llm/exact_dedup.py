"""Exact deduplication by full-text comparison in Patricia tries.

Length and hash only determine a text's partition; equality is checked byte by byte in that
partition's trie. Each input batch shuffles a text only once, on a *representative* row, so even a
text that makes up a third of the corpus does not overload a task. The partition count scales with
the data size. If a trie still exceeds its memory limit, it spills whole subtrees back to Spark to
be repartitioned in another pass.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, length, lit, when, xxhash64

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import materialize, shuffle_cleanup
from textmatrix.llm.arrays import split_batches_by_text_size, find_runs
from textmatrix.llm.corpus import (
    filter_by_doc_id,
    select_id_and_text,
    exclude_by_doc_id,
)
from textmatrix.llm.patricia import NODE_BYTES, ROW_BYTES, PatriciaTrie
from textmatrix.operators.joins import attach

MAX_TRIE_BYTES = 128 << 20
BATCH_BYTES = 32 << 20
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# A representative has `copies` set, and keeps its `text` until it is resolved with a `group_size`.
_ROWS = (
    "doc_id long, text_sha256 string, copies long, text binary, "
    "keep_id long, group_size long, kept boolean"
)
_ARROW_ROWS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_sha256": pa.string(),
        "copies": pa.int64(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
    }
)


def exact_duplicates(
    docs: DataFrame, max_trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per ``(doc_id, text)`` row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null and empty
    texts are equal. Exactly one row per group is marked ``kept``, even if that row is duplicated:
    the one with the smallest id, with nulls last. A text longer than ``max_trie_bytes`` gets its
    own trie. An empty table produces no rows.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).withColumn("text", col("text").cast("binary"))
    with shuffle_cleanup(spark):
        pre_aggregated = texts.mapInArrow(_choose_representatives, _ROWS)
        tasks = _owners_needed(docs, max_trie_bytes)
        first_pass = rows = latest_pass = _ask_owners(
            pre_aggregated, tasks, 0, max_trie_bytes
        )
        for seed in itertools.count(1):
            spilled = latest_pass.filter("text IS NOT NULL")
            if not spilled.count():
                break
            tasks = _owners_needed(spilled, max_trie_bytes)
            latest_pass = _ask_owners(spilled, tasks, seed, max_trie_bytes)
            rows = rows.union(latest_pass)

    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    resolved = rows.filter("group_size IS NOT NULL")
    # In-batch duplicates hold their representative's id in `keep_id` and inherit its result.
    group_lookup = resolved.filter("copies > 1").selectExpr(
        "concat_ws(':', doc_id, text_sha256) AS delegate", "keep_id", "group_size"
    )
    batch_duplicates = first_pass.filter("copies IS NULL").selectExpr(
        "concat_ws(':', keep_id, text_sha256) AS delegate",
        "doc_id",
        "false AS kept",
        "text_sha256",
    )
    batch_duplicates = attach(batch_duplicates, group_lookup.distinct(), ["delegate"])
    return resolved.select(columns).union(batch_duplicates.select(columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id ``exact_duplicates`` keeps, with all columns.

    Rows with a null id are never dropped in favor of another id. Rows with the same id and text
    are deduplicated to one.
    """
    id_flags = materialize(
        exact_duplicates(docs)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("stays"), bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    remaining = exclude_by_doc_id(docs, id_flags.filter("NOT stays"))
    # Only a retained id with at least one row not marked `kept` can have the same text twice.
    if (repeated_ids := id_flags.filter("stays OR doc_id IS NULL")).isEmpty():
        return remaining
    affected = filter_by_doc_id(remaining, repeated_ids).union(
        remaining.filter("doc_id IS NULL")
    )
    unaffected = exclude_by_doc_id(remaining, repeated_ids).filter("doc_id IS NOT NULL")
    return unaffected.union(affected.dropDuplicates(["doc_id", "text"]))


def _owners_needed(rows: DataFrame, max_trie_bytes: int) -> int:
    """Estimate the partition count that keeps each trie at about a quarter of its size limit."""
    sizes = rows.selectExpr("count(*)", "coalesce(sum(octet_length(string(text))), 0)")
    n_rows, n_bytes = sizes.first()
    n_bytes += n_rows * (2 * NODE_BYTES + ROW_BYTES)
    n_partitions = min(n_rows, math.ceil(4 * n_bytes / max_trie_bytes))
    return max(get_shuffle_partitions(rows.sparkSession), n_partitions)


def _ask_owners(
    rows: DataFrame, tasks: int, seed: int, max_trie_bytes: int
) -> DataFrame:
    """Partition representatives by length and hash, then resolve them. Other rows pass through."""
    content_hash = xxhash64(lit(seed), length("text"), "text_sha256")
    partition_key = when(col("text").isNotNull(), content_hash).otherwise(
        xxhash64("doc_id")
    )
    repartitioned = rows.repartition(tasks, partition_key)
    return materialize(
        repartitioned.mapInArrow(
            lambda batches: _resolve_in_memory(batches, max_trie_bytes), _ROWS
        )
    )


def _normalize_whitespace(text: bytes) -> bytes:
    """Collapse each run of whitespace to one space. Much faster than a regular expression."""
    text = text.translate(_TO_SPACES)
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text


def _choose_representatives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        texts = (_normalize_whitespace(text.as_py()) for text in batch["text"])
        encoded = pa.array(texts, pa.binary()).dictionary_encode()
        rows = pa.record_batch({"code": encoded.indices, "doc_id": batch["doc_id"]})
        rows = rows.sort_by([("code", "ascending"), ("doc_id", "ascending")])
        codes = rows["code"].to_numpy()
        run_starts, copies = find_runs(codes)
        is_duplicate = np.arange(len(codes)) != run_starts[codes]
        digests = [_sha256(text.as_buffer()) for text in encoded.dictionary]
        columns = [
            rows["doc_id"],
            pa.array(digests).take(codes),
            pa.array(copies[codes], mask=is_duplicate),
            encoded.dictionary.take(pa.array(codes, mask=is_duplicate)),
            rows["doc_id"].take(run_starts[codes]),
            pa.nulls(len(codes), pa.int64()),
            pa.nulls(len(codes), pa.bool_()),
        ]
        yield pa.record_batch(columns, schema=_ARROW_ROWS)


def _resolve_in_memory(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve representatives whose subtree fits in memory, and emit spilled ones with their text."""
    trie = PatriciaTrie()
    for batch in batches:
        passthrough_mask, spilled = np.ones(len(batch), bool), []
        columns = (batch[name].to_pylist() for name in ("doc_id", "copies", "text"))
        for i, (doc_id, copies, text) in enumerate(zip(*columns)):
            if text is not None and trie.insert(text, (doc_id, copies)):
                passthrough_mask[i] = False
                while trie.root.n_bytes > max_bytes and trie.root.n_strings > 1:
                    spilled.append(trie.spill())
        yield batch.filter(passthrough_mask).cast(_ARROW_ROWS)
        yield from _rows_to_batches(
            {
                "doc_id": doc_id,
                "text_sha256": _sha256(text),
                "copies": copies,
                "text": text,
            }
            for text, node in itertools.chain(*spilled)
            for doc_id, copies in node.entries
        )
    yield from _rows_to_batches(_iter_dedup_results(trie))


def _iter_dedup_results(trie: PatriciaTrie) -> Iterator[dict]:
    for text, node in trie.terminals():
        ids, copies = zip(*node.entries)
        group = {
            "text_sha256": _sha256(text),
            "keep_id": node.owner,
            "group_size": sum(copies),
        }
        keep_index = ids.index(node.owner)
        for i, doc_id in enumerate(ids):
            yield {
                **group,
                "doc_id": doc_id,
                "copies": copies[i],
                "kept": i == keep_index,
            }


def _sha256(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _rows_to_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(chunk, _ARROW_ROWS)
