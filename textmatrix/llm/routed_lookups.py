"""Distributed hash lookups in ``HashArrays`` that are too large for a single worker.

Each batch routes its distinct hashes to the tasks that memory-map the matching shards, and a second
shuffle returns the rows. A shard is therefore opened once for the requests of all batches, a worker
accesses only the shards of its own tasks, and lookup cost is independent of the number of shards.
"""

import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.llm.arrays import segment_ids, find_runs
from textmatrix.llm.blobs import BLOBS_SCHEMA, encode_blobs, decode_blobs
from textmatrix.llm.hash_arrays import HashArrays, leading_bits
from textmatrix.sources.positioned_lines import escape_glob

# Shared by requests and responses. `table` indexes the list of tables, and `part` is the shard id.
MESSAGES_SCHEMA = f"{BLOBS_SCHEMA}, batch long, table long"


def build_requests(
    batch_id: int, table_id: int, table: HashArrays, hashes: np.ndarray
) -> pa.RecordBatch:
    """Build ``MESSAGES_SCHEMA`` requests that look up a batch's distinct hashes in one table."""
    hashes = np.sort(hashes)
    hashes = hashes[find_runs(hashes)[0]]
    shard_blobs = encode_blobs(hashes[:, None], leading_bits(hashes, table.shard_bits))
    return _add_routing_columns(
        shard_blobs, pa.repeat(batch_id, len(shard_blobs)), table_id
    )


def serve_requests(requests: DataFrame, tables: Sequence[HashArrays]) -> DataFrame:
    """Return ``MESSAGES_SCHEMA`` responses to the requests from ``build_requests``.

    A shard is memory-mapped in place if its directory is mounted. Otherwise Spark reads it and
    shuffles it along with its requests. With fewer shards than tasks, requests are salted by
    ``lane`` to spread each shard's work across several tasks.
    """
    spark = requests.sparkSession
    n_partitions = get_shuffle_partitions(requests.sparkSession)
    n_salts = math.ceil(n_partitions / min(1 << table.shard_bits for table in tables))
    rows = requests.selectExpr(
        "*", f"pmod(hash(batch), {n_salts}) AS lane", "binary(NULL) AS content"
    )
    for table_id, table in enumerate(tables):
        if not table.is_mounted:
            rows = rows.unionByName(
                _read_shard_files(spark, table_id, table, n_salts),
                allowMissingColumns=True,
            )
    return (
        rows.repartition(n_partitions, "table", "part", "lane")
        .sortWithinPartitions("table", "part", asc_nulls_first("batch"))
        .mapInArrow(functools.partial(_serve_batches, tables=tables), MESSAGES_SCHEMA)
    )


def rows_from_responses(
    responses: pa.Table, table_id: int, table: HashArrays, hashes: np.ndarray
) -> np.ndarray:
    """Decode all responses to a batch into one row per hash passed to ``build_requests``."""
    table_responses = responses.filter(pc.field("table") == table_id).sort_by("part")
    order = np.argsort(hashes)
    row_idx = np.empty(len(hashes), np.int64)
    sorted_hashes = hashes.take(order)
    row_idx[order[:1]], row_idx[order[1:]] = 0, np.cumsum(
        sorted_hashes[1:] != sorted_hashes[:-1]
    )
    return decode_blobs(table_responses, table.field_type, table.n_fields).take(
        row_idx, axis=0
    )


def _read_shard_files(
    spark: SparkSession, table_id: int, table: HashArrays, n_salts: int
) -> DataFrame:
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"{table.name}-*.arrow"
    )
    return reader.load(escape_glob(unquote(table.folder))).selectExpr(
        f"{table_id}L AS table",
        "bigint(regexp_extract(path, '([0-9]+)[.]arrow$')) AS part",
        f"explode(sequence(0, {n_salts - 1})) AS lane",
        "content",
    )


def _serve_batches(
    batches: Iterable[pa.RecordBatch], tables: Sequence[HashArrays]
) -> Iterator[pa.RecordBatch]:
    current_key = shard = None
    for batch in batches:
        table_ids = batch["table"].to_numpy()
        shard_ids = batch["part"].to_numpy()
        for start, length in zip(*find_runs(table_ids, shard_ids)):
            rows = batch[start : start + length]
            table_id = int(table_ids[start])
            shard_id = shard_ids[start]
            if current_key != (table_id, shard_id):
                content = rows["content"][0].as_buffer()
                current_key = (table_id, shard_id)
                shard = tables[table_id].open_shard(shard_id, content)
            if rows := rows[rows["batch"].null_count :]:
                results = shard.look_up(decode_blobs(rows, np.uint64, 1).ravel())
                request_ids = segment_ids(
                    rows["n_bytes"].to_numpy() // np.dtype(np.uint64).itemsize
                )
                responses = encode_blobs(results, request_ids).set_column(
                    0, "part", rows["part"]
                )
                yield _add_routing_columns(responses, rows["batch"], table_id)


def _add_routing_columns(
    blobs: pa.RecordBatch, batches: pa.Array, table_id: int
) -> pa.RecordBatch:
    table_ids = pa.repeat(table_id, len(blobs))
    return blobs.append_column("batch", batches).append_column("table", table_ids)
