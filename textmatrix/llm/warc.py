"""Store web pages as WARC archives, with an index for URL lookups without a full scan."""

import itertools
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    when,
)

from textmatrix.cluster.filesystem import is_complete, new_output
from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import create_local_df, materialize, temporary_scratch
from textmatrix.llm import capture_index, urls, warc_records
from textmatrix.llm.arrays import slice_by_weight, slice_by_text_bytes
from textmatrix.llm.corpus import sanitize_text
from textmatrix.llm.task_files import AtomicFileWriter, as_uri, open_file
from textmatrix.operators.joins import attach

ARCHIVE_BYTES = 1 << 30
# Records in the same archive byte range of this size are read by one task, in offset order.
READ_RANGE_BYTES = 1 << 20
BATCH_BYTES = 2 << 20

_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_collection(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    block_lines: int = capture_index.BLOCK_LINES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``archives`` and build the ``index``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisits. Duplicates of that same row
    are also responses, as are pages with no duplicate that has an id. Null html is written as an
    empty payload, and a null URL is indexed as an empty one. Records are never split across
    archives. Empty input produces an empty collection. ``output_dir`` must not exist, and is
    marked complete on success.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives_uri = as_uri(spark, f"{output_dir}/archives")
    pages = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    originals = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias("first"),
        )
        .filter("copies > 1")
        .selectExpr(
            "content", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    with new_output(spark, output_dir), temporary_scratch(spark):
        captures = (
            attach(pages, originals, ["content"], "left")
            .drop("content")
            .mapInArrow(
                lambda batches: _write_archives(
                    batches, archives_uri, date, archive_bytes
                ),
                "url string, offset long, length long, archive string",
            )
        )
        keyed_df = materialize(
            captures.withColumn("key", urls.url_key(col("url"))).drop("url")
        )
        capture_index.write_index(keyed_df, f"{output_dir}/index", block_lines)


def fetch(urls_df: DataFrame, collection_dir: str) -> DataFrame:
    """Fetch each record whose URL key matches that of a ``url`` in ``urls_df``, exactly once.

    Returns ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)``.
    A revisit has the size and digest of the full payload, but a null ``payload``.
    """
    return _fetch(
        urls_df.select(urls.url_key(col("url")).alias("key")),
        collection_dir,
        as_prefix=False,
    )


def fetch_domain(spark: SparkSession, collection_dir: str, domain: str) -> DataFrame:
    """Like ``fetch``, for all pages of a domain and its subdomains, on any port."""
    domain_key = substring_index(urls.url_key(lit(domain)), ")", 1)
    delimiters = create_local_df(spark, "ending string", {"ending": [")", ",", ":"]})
    return _fetch(
        delimiters.select(concat(domain_key, "ending").alias("key")),
        collection_dir,
        as_prefix=True,
    )


def _fetch(keys: DataFrame, collection_dir: str, as_prefix: bool) -> DataFrame:
    if not is_complete(keys.sparkSession, collection_dir):
        raise FileNotFoundError(f"{collection_dir} is not a complete collection")
    archives_uri = as_uri(keys.sparkSession, f"{collection_dir}/archives")
    range_id = expr(f"offset div {READ_RANGE_BYTES}")
    return (
        capture_index.look_up(keys, f"{collection_dir}/index", as_prefix)
        .drop("key")
        .repartition(get_shuffle_partitions(keys.sparkSession), "archive", range_id)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            lambda batches: _read_records(batches, archives_uri), _RECORDS_SCHEMA
        )
    )


def _serialize_records(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for rows in slice_by_text_bytes(batch["payload"], BATCH_BYTES):
            for page in batch[rows].to_pylist():
                original = page.pop("original_id"), page.pop("original_url")
                if original[0] in (None, page["page_id"]):
                    original = None
                yield page["url"], warc_records.page_record(
                    **page, date=date, original=original
                )


def _write_archives(
    batches: Iterable[pa.RecordBatch], archives_uri: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = _serialize_records(batches, date)
    for first in records:
        writer = AtomicFileWriter(archives_uri)
        captures = []
        writer.write(warc_records.info_record(date, first[1]))
        for url, record in itertools.chain([first], records):
            captures.append(
                {"url": url, "offset": writer.write(record), "length": len(record)}
            )
            if writer.size >= archive_bytes:
                break
        filenames = pa.repeat(writer.publish(".warc.gz"), len(captures))
        yield pa.RecordBatch.from_pylist(captures).append_column("archive", filenames)


def _read_records(
    batches: Iterable[pa.RecordBatch], archives_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_weight(batch["length"].to_numpy(), BATCH_BYTES):
            for filename, captures in itertools.groupby(
                batch[rows].to_pylist(), itemgetter("archive")
            ):
                with open_file(archives_uri, filename) as file:
                    members = [
                        file.read_at(capture["length"], capture["offset"])
                        for capture in captures
                    ]
                records = list(map(warc_records.parse_page_record, members))
                yield pa.RecordBatch.from_pylist(records, _RECORDS_ARROW_SCHEMA)
