"""Detect benchmark passages in training documents, tolerating some word substitutions.

Documents are joined to the benchmark on spaced seeds, and each hit is verified by comparing the
surrounding text word by word. The corpus is scanned once and its texts are never shuffled. A small
benchmark is indexed and shipped to the scan tasks. For a large benchmark, only a Bloom filter is
shipped; the seeds that pass it are shuffled with a few words of context and joined to the benchmark
seeds in bounded-size tiles.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    expr,
    isnull,
    least,
    lit,
    to_json,
)

from textmatrix.cluster.partitioning import (
    get_shuffle_partitions,
    repartition_if_needed,
)
from textmatrix.cluster.scratch import materialize
from textmatrix.llm.arrays import split_batches_by_text_size
from textmatrix.llm.corpus import (
    select_id_and_text,
    materialize_in_batches,
    sanitize_text,
    exclude_by_doc_id,
)
from textmatrix.llm.hash_filter import HashFilter, build_filter
from textmatrix.llm.spaced_seeds import (
    HITS,
    MATCHES,
    SIGHTINGS,
    Seeds,
    Sightings,
    document_seeds,
    item_seeds,
    matches,
    verified_hits,
)
from textmatrix.operators.grouping import earliest_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.tiling import TILE_KEY, assign_tiles

# Maximum benchmark text size to ship to the scan tasks. Its index is about 20 times as large.
BLOCK_BYTES = 4 << 20
BATCH_BYTES = 4 << 20
TILE_SEEDS = 1 << 18


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: Seeds = Seeds(),
    block_bytes: int = BLOCK_BYTES,
    every_item: bool = True,
) -> DataFrame:
    """Find overlaps between ``(doc_id, text)`` documents and ``(item_id, text)`` benchmark items.

    Returns ``(doc_id, item_id, first_word, end_word, n_words, short)``: the document's word span
    containing the overlap, the number of item words matched in it, and whether the item has fewer
    than ``min_item_words`` words. Words are lowercased and compared on alphanumeric characters
    only; words with none are ignored.

    A prompt shared by many items matches all of them. If ``every_item`` is false, each passage is
    verified only once and attributed to the smallest id among the items that contain it.

    Null and empty texts never match, and long texts are not truncated. Items with identical text
    are deduplicated to their smallest id. Rows with the same id, including null, are aggregated
    together. An empty table produces no rows.
    """
    items = materialize(
        benchmark.groupBy(sanitize_text()).agg(expr("bigint(min(item_id)) AS id"))
    )
    n_bytes = items.selectExpr("sum(octet_length(text) + 1)").first()[0] or 0
    search = _search_in_scan if n_bytes <= block_bytes else _search_by_join
    keys = ["doc_id", "item_id", "short"]
    span_cols = ["first_word", "end_word"]
    span_aggs = F.min("first_word").alias("first_word"), F.max("end_word").alias(
        "end_word"
    )
    return (
        materialize_in_batches(
            search(select_id_and_text(docs), items, seeds, every_item), BATCH_BYTES
        )
        .groupBy(*keys, "chunk")
        .agg(*span_aggs, bit_or("found").alias("found"))
        .groupBy(*keys)
        .agg(*span_aggs, F.sum(bit_count("found")).alias("n_words"))
        .select("doc_id", "item_id", *span_cols, "n_words", "short")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: Seeds = Seeds()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, n_words, short_item_ids)`` per row of ``docs``.

    ``item_ids`` lists the smallest item id of each matched passage in ascending order; use
    ``find_overlaps`` to get all matching items. ``n_words`` is the size of the largest overlap.
    Matches on ``short`` items such as "Yes" are not evidence of contamination, so they are only
    reported in ``short_item_ids``. Rows with the same id, including null, get the same result.
    """
    join_key = to_json(array(col("doc_id").cast("long"))).alias("key")
    overlaps_by_doc = (
        find_overlaps(docs, benchmark, seeds, every_item=False)
        .groupBy(join_key)
        .agg(
            expr(
                "array_sort(collect_set(item_id) FILTER (WHERE NOT short)) AS item_ids"
            ),
            expr("max(n_words) FILTER (WHERE NOT short) AS n_words"),
            expr(
                "array_sort(collect_set(item_id) FILTER (WHERE short)) AS short_item_ids"
            ),
        )
    )
    return attach(
        docs.select("doc_id", join_key), overlaps_by_doc, ["key"], "left"
    ).selectExpr(
        "doc_id",
        "n_words IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(n_words, 0) AS n_words",
        "coalesce(short_item_ids, array()) AS short_item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: Seeds = Seeds(),
    for_short_items: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contamination`` considers clean, with all columns."""
    contaminated = find_overlaps(docs, benchmark, seeds, every_item=False)
    contaminated = contaminated if for_short_items else contaminated.filter("NOT short")
    if not contaminated.filter("doc_id IS NULL").isEmpty():
        docs = docs.filter("doc_id IS NOT NULL")
    return exclude_by_doc_id(docs, contaminated)


def _search_in_scan(
    texts: DataFrame, items: DataFrame, seeds: Seeds, every_item: bool
) -> DataFrame:
    columns = (
        column.combine_chunks()
        for column in items.select("id", "text").toArrow().columns
    )
    index = item_seeds(*columns, seeds).as_index(every_item)
    lengths = np.unique(index.lengths).tolist()
    seed_filter = HashFilter.of(index.seeds)

    def search_partition(batches):
        for candidates in _iter_document_seeds(batches, seeds, lengths, seed_filter):
            for hits in verified_hits(candidates, index, seeds, every_item):
                yield matches(hits, seeds.window)

    return texts.mapInArrow(search_partition, MATCHES)


def _search_by_join(
    texts: DataFrame, items: DataFrame, seeds: Seeds, every_item: bool
) -> DataFrame:
    def extract_item_seeds(batches):
        for batch in split_batches_by_text_size(batches, BATCH_BYTES // 4):
            yield from item_seeds(batch["id"], batch["text"], seeds).to_rows()

    def extract_doc_seeds(batches):
        for candidates in _iter_document_seeds(batches, seeds, lengths, seed_filter):
            yield from candidates.to_rows()

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = [
            tile.filter(pc.field("is_item") == is_item) for is_item in (False, True)
        ]
        if all(sides):
            candidates, index = map(Sightings.from_rows, sides)
            yield from verified_hits(
                candidates, index.as_index(every_item), seeds, every_item
            )

    item_seeds_df = materialize(
        repartition_if_needed(items, "text").mapInArrow(extract_item_seeds, SIGHTINGS)
    )
    capped_length = least("length", lit(seeds.window))
    lengths, n_seeds = item_seeds_df.select(
        collect_set(capped_length), count("*")
    ).first()
    seed_filter = build_filter(item_seeds_df.selectExpr("seed AS hash"), n_seeds)
    doc_seeds_df = materialize_in_batches(
        texts.mapInArrow(extract_doc_seeds, SIGHTINGS), BATCH_BYTES
    )

    bucket_exprs = (
        "*",
        f"pmod(seed, {1 + 2 * n_seeds // TILE_SEEDS}) AS list",
        "1 AS load",
    )
    left, right, _ = assign_tiles(
        doc_seeds_df.selectExpr(*bucket_exprs),
        item_seeds_df.selectExpr(*bucket_exprs),
        TILE_SEEDS,
    )
    hits = (
        left.withColumn("is_item", lit(False))
        .unionByName(right.withColumn("is_item", lit(True)))
        .repartition(get_shuffle_partitions(texts.sparkSession), *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(match_tile, HITS)
    )
    if not every_item:
        # Deduplicate across tiles: a hot seed spans several, and each reports its own first item.
        dedup_keys = ["doc_id", "start", "seed", "bits"]
        hits = earliest_by_key(
            hits, dedup_keys, [isnull("item_id"), "item_id", "item_start"]
        )
    return hits.mapInArrow(
        lambda batches: (matches(b, seeds.window) for b in batches), MATCHES
    )


def _iter_document_seeds(
    batches: Iterable[pa.RecordBatch],
    seeds: Seeds,
    item_lengths: list[int],
    seed_filter: HashFilter,
) -> Iterator[Sightings]:
    for batch in split_batches_by_text_size(batches, 2 * BATCH_BYTES):
        yield document_seeds(
            batch["doc_id"], batch["text"], seeds, item_lengths, seed_filter
        )
