"""Find substrings that are frequent across a host's pages, with exact counts over all its shards.

Emitting every substring would shuffle many times the input size. Instead, each shard's suffix array
first emits only those whose page count exceeds a local threshold, along with the excess. For a
substring that is frequent on the host, the total excess has a known lower bound. The few candidates
that reach this bound are then counted in every shard.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    sort_array,
)

from textmatrix.llm.arrays import find_runs
from textmatrix.llm.page_streams import TokenStream, concatenate, distinct_pages
from textmatrix.llm.suffix_array import ngram_page_counts
from textmatrix.operators.grouping import sum_by_key

# Local threshold as a fraction of the minimum share. It shifts work between the two passes but
# does not affect the result.
MIN_COUNT_FACTOR = 0.75

_HOST_COLUMNS = ["host", "shards", "n_pages"]
_COUNTS_SCHEMA = "host string, shards long, n_pages long, substring long, n double"


class ShardedPages:
    """``PARSED_SCHEMA`` pages with a ``shard`` id and their host's shard count, ``shards``.

    All passes belong to one query and read all columns, so Spark reuses a single shuffle and no
    page is parsed, shuffled or stored twice.
    """

    def __init__(self, parsed_df: DataFrame, num_partitions: int):
        self._partitions = num_partitions
        self._dealt = parsed_df.repartition(num_partitions, "host", "shard")

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the pages of each shard."""
        return self._grouped(self._dealt).applyInArrow(func, schema)

    def apply_with(
        self, metadata_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's pages, cogrouped with ``(host, shard, ...)`` metadata."""

        def apply_if_nonempty(pages: pa.Table, metadata: pa.Table) -> pa.Table:
            return func(pages, metadata) if pages else pa.table({})

        metadata_df = self._grouped(
            metadata_df.repartition(self._partitions, "host", "shard")
        )
        return (
            self._grouped(self._dealt)
            .cogroup(metadata_df)
            .applyInArrow(apply_if_nonempty, schema)
        )

    @staticmethod
    def _grouped(df: DataFrame):
        return df.toDF(*df.columns).groupBy("host", "shard")


def find_frequent_substrings(
    shards: ShardedPages, length: int, min_pages: int, min_share: float
) -> DataFrame:
    """Return ``(host, shard, n_pages, substrings, counts)`` metadata for multi-shard hosts.

    ``substrings`` holds the sorted hashes of all sequences of ``length`` tokens that occur on at
    least ``min_pages`` and ``min_share`` of the host's distinct pages. ``counts`` holds their page
    counts. Each list is at most 1 / ``min_share`` times the host's mean page length. Hosts with no
    frequent substrings are omitted.
    """

    def find_candidates(
        stream: TokenStream, metadata: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        page_counts = ngram_page_counts(stream.tokens, stream.page, length)
        excess = page_counts - MIN_COUNT_FACTOR * min_share * (stream.page[-1] + 1)
        positions = np.flatnonzero((excess > 0) & stream.within_page(length))
        hashes, first_indices = np.unique(
            stream.substring_hashes(length)[positions], return_index=True
        )
        return hashes, excess[positions[first_indices]]

    def count_candidates(
        stream: TokenStream, metadata: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        positions, indices = _locate_substrings(
            stream, length, candidates := _flatten_list_column(metadata, "substrings")
        )
        matched_indices = np.unique(indices << 32 | stream.page[positions]) >> 32
        starts, n_pages = find_runs(matched_indices)
        return candidates[matched_indices[starts]], n_pages

    min_count = greatest(lit(min_pages), min_share * col("n_pages"))
    page_counts_df = _count_distinct_pages(shards)
    # The 1e-3 tolerance allows for floating-point error in the sum.
    min_excess = min_count - MIN_COUNT_FACTOR * min_share * col("n_pages") - 1e-3
    candidates_df = _to_host_summaries(
        _sum_by_host(shards, page_counts_df, find_candidates).filter(
            col("n") >= min_excess
        )
    )
    metadata_df = page_counts_df.unionByName(
        candidates_df.drop("counts"), allowMissingColumns=True
    )
    return _to_host_summaries(
        _sum_by_host(shards, metadata_df, count_candidates).filter(
            col("n") >= min_count
        )
    )


def host_page_counts(
    stream: TokenStream, length: int, metadata: pa.Table
) -> np.ndarray:
    """Look up host-wide ``ngram_page_counts`` in ``metadata``. Infrequent substrings get zero."""
    positions, indices = _locate_substrings(
        stream, length, _flatten_list_column(metadata, "substrings")
    )
    page_counts = np.zeros(len(stream.tokens))
    page_counts[positions] = _flatten_list_column(metadata, "counts")[indices]
    return page_counts


def _count_distinct_pages(shards: ShardedPages) -> DataFrame:
    """Return per-shard metadata with the host's distinct page count, ``n_pages``.

    Rows with ``copy`` set identify duplicate pages that are counted by another shard.
    """

    def get_distinct_contents(pages: pa.Table) -> pa.Table:
        group_keys = ["host", "shards", "content", "shard"]
        return (
            pages.filter(pc.field("shards") > 1)
            .group_by(group_keys, use_threads=False)
            .aggregate([])
        )

    content_shards_df = (
        shards.apply(
            get_distinct_contents, "host string, shards long, content long, shard long"
        )
        .groupBy("host", "shards", "content")
        .agg(sort_array(collect_list("shard")).alias("holders"))
    )
    duplicates_df = content_shards_df.selectExpr(
        "host", "content AS copy", "explode(slice(holders, 2, size(holders))) AS shard"
    )
    page_counts_df = content_shards_df.groupBy("host", "shards").agg(
        count("holders").alias("n_pages")
    )
    return _replicate_to_shards(page_counts_df).unionByName(
        duplicates_df, allowMissingColumns=True
    )


def _sum_by_host(
    shards: ShardedPages, metadata_df: DataFrame, count_func: Callable
) -> DataFrame:
    """Run ``count_func`` on the deduplicated shards of large hosts; sum by host and substring."""

    def count_shard(pages: pa.Table, metadata: pa.Table) -> pa.Table:
        if not metadata or not (
            owned_pages := pages.filter(~pc.field("content").isin(metadata["copy"]))
        ):
            return pa.table({})
        substrings, counts = count_func(
            concatenate(list(distinct_pages(owned_pages).values())), metadata
        )
        host_values = (
            owned_pages["host"][0],
            owned_pages["shards"][0],
            pc.max(metadata["n_pages"]),
        )
        columns = {
            name: pa.repeat(value, len(counts))
            for name, value in zip(_HOST_COLUMNS, host_values)
        }
        return pa.table(columns | {"substring": substrings, "n": counts.astype(float)})

    return sum_by_key(
        shards.apply_with(metadata_df, count_shard, _COUNTS_SCHEMA),
        [*_HOST_COLUMNS, "substring"],
    )


def _to_host_summaries(counts_df: DataFrame) -> DataFrame:
    sorted_counts = expr("sort_array(collect_list(struct(substring, n))) AS found")
    summaries_df = counts_df.groupBy(*_HOST_COLUMNS).agg(sorted_counts)
    return _replicate_to_shards(
        summaries_df.selectExpr(
            *_HOST_COLUMNS, "found.substring substrings", "found.n counts"
        )
    )


def _replicate_to_shards(hosts_df: DataFrame) -> DataFrame:
    return hosts_df.withColumn("shard", expr("explode(sequence(0L, shards - 1))")).drop(
        "shards"
    )


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _locate_substrings(
    stream: TokenStream, length: int, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stream position and ``sorted_hashes`` index of each matching substring."""
    hashes = stream.substring_hashes(length)
    indices = sorted_hashes.searchsorted(hashes)
    positions = np.flatnonzero(
        (indices < len(sorted_hashes)) & stream.within_page(length)
    )
    positions = positions[sorted_hashes[indices[positions]] == hashes[positions]]
    return positions, indices[positions]
