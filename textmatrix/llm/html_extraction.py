"""Extract the main text of web pages by removing content repeated across a host.

The token streams of a host's pages are concatenated and indexed in a suffix array to find every
long substring that occurs on multiple pages. These substrings make up the host's template. The
region with the most non-template words is selected as the main text and stripped of the template.
Markup heuristics handle what repetition cannot detect: comments and ads that differ on every page,
and the templates of hosts with too few pages.

Large hosts are split into shards, each with its own suffix array. Counts are summed per host and
compared with a single threshold, so the output does not depend on the number of shards.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from textmatrix.cluster.partitioning import (
    get_shuffle_partitions,
    repartition_if_needed,
)
from textmatrix.cluster.scratch import materialize
from textmatrix.llm import urls
from textmatrix.llm.arrays import lengths_to_offsets, segment_ids, find_runs
from textmatrix.llm.corpus import sanitize_text
from textmatrix.llm.host_repeats import (
    ShardedPages,
    find_frequent_substrings,
    host_page_counts,
)
from textmatrix.llm.html_blocks import Page
from textmatrix.llm.page_layout import (
    DECLARED,
    LOOSE,
    OUTSIDE,
    block_roles,
    main_content_range,
)
from textmatrix.llm.page_streams import (
    PARSED_SCHEMA,
    TokenStream,
    concatenate,
    distinct_pages,
    parse_batches,
)
from textmatrix.llm.suffix_array import coverage_mask, ngram_page_counts
from textmatrix.operators.joins import attach

# Target bytes of HTML per suffix array and per task.
SHARD_BYTES, TASK_BYTES = 2 << 20, 16 << 20
MIN_SHARD_PAGES = 16
# Drop the whole block if this fraction of its words is template, e.g. a byline with a varying date.
WHOLE_BLOCK_SHARE = 0.7
# A page that would retain less of its text is treated as a near-duplicate, not an empty template.
MIN_KEPT_SHARE = 0.1


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying repeated substrings as template.

    A substring of ``min_tokens`` tokens is template if it occurs on at least ``min_pages`` and
    ``min_share`` of a host's pages. Tokens are words and block-level start tags. A host may have
    many layouts, so repeated blocks at both the start and end of a page need only ``layout_share``.

    Articles quote each other, so within explicitly marked-up main content a repeat is removed only
    if it meets ``article_pages`` and ``article_share``. Whole blocks are also removed as notices if
    they meet ``notice_pages`` and ``notice_share`` in the same position, at the start or end of the
    article.
    """

    min_tokens: int = 8
    min_pages: int = 3
    min_share: float = 0.1
    layout_share: float = 0.01
    article_pages: int = 8
    article_share: float = 0.8
    notice_pages: int = 16
    notice_share: float = 0.5

    def lowest_bar(self) -> tuple[int, float]:
        """Return the lowest page count and share thresholds across all rules."""
        shares = (
            self.min_share,
            self.layout_share,
            self.article_share,
            self.notice_share,
        )
        return min(self.min_pages, self.article_pages, self.notice_pages), min(shares)


def extract_main_text(
    pages_df: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(page_id, url, text, n_template_words)`` for each ``(page_id, url, html)`` row.

    ``text`` contains the page's blocks in order, joined by blank lines, with character references
    decoded and whitespace normalized. The headline is always kept. ``n_template_words`` counts the
    words removed by the suffix array that the markup heuristics alone would have kept.

    Null or empty HTML yields empty text; malformed or very long HTML is parsed in full. Pages with
    identical blocks, such as duplicate rows, count as one page and get the same text. Ties between
    regions go to the first. Pages without a host are processed independently. Empty input returns
    no rows.
    """
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        urls.host(col("url")).alias("host"),
        sanitize_text("html"),
    )
    host_stats_df = materialize(
        pages_df.groupBy("host").agg(
            expr("sum(octet_length(html)) n_bytes"), expr("count(*) n")
        )
    )
    n_shards = expr(
        f"least(ceil(n_bytes / {shard_bytes}), n div {MIN_SHARD_PAGES}) AS shards"
    )
    large_hosts_df = host_stats_df.select("host", n_shards).filter(
        "shards > 1 AND host != ''"
    )
    n_tasks = math.ceil(
        (host_stats_df.agg(F.sum("n_bytes")).first()[0] or 0) / TASK_BYTES
    )

    parsed_df = repartition_if_needed(pages_df, "page_id", "url").mapInArrow(
        parse_batches, PARSED_SCHEMA
    )
    shard_expr = "if(host = '', xxhash64(page_id, content), pmod(xxhash64(page_id, url), shards))"
    joined_df = attach(parsed_df, large_hosts_df, ["host"], "left").fillna(
        {"shards": 1}
    )
    num_partitions = max(get_shuffle_partitions(pages_df.sparkSession), n_tasks)
    shards = ShardedPages(
        joined_df.withColumn("shard", expr(shard_expr)), num_partitions
    )

    def extract_shard(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        unique_pages = distinct_pages(shard)
        stream = concatenate(list(unique_pages.values()))
        n_pages = len(unique_pages)
        if shard["shards"][0].as_py() == 1:
            page_counts = ngram_page_counts(
                stream.tokens, stream.page, thresholds.min_tokens
            )
        else:
            page_counts = host_page_counts(stream, thresholds.min_tokens, metadata)
            n_pages = metadata["n_pages"][0].as_py() if metadata else n_pages
        coverage = _TemplateCoverage(stream, page_counts, n_pages, thresholds)
        unique_pages = {
            content: page.decode() for content, page in unique_pages.items()
        }
        results = dict(
            zip(
                unique_pages,
                _extract_shard_texts(list(unique_pages.values()), coverage),
            )
        )
        texts, n_words = zip(*map(results.get, shard["content"].to_pylist()))
        result_columns = {
            "text": pa.array(texts),
            "n_template_words": pa.array(n_words),
        }
        return pa.table(
            {"page_id": shard["page_id"], "url": shard["url"], **result_columns}
        )

    frequent_df = find_frequent_substrings(
        shards, thresholds.min_tokens, *thresholds.lowest_bar()
    )
    output_schema = "page_id long, url string, text string, n_template_words long"
    return shards.apply_with(
        frequent_df.limit(0) if large_hosts_df.isEmpty() else frequent_df,
        extract_shard,
        output_schema,
    )


@dataclass(frozen=True)
class _TemplateCoverage:
    """Token masks for each template rule, based on the substring page counts in ``sharing``."""

    stream: TokenStream
    sharing: np.ndarray
    n_pages: int
    template: TemplateThresholds

    def anywhere(self, min_pages: int, min_share: float) -> np.ndarray:
        """Return a mask of the words in repeats that meet both thresholds, at any position."""
        length = self.template.min_tokens
        word_mask = (
            coverage_mask(self._often(min_pages, min_share), length)
            & self.stream.is_word
        )
        # A repeat that extends only a few words into a block is a coincidental match.
        _, run_lengths = find_runs(word_mask)
        return self._whole_blocks(word_mask) | word_mask & np.repeat(
            run_lengths >= length, run_lengths
        )

    def layouts(self) -> np.ndarray:
        """Return a mask of the words in repeated blocks at both the start and end of a page."""
        is_frequent = self._often(self.template.min_pages, self.template.layout_share)
        starts, lengths = find_runs(self.stream.page)
        page_bounds = np.array([starts, starts + lengths - 2])
        anchors = np.zeros_like(is_frequent)
        anchors[
            page_bounds[
                :,
                coverage_mask(is_frequent, self.template.min_tokens)[page_bounds].all(
                    axis=0
                ),
            ]
        ] = True
        return self._anchored(is_frequent, anchors)

    def notices(self) -> np.ndarray:
        """Return a mask of the words in blocks that most pages have at the same region boundary."""
        is_frequent = self._often(
            self.template.notice_pages, self.template.notice_share
        )
        return self._anchored(is_frequent, self.stream.is_edge)

    def _often(self, min_pages: int, min_share: float) -> np.ndarray:
        return self.sharing >= max(min_pages, min_share * self.n_pages)

    def _anchored(self, is_frequent: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return a word mask of the blocks covered by a contiguous repeat overlapping an anchor."""
        length = self.template.min_tokens
        run_ids = segment_ids(find_runs(is_frequent)[1])
        has_anchor = (
            np.bincount(run_ids, coverage_mask(anchors[::-1], length)[::-1]) > 0
        )
        return self._whole_blocks(
            coverage_mask(is_frequent & has_anchor[run_ids], length)
        )

    def _whole_blocks(self, token_mask: np.ndarray) -> np.ndarray:
        is_word = self.stream.is_word
        block_ids = self.stream.block
        min_covered = WHOLE_BLOCK_SHARE * np.bincount(block_ids, is_word)
        return (
            is_word
            & (np.bincount(block_ids, token_mask & is_word) >= min_covered)[block_ids]
        )


def _extract_shard_texts(
    pages: list[Page], coverage: _TemplateCoverage
) -> Iterator[tuple[str, int]]:
    """Yield the main text and template word count of each distinct page in a shard."""
    stream = coverage.stream
    thresholds = coverage.template
    is_sitewide = coverage.anywhere(thresholds.article_pages, thresholds.article_share)
    is_common = coverage.anywhere(thresholds.min_pages, thresholds.min_share)
    is_template = is_common | coverage.layouts()
    is_notice = is_sitewide | coverage.notices()

    n_words = np.bincount(stream.block, stream.is_word).tolist()
    n_content_words = np.bincount(stream.block, stream.is_word & ~is_template).tolist()
    has_template = (np.bincount(stream.page, is_template) > 0).tolist()
    bounds = lengths_to_offsets([len(page.blocks) + 1 for page in pages]).tolist()
    roles = [
        [
            *block_roles(
                page, n_words[start:end], n_content_words[start:end], page_has_template
            ),
            OUTSIDE,
        ]
        for page, start, end, page_has_template in zip(
            pages, bounds, bounds[1:], has_template
        )
    ]
    token_roles = np.concatenate(roles)[stream.block]
    is_main = stream.is_word & (token_roles != OUTSIDE)

    # Apply the strictest rules that retain enough of each page. Near-duplicates therefore keep
    # their shared article but still lose site-wide boilerplate.
    is_removed = np.zeros_like(is_main)
    min_kept = MIN_KEPT_SHARE * np.bincount(stream.page, is_main)
    for loose_mask, declared_mask in (
        (is_sitewide, is_sitewide),
        (is_common, is_notice),
        (is_template, is_notice),
    ):
        stricter_mask = (token_roles == LOOSE) & loose_mask | (
            token_roles == DECLARED
        ) & declared_mask
        meets_min_kept = np.bincount(stream.page, is_main & ~stricter_mask) >= min_kept
        is_removed = np.where(meets_min_kept[stream.page], stricter_mask, is_removed)

    is_kept = is_main & ~is_removed
    n_removed = np.bincount(stream.page, is_removed)
    n_kept = np.bincount(stream.block, is_kept).tolist()
    offsets = stream.words.offsets

    def filter_block_text(text: str, block_id: int) -> str:
        if n_kept[block_id] == n_words[block_id]:
            return text
        token_slice = slice(offsets[block_id], offsets[block_id + 1])
        return " ".join(
            itertools.compress(
                text.split(" "), is_kept[token_slice][stream.is_word[token_slice]]
            )
        )

    for page, start, end, page_roles, n_template_words in zip(
        pages, bounds, bounds[1:], roles, n_removed
    ):
        word_counts = n_kept[start : end - 1]
        block_range = (
            range(len(word_counts))
            if DECLARED in page_roles
            else main_content_range(page.blocks, word_counts)
        )
        texts = (
            filter_block_text(page.blocks[k].text, start + k)
            for k in block_range
            if word_counts[k]
        )
        yield "\n\n".join(texts), int(n_template_words)
