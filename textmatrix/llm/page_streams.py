"""Serialize parsed pages for a shuffle and concatenate them into a token stream within a task."""

import json
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from textmatrix.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_ids,
    concat_ranges,
    slice_by_text_bytes,
)
from textmatrix.llm.html_blocks import Block, Page, Region, parse
from textmatrix.llm.words import Words, split_words, string_hashes

BATCH_BYTES = 4 << 20
# `packed` is the compressed page; `content` and `n_bytes` are its uncompressed hash and size.
PARSED_SCHEMA = (
    "page_id long, url string, host string, content long, n_bytes long, packed binary"
)
_CODEC = "zstd"
_REGION_SEPARATOR = "<|> "


class StoredPage(NamedTuple):
    """A page's markup as JSON, plus one line of ``TokenStream`` tokens per block.

    Counting repeats needs only the lines, so the markup is decoded just once, to select the text.
    """

    markup: bytes
    lines: bytes

    def decode(self) -> Page:
        """Deserialize into the original parsed ``Page``."""
        blocks, regions = json.loads(self.markup)
        lines = self.lines.decode().split("\n")
        texts = (
            line.removeprefix(_REGION_SEPARATOR).partition(" ")[2] for line in lines
        )
        blocks = [Block(text, *markup) for text, markup in zip(texts, blocks)]
        return Page(blocks, list(map(Region._make, regions)))


class TokenStream(NamedTuple):
    """Concatenated page tokens, with the block and page index of each token.

    A block consists of its tag and its words, preceded by a separator (``is_edge``) when the region
    changes. Each page ends with an extra block holding a separator and a unique sentinel token.
    """

    tokens: np.ndarray
    is_word: np.ndarray
    is_edge: np.ndarray
    block: np.ndarray
    page: np.ndarray
    words: Words

    def substring_hashes(self, length: int) -> np.ndarray:
        """Hash the ``length`` tokens starting at each position. Hashes are stable across tasks."""
        padded = np.pad(
            string_hashes(self.words.distinct)[self.words.codes], (0, length)
        )
        hashes = np.zeros(len(self.tokens), np.uint64)
        for shift in range(length):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[shift : shift + len(hashes)]
        return hashes.view(np.int64)

    def within_page(self, length: int) -> np.ndarray:
        """Return a mask of the positions where ``length`` tokens fit before the page's sentinel."""
        return (
            np.arange(len(self.tokens)) + length
            <= np.flatnonzero(self.tokens < 0)[self.page]
        )


def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ``(page_id, url, host, html)`` batches into ``PARSED_SCHEMA`` batches."""
    for batch in batches:
        for rows in slice_by_text_bytes(batch["html"], BATCH_BYTES):
            pages = map(parse, batch["html"][rows].to_pylist())
            serialized = [_serialize_page(page).encode() for page in pages]
            parsed_columns = {
                "content": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, serialized), "u8"
                ).view("i8"),
                "n_bytes": list(map(len, serialized)),
                "packed": [
                    pa.compress(page, _CODEC, asbytes=True) for page in serialized
                ],
            }
            passthrough_columns = {
                name: batch[name][rows] for name in ("page_id", "url", "host")
            }
            yield pa.record_batch(passthrough_columns | parsed_columns)


def _serialize_page(page: Page) -> str:
    """Serialize a page as ``StoredPage`` markup, then lines. Block text never contains newlines."""
    lines = [json.dumps([[block[1:] for block in page.blocks], page.regions])]
    region = None
    for block in page.blocks:
        lines.append(
            f"{_REGION_SEPARATOR * (block.region != region)}<{block.tag}> {block.text}"
        )
        region = block.region
    return "\n".join([*lines, f"{_REGION_SEPARATOR}<end>"])


def distinct_pages(parsed: pa.Table) -> dict[int, StoredPage]:
    """Deduplicate and decompress ``PARSED_SCHEMA`` rows into pages keyed by content hash."""
    pages, sizes = {}, parsed["n_bytes"].to_pylist()
    for digest, n_bytes, compressed in zip(
        parsed["content"].to_pylist(), sizes, parsed["packed"]
    ):
        if digest not in pages:
            serialized = pa.decompress(
                compressed.as_buffer(), n_bytes, _CODEC, asbytes=True
            )
            pages[digest] = StoredPage(*serialized.split(b"\n", 1))
    return pages


def concatenate(pages: Sequence[StoredPage]) -> TokenStream:
    """Concatenate one or more pages into a ``TokenStream``."""
    lines = pc.split_pattern(
        pa.array([page.lines for page in pages], pa.string()), "\n"
    )
    words = split_words(lines.flatten())
    n_blocks = lines.value_lengths().to_numpy()
    has_sep = pc.starts_with(lines.flatten(), _REGION_SEPARATOR).to_numpy(
        zero_copy_only=False
    )
    block = segment_ids(words.lengths)
    tokens = words.codes.copy()
    tag_offset = concat_ranges(0 - has_sep, words.lengths)
    tokens[words.offsets[n_blocks.cumsum()] - 1] = -1 - np.arange(len(pages))
    return TokenStream(
        tokens,
        tag_offset > 0,
        tag_offset < 0,
        block,
        segment_ids(n_blocks)[block],
        words,
    )
