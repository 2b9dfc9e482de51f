"""Split batches of texts into flat arrays of words and characters."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from textmatrix.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
)

# Hash words in text chunks of this size so the arrays fit in the CPU cache.
HASH_CHUNK_BYTES = 1 << 17
# Eight spaces packed into a uint64, and masks that select the first 0 to 8 bytes.
_SPACES = np.frombuffer(b" " * 8, "<u8")[0]
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``t`` is ``distinct[codes[offsets[t]:offsets[t + 1]]]``.

    Per-word values are computed once over ``distinct`` and then looked up through ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def only(self, vocab_mask: pa.BooleanArray) -> "Words":
        """Filter each text to the ``distinct`` words selected by ``vocab_mask``."""
        vocab_mask = vocab_mask.to_numpy(zero_copy_only=False)
        if vocab_mask.all():
            return self
        keep_mask = vocab_mask[self.codes]
        n_dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), self.offsets)
        return Words(
            self.distinct, self.codes[keep_mask], self.offsets - n_dropped_before
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space, tab, LF, vertical tab, form feed and CR."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return words.only(pc.not_equal(words.distinct, ""))


def chunk_slices(text: str, n_chars: int) -> Iterator[slice]:
    """Yield consecutive slices of a text, each ending at the first whitespace after ``n_chars``."""
    start = 0
    boundary_pattern = re.compile(r"[ \t-\r]|\Z")
    while start < len(text):
        yield slice(
            start, start := boundary_pattern.search(text, start + n_chars).end()
        )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in ``split_words`` order, and each text's word count.

    Hashing the bytes in place is several times faster than materializing the words.
    """
    chunks = (
        _word_hashes(texts[rows])
        for rows in slice_by_text_bytes(texts, HASH_CHUNK_BYTES)
    )
    return tuple(map(np.concatenate, zip(*chunks)))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the code points of all texts, and each text's code point count."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buffer = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
    is_space = (buffer == ord(" ")) | (buffer - ord("\t") <= ord("\r") - ord("\t"))
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T + 1
    windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash the eight bytes at ``start``, treating bytes past the word's end as spaces."""
        return mix64(
            (windows[start] ^ _SPACES) & _PREFIX_MASKS.take(end - start, mode="clip")
        )

    hashes = hash_block(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word = np.repeat(long_words, n_extra_blocks)
    block = concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word,
        mix64(hash_block(starts[word] + 8 * block, ends[word]) + block.view(np.uint64)),
    )
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.diff(starts.searchsorted(text_offsets))
