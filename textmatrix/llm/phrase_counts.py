"""Count phrases per language: all unigrams and bigrams, plus extensions of selected phrases.

A phrase is a space-joined run of words within a text segment, with ASCII letters lowercased. Counts
are pre-aggregated per batch before the shuffle so that frequent phrases do not cause skew. Most
phrases occur once per batch, and per-row overhead would exceed their text, so they are shuffled as
lists.
"""

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.llm.arrays import (
    hash_rows,
    list_array,
    mix64,
    segment_ids,
    find_runs,
    slice_by_text_bytes,
)
from textmatrix.llm.corpus import materialize_in_batches
from textmatrix.llm.hash_filter import HashFilter, build_filter
from textmatrix.llm.words import Words, split_words, string_hashes
from textmatrix.operators.grouping import sum_by_key

# Punctuation and line breaks delimit segments; within a segment, spaces and tabs delimit words.
SEGMENT_DELIMITER = r"[.,;:!?\x0A-\x0D]"
BATCH_BYTES = 4 << 20
PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class _Segments:
    """Tokenized text segments. The language of segment ``i`` is ``languages[language[i]]``."""

    languages: pa.Array
    language: np.ndarray
    words: Words

    @functools.cached_property
    def piece(self) -> np.ndarray:
        return segment_ids(self.words.lengths)

    def fits(self, size: int) -> np.ndarray:
        """Return a mask of the start positions where ``size`` words fit within the segment."""
        return (
            np.arange(size, len(self.piece) + size)
            <= self.words.offsets[1:][self.piece]
        )

    @functools.cached_property
    def word_hashes(self) -> np.ndarray:
        return string_hashes(self.words.distinct)

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield hashes of the language and the n-gram at each position, for n = 2, 3 and so on."""
        token_hashes = self.word_hashes[self.words.codes]
        hashes = mix64(
            string_hashes(self.languages)[self.language][self.piece] ^ token_hashes
        )
        while True:
            token_hashes = np.roll(token_hashes, -1)
            yield (hashes := mix64(hashes ^ token_hashes))

    def counted(self, size: int, mask: np.ndarray, n_partitions: int) -> pa.RecordBatch:
        """Count and hash-partition the ``size``-word phrases that start where ``mask`` is true.

        Each ``(part, lang, a, phrases)`` row holds newline-delimited phrases with count ``a``.
        """
        positions = np.flatnonzero(mask)
        columns = {f"word{k}": self.words.codes[positions + k] for k in range(size)}
        keys = pa.table({"lang": self.language[self.piece[positions]], **columns})
        groups = keys.group_by(keys.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        lang, counts, *codes = (
            groups[name].to_numpy() for name in ("lang", "count_all", *columns)
        )

        hashes = [
            string_hashes(self.languages)[lang],
            *(self.word_hashes[code] for code in codes),
        ]
        part_id = (hash_rows(hashes) % np.uint64(n_partitions)).astype(np.int32)
        order = np.argsort(
            (counts * len(self.languages) + lang) * n_partitions + part_id
        )
        starts, lengths = find_runs(part_id[order], lang[order], counts[order])
        words = [self.words.distinct.take(code[order]) for code in codes]
        phrases = (
            pc.binary_join_element_wise(*words, " ")
            if size
            else pa.repeat("", len(order))
        )
        lists = pc.binary_join(list_array(lengths, phrases), "\n")
        first = order[starts]
        row = {
            "part": part_id[first],
            "lang": self.languages.take(lang[first]),
            "a": counts[first],
        }
        return pa.record_batch(row | {"phrases": lists})


# Maps segments to the (phrase size, start position mask) pairs to count.
_PhraseSelector = Callable[[_Segments], Iterable[tuple[int, np.ndarray]]]


def count_short_phrases(texts: DataFrame, min_count: int) -> DataFrame:
    """Count unigrams and bigrams in ``(lang, text)`` that occur at least ``min_count`` times.

    Returns ``(lang, phrase, a)``, where ``a`` is the count. The empty phrase is counted once per
    word.
    """

    def selector(segments: _Segments) -> Iterator[tuple[int, np.ndarray]]:
        return ((size, segments.fits(size)) for size in range(3))

    return _count_phrases(texts, selector, min_count)


def count_around(
    texts: DataFrame,
    selected: HashFilter,
    bigrams: HashFilter,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Like ``count_short_phrases``, for ``selected`` phrases extended by one word on either side.

    A phrase cannot be more frequent than any of its bigrams, so all of them must be in ``bigrams``.
    The filters allow false positives, which are also counted in full.
    """

    def selector(segments: _Segments) -> Iterator[tuple[int, np.ndarray]]:
        for size, hashes in zip(range(3, max_words + 1), segments.hashes()):
            if size == 3:
                is_candidate = bigrams.passes(hashes)
            is_selected = np.zeros_like(is_candidate)
            is_selected[is_candidate] = selected.passes(hashes[is_candidate])
            is_candidate = (
                is_candidate & np.roll(is_candidate, -1) & segments.fits(size)
            )
            yield size, is_candidate & (is_selected | np.roll(is_selected, -1))

    return _count_phrases(
        texts if max_words > 2 else texts.limit(0), selector, min_count
    )


def phrase_filter(phrases: DataFrame) -> HashFilter:
    """Build a membership filter from ``(lang, phrase)`` rows of two or more words."""

    def hash_phrases(batches):
        for segments in _split_segments(batches):
            sizes = segments.words.lengths
            starts = segments.words.offsets[:-1]
            for size, hashes in zip(range(2, sizes.max() + 1), segments.hashes()):
                yield pa.record_batch(
                    {"hash": hashes[starts[sizes == size]].view(np.int64)}
                )

    texts = phrases.selectExpr("lang", "phrase AS text")
    return build_filter(texts.mapInArrow(hash_phrases, "hash long"), texts.count())


def _count_phrases(
    texts: DataFrame, selector: _PhraseSelector, min_count: int
) -> DataFrame:
    n_partitions = get_shuffle_partitions(texts.sparkSession)

    def count_batches(batches):
        for segments in _split_segments(batches):
            yield from (
                segments.counted(n, mask, n_partitions)
                for n, mask in selector(segments)
            )

    partial_counts = (
        texts.mapInArrow(count_batches, "part int, lang string, a long, phrases string")
        .repartitionById(n_partitions, "part")
        .selectExpr("part", "lang", "explode(split(phrases, '\n')) AS phrase", "a")
    )
    frequent = sum_by_key(partial_counts, ["part", *PHRASE_KEY]).filter(
        col("a") >= min_count
    )
    return materialize_in_batches(frequent.drop("part"), BATCH_BYTES)


def _split_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[_Segments]:
    for batch in batches:
        segment_lists = pc.split_pattern_regex(
            pc.ascii_lower(batch["text"]), SEGMENT_DELIMITER
        )
        segments = segment_lists.flatten()
        languages = batch["lang"].dictionary_encode()
        lang_codes = languages.indices.take(
            segment_lists.value_parent_indices()
        ).to_numpy()
        for rows in slice_by_text_bytes(segments, 2 * BATCH_BYTES):
            yield _Segments(
                languages.dictionary, lang_codes[rows], split_words(segments[rows])
            )
