"""Batch text tokenization using a vocabulary file from the ``tokenizers`` library."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from textmatrix.llm.arrays import list_array, lengths_to_offsets, slice_by_text_bytes
from textmatrix.llm.words import split_words

MAX_CACHE_BYTES = 64 << 20
# Uncached words are passed to the tokenizer in chunks of this many bytes.
CALL_BYTES = 8 << 10
_IDS = pa.list_(pa.uint32())
_CACHED = pa.schema({"word": pa.string(), "ids": _IDS})
_PROBE = "It's  a\ttest,\n\n12 - b\x0bc\x0cd\r\né ."


class Encoder:
    """A per-task tokenizer that adds no special tokens and never truncates.

    If the tokenizer treats whitespace purely as a separator, each distinct word is encoded once
    and cached, which gives the same ids much faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: list[pa.RecordBatch] = []
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = itertools.chain(*map(self._encode_text, _PROBE.split()))
        self._by_word = self._encode_text(_PROBE) == list(per_word_ids) and all(
            token.content.split() == [token.content] for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of the texts within it."""
        if not self._by_word:
            ids = pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], _IDS
            )
            return ids.flatten().to_numpy(), lengths_to_offsets(
                ids.value_lengths().to_numpy()
            )
        words = split_words(texts)
        ids = self._look_up(words.distinct).take(words.codes)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[words.offsets],
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        """Return each word's token ids. The cache never evicts, as frequent words appear early."""
        # Avoid copying the cache, and build the hash table on the much smaller batch vocabulary.
        cache = pa.Table.from_batches(self._cache, _CACHED)
        batch_indices = pc.index_in(cache["word"], distinct)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        new_words = distinct.take(misses)
        chunks = [
            self._encode_words(new_words[rows])
            for rows in slice_by_text_bytes(new_words, CALL_BYTES)
        ]
        encoded = pa.chunked_array(chunks, _IDS).combine_chunks()
        if (
            len(new_words)
            and cache.nbytes + new_words.nbytes + encoded.nbytes <= MAX_CACHE_BYTES
        ):
            self._cache.append(pa.record_batch([new_words, encoded], schema=_CACHED))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(batch_indices.is_valid()).chunks, encoded]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return list_array(lengths, np.array(encoding.ids, np.uint32))
