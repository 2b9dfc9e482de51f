import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_DOCUMENTS, sort_rows, make_text, table
from textmatrix.llm import packing, tokenizing

CAPACITY = 256
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((k, make_text(random.Random(k).randint(1, 90), k)) for k in range(300)),
]


def test_chunks_reconstruct_documents_and_fill_sequences(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    chunks_df = packing.pack(
        table(spark, ROWS), tokenizer_path, end_id=2, capacity=CAPACITY, open_windows=16
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = range(0, len(ids), CAPACITY)
        expected += [
            (doc_id, start, len(ids), ids[start : start + CAPACITY]) for start in starts
        ]
    rows = chunks_df.orderBy("sequence_id", "offset").collect()
    actual = [
        (c.doc_id, c.start, c.doc_tokens, np.frombuffer(c.ids, "<u4").tolist())
        for c in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for chunk in rows:
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        assert 4 * chunk.length == len(chunk.ids)
        sequences[chunk.sequence_id] += chunk.ids
    packed_lengths = [
        len(sequences[key]) // 4
        for key in {c.sequence_id for c in rows if c.length < CAPACITY}
    ]
    assert max(packed_lengths) <= CAPACITY and sum(
        packed_lengths
    ) > 0.93 * CAPACITY * len(packed_lengths)

    for sequence_id, n, ids in packing.build_sequences(
        chunks_df, pad_id=7, capacity=CAPACITY
    ).collect():
        padding = 0 if n.bit_count() == 1 else CAPACITY - n
        assert ids == sequences.pop(sequence_id) + b"\7\0\0\0" * padding
    assert not sequences


def test_best_fit_selects_tightest_window_and_emits_fullest():
    chunks = [
        packing.Chunk(k, 0, n, n, b"") for k, n in enumerate([5, 7, 2, 6, 10, 4, 3])
    ]
    windows = [
        ([c.length for c in window], is_leftover)
        for window, is_leftover in packing.pack_best_fit(chunks, 10, 2)
    ]
    assert windows == [([7, 2], False), ([10], False), ([6, 4], False), ([5, 3], True)]


@given(st.lists(st.integers(1, 19), max_size=80), st.integers(1, 5))
def test_best_fit_matches_brute_force(lengths, max_open_windows):
    emitted, open_windows = [], []
    for length in lengths:
        if candidates := [
            window for window in open_windows if sum(window) + length <= 20
        ]:
            max(candidates, key=sum).append(length)
        else:
            if len(open_windows) == max_open_windows:
                emitted.append(max(open_windows, key=sum))
                open_windows.remove(emitted[-1])
            open_windows.append([length])
        emitted += [window for window in open_windows if sum(window) == 20]
        open_windows = [window for window in open_windows if sum(window) < 20]
    chunks = [packing.Chunk(k, 0, n, n, b"") for k, n in enumerate(lengths)]
    actual = [
        [c.length for c in window_chunks]
        for window_chunks, _ in packing.pack_best_fit(chunks, 20, max_open_windows)
    ]
    assert actual == emitted + sorted(open_windows, key=sum, reverse=True)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_word_cache_matches_tokenizer_ids(
    tokenizer_dir, monkeypatch, name, cache_bytes
):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", cache_bytes)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    rng = random.Random(0)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    parts = [*"aeΣİ1'!́  \x1c\x00 \n\x0b🙂", "'s", "<|endoftext|>", "The"]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(100)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_empty_table(spark, tokenizer_dir):
    assert (
        packing.pack(table(spark, []), f"{tokenizer_dir}/word_bpe_49k.json", 2).count()
        == 0
    )
