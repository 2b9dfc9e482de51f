"""Tests for co-occurrence with a vocabulary too large to broadcast. All texts are synthetic."""

from collections import Counter

import pytest

from textmatrix.operators.joins import attach
from textmatrix.operators.text import neighbours

LONG_WORD = "x" * 100


def make_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def expected_rows(texts):
    lines = [line.split() for text in texts for line in (text or "").splitlines()]
    counts = Counter(word for line in lines for word in line)
    pair_counts = Counter(
        tuple(sorted(pair))
        for line in lines
        for offset in (1, 2, 3)
        for pair in zip(line, line[offset:])
    )
    return sorted(
        (a, b, n, n * counts.total() / (counts[a] * counts[b]))
        for (a, b), n in pair_counts.items()
    )


@pytest.fixture
def two_common_words(as_if_large, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_COMMON_WORDS", 2, raising=False)


@pytest.mark.parametrize(
    "texts",
    [
        [
            None,
            "",
            " \n",
            "alone",
            "m n m n a\r\nz z é m",
            "n m a",
            "n m a",
            f"{LONG_WORD} m z",
        ],
        [None, "", "alone"],
        [],
    ],
)
def test_counts_match_reference_for_common_and_rare_words(
    spark, two_common_words, texts
):
    result_df = neighbours.word_cooccurrence(make_texts_df(spark, texts))
    assert sorted(map(tuple, result_df.collect())) == expected_rows(texts)


def test_pair_is_shuffled_once_per_rare_or_long_word(
    spark, two_common_words, monkeypatch
):
    shuffle_counts = Counter()

    def attach_spy(df, lookup, on):
        shuffle_counts.update(tuple(sorted(row[:2])) for row in df.collect())
        return attach(df, lookup, on)

    monkeypatch.setattr(neighbours, "attach", attach_spy)
    texts = ["m n"] * 3 + [f"m {LONG_WORD}"] * 9 + ["a m", "n z", "a z"]
    neighbours.word_cooccurrence(make_texts_df(spark, texts))
    assert shuffle_counts == {
        ("a", "m"): 1,
        ("n", "z"): 1,
        ("a", "z"): 2,
        ("m", LONG_WORD): 1,
    }
