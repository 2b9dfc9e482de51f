import random
import re
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    table,
    collect_sorted,
    words,
)
from textmatrix.cluster.scratch import create_local_df
from textmatrix.llm import collocations, phrase_counts, queries
from textmatrix.llm.arrays import mix64
from textmatrix.llm.collocations import find_top_phrases, split_score
from textmatrix.llm.hash_filter import HashFilter, build_filter

DOCUMENTS_SCHEMA = "lang string, text string"


def extract_ngrams(tokens, sizes):
    return [
        tokens[start : start + n] for n in sizes for start in range(len(tokens) - n + 1)
    ]


def brute_force_top_phrases(
    rows, top=2000, min_count=10, max_words=3, absorbing_percent=50
):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            ngrams = extract_ngrams(
                tuple(re.findall("[^ \t]+", clause)), range(1, max_words + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        n_words = sum(n for phrase, n in freq.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase, n in freq.items() if len(phrase) > 1 and n >= min_count
        }
        subsumed = {
            subphrase
            for phrase in candidates
            for subphrase in extract_ngrams(phrase, range(2, len(phrase)))
            if 100 * freq[phrase] >= absorbing_percent * freq[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            n, splits = freq[phrase], [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [10**6 * n * n // (left * right) for left, right in splits]
            scored.append(
                (" ".join(phrase), n, *splits[np.argmin(scores)], n_words, min(scores))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))


def make_texts_with_idioms(seed, n_texts=240):
    """Generate ``(lang, text)`` rows mixing words and idioms; some idiom words also occur alone."""
    rng, common = random.Random(seed), words(25, seed)
    idioms = [
        " ".join(rng.sample(common + words(60, -seed), rng.randint(2, 5)))
        for _ in range(30)
    ]
    vocabulary = [
        *common * 5,
        *idioms,
        *(idiom.upper() for idiom in idioms[:5]),
        *",.!\n\t" * 2,
    ]
    languages = rng.choices(["en", "en", "en", "de", None], k=n_texts)
    return [(lang, " ".join(rng.choices(vocabulary, k=150))) for lang in languages]


@pytest.fixture
def waves():
    """Record how many longer phrases each expansion pass finds."""
    counts = []

    def spy(*args):
        phrases_df = phrase_counts.count_around(*args)
        counts.append(phrases_df.count())
        return phrases_df

    with mock.patch.object(collocations, "count_around", spy):
        yield counts


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = run_sql(queries.TOP_COLLOCATIONS_SQL, data_dir)
    assert max(expected["rank"].to_pylist()) == 2000
    assert_same_rows(queries.best_collocations(spark, data_dir).toArrow(), expected)


def test_bounds_prune_most_candidates_without_changing_results(spark, waves):
    rows = make_texts_with_idioms(1)
    options = {"top": 4, "min_count": 2}
    actual = collect_sorted(
        find_top_phrases(table(spark, rows, DOCUMENTS_SCHEMA), **options)
    )
    assert actual == sort_rows(brute_force_top_phrases(rows, **options))
    all_phrases = brute_force_top_phrases(rows, top=10**6, min_count=2)
    assert sum(waves) < 0.5 * sum(row[2].count(" ") == 2 for row in all_phrases)


def test_finds_longer_phrases_over_multiple_passes(spark, as_if_large, waves):
    rows = [*make_texts_with_idioms(2), ("en", "set pair, " * 50)]
    options = {"top": 8, "min_count": 4, "max_words": 5, "absorbing_percent": 70}
    actual = collect_sorted(
        find_top_phrases(table(spark, rows, DOCUMENTS_SCHEMA), **options)
    )
    assert actual == sort_rows(brute_force_top_phrases(rows, **options))
    assert len(waves) >= 3 and {row[2].count(" ") for row in actual} == {1, 2, 3, 4}


def test_breaks_ties_at_cutoff_with_saturated_filter(spark):
    texts = [
        f"{k}a {k}b" + f" {k}c" * (len(k) % 2)
        for k in ("z", "é", "🙂", "\uffff", "aa", "Zz")
    ]
    rows = [("en", ". ".join(texts))] * 10 + [("en", "🙂a 🙂b 🙂c")]
    saturated = HashFilter(np.full(1, 2**64 - 1, np.uint64))
    with mock.patch.object(collocations, "phrase_filter", lambda _: saturated):
        actual = collect_sorted(
            find_top_phrases(table(spark, rows, DOCUMENTS_SCHEMA), top=5)
        )
    assert actual == sort_rows(brute_force_top_phrases(rows, top=5))
    assert [row[2][0] for row in actual] == ["🙂", "a", "z", "z", "é"]


@pytest.mark.parametrize("max_words", [2, 3])
def test_edge_case_rows(spark, max_words):
    rows = [(None, text) for _, text in EDGE_CASE_DOCUMENTS] + [
        ("und", "the SAME\trow, twice\x0bover")
    ]
    rows += [
        ("", "la la la la la"),
        ("fr", "É\x00 é\x00 É\x00 é\x00"),
        ("de", None),
        ("es", "y"),
    ]
    options = {"top": 10, "min_count": 2, "max_words": max_words}
    actual = collect_sorted(
        find_top_phrases(table(spark, rows, DOCUMENTS_SCHEMA), **options)
    )
    assert actual == sort_rows(brute_force_top_phrases(rows, **options))
    assert {row[0] for row in actual} == {"", "fr", "und"}


def test_empty_table(spark):
    assert find_top_phrases(table(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    huge = 10**15
    cases = [
        (huge, huge, huge),
        (huge, huge, huge + 1),
        (huge - 1, 2 * huge - 2, 5 * huge - 5),
    ]
    cases += [(3 * 10**9, 7 * 10**9 + 1, 2**62), (10, 30, 70)]
    scores = table(spark, cases, "a long, l long, r long").select(
        split_score(*map(col, "alr"))
    )
    assert [row[0] for row in scores.collect()] == [
        10**6 * a * a // (b * c) for a, b, c in cases
    ]


@pytest.mark.parametrize(
    ("max_bytes", "most_passed"), [(1 << 20, 0.001), (1 << 14, 0.5)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_passed
):
    members, non_members = np.split(mix64(np.arange(220_000)), [20_000])
    hashes = create_local_df(spark, "hash long", {"hash": members.view(np.int64)})
    hash_filter = build_filter(hashes, len(members), max_bytes)
    assert hash_filter.words.nbytes <= max_bytes
    assert (
        hash_filter.passes(members).all()
        and hash_filter.passes(non_members).mean() < most_passed
    )
