import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.graphs import label_components
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_text,
    table,
    collect_sorted,
    words,
)
from textmatrix.llm import line_buckets
from textmatrix.llm.line_dedup import drop_similar_lines
from textmatrix.llm.minhash import MinHash


def shingles(line):
    return {line[k : k + 5] for k in range(max(1, len(line) - 4))}


def similar_pairs(lines):
    shingle_sets = {line: shingles(line) for line in lines}
    for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2):
        if (overlap := len(x & y)) / (len(x) + len(y) - overlap) >= 0.8:
            yield a, b


def brute_force_line_dedup(rows):
    lines = {doc_id: text.split("\n") if text else [] for doc_id, text in rows}
    components = label_components(
        similar_pairs(x.strip() for doc_lines in lines.values() for x in doc_lines)
    )
    seen, results = set(), {}
    for doc_id in sorted(lines, key=lambda doc_id: (doc_id is None, doc_id)):
        retained_lines = []
        for line in lines[doc_id]:
            if (
                not (key := components.get(line.strip(), line.strip()))
                or key not in seen
            ):
                retained_lines.append(line)
            seen.add(key)
        n_lines = len(lines[doc_id])
        results[doc_id] = (
            doc_id,
            "\n".join(retained_lines),
            n_lines,
            n_lines - len(retained_lines),
        )
    return sort_rows(results[doc_id] for doc_id, _ in rows)


def make_near_duplicate_lines(n, seed):
    """Generate lines by repeatedly copying an earlier line and replacing up to three words."""
    rng = random.Random(seed)
    lines = [words(30, seed)]
    for k in range(n):
        line = list(rng.choice(lines))
        for position in rng.sample(range(30), rng.randint(0, 3)):
            line[position] = make_text(1, 1000 * seed + k)
        lines.append(line)
    return [" ".join(line) for line in lines]


ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (
            100 - k,
            f"{a}\n\n{make_text(12, 500 + k)}\r\n  Accept all cookies \n{b}\n{a}\n",
        )
        for k, (a, b) in enumerate(
            zip(make_near_duplicate_lines(40, 1), make_near_duplicate_lines(40, 2))
        )
    ),
    (9100, EDGE_CASE_DOCUMENTS[-1][1] + " and more"),
]


def test_line_dedup_matches_brute_force(spark):
    assert collect_sorted(
        drop_similar_lines(table(spark, ROWS))
    ) == brute_force_line_dedup(ROWS)


def test_bucket_splitting_preserves_results(spark, as_if_large):
    rows = ROWS[len(EDGE_CASE_DOCUMENTS) : -1]
    assert collect_sorted(
        drop_similar_lines(table(spark, rows), block_bytes=500)
    ) == brute_force_line_dedup(rows)


def make_templated_lines(suffix_lengths, alphabet=string.ascii_lowercase):
    rng = random.Random(len(suffix_lengths))
    return [
        make_text(30, 0)[:100] + "".join(rng.choices(alphabet, k=n))
        for n in suffix_lengths
    ]


@pytest.mark.parametrize("shortest_ending", [0, 13])
def test_prefix_filtering_preserves_components_in_large_buckets(spark, shortest_ending):
    lines = make_templated_lines(
        [*range(shortest_ending, 60)] * 6, "abc"
    ) + make_near_duplicate_lines(60, 4)
    lines = sorted({*lines, *(line + "tail" for line in lines[::7])})
    rows = [(k, line, len(line), k) for k, line in enumerate(lines)]
    large_bucket_df = table(
        spark, rows, "line_hash long, line string, weight long, component long"
    )
    edges = collect_sorted(
        line_buckets._link_large_buckets(large_bucket_df, MinHash(), block_bytes=4000)
    )
    expected = label_components(similar_pairs(lines))
    assert len(set(expected.values())) > 5 and len(expected) < len(lines)
    assert label_components((lines[a], lines[b]) for a, b in edges) == expected


def test_comparison_count_scales_linearly_for_templated_lines(spark, monkeypatch):
    original_verify = line_buckets._verify
    n_pairs = []

    def count_and_verify(tiles, minhash):
        n_pairs[-1] += sum(n * n for _, n in tiles.groupBy("tile").count().collect())
        return original_verify(tiles, minhash)

    monkeypatch.setattr(line_buckets, "_verify", count_and_verify)
    monkeypatch.setattr(line_buckets, "BLOCK_LINES", 32)
    for n in (1500, 6000):
        n_pairs.append(0)
        lines = make_templated_lines([20] * n)
        rows = list(enumerate(lines + [line + "!" for line in lines[:50]]))
        duplicates_df = drop_similar_lines(table(spark, rows)).filter("n_removed > 0")
        assert sorted(row.doc_id for row in duplicates_df.collect()) == list(
            range(n, n + 50)
        )
    assert n_pairs[1] < 4.5 * n_pairs[0]


def test_empty_table(spark):
    assert drop_similar_lines(table(spark, [])).count() == 0


@pytest.mark.parametrize("length", [22, 94, 904])
def test_lsh_banding_finds_pairs_at_similarity_threshold(length):
    shift = (length - 4) // 9
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("abcdefghijklmnopé漢", k=length + shift))
        for _ in range(1000)
    ]
    left = MinHash().band_keys(pa.array([text[:length] for text in texts]))
    right = MinHash().band_keys(pa.array([text[shift:] for text in texts]))
    assert (left == right).any(axis=1).mean() >= 0.99
    assert not (left[1:] == right[:-1]).any()


def test_verification_is_exact_for_unicode_text():
    lines = sorted(
        {line.replace("a", "🙂") for line in make_near_duplicate_lines(80, 3)}
        | {"ab", "abc"}
    )
    buckets = [lines[:2], lines[2:4], lines[4:5], lines[5:]]
    sizes = np.array([len(bucket) for bucket in buckets])
    edges = MinHash().similar_groups(pa.array(lines), np.arange(len(lines)), sizes)
    actual = label_components(
        (lines[a], lines[b]) for endpoints in edges for a, b in zip(*endpoints)
    )
    assert actual == label_components(itertools.chain(*map(similar_pairs, buckets)))
