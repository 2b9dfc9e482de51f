import itertools
import random
import re

import pytest
import xxhash

from tests.llm.graphs import label_components
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    table,
    collect_sorted,
    words,
)
from textmatrix.llm import simhash


def reference_simhash(text):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[k : k + 3]) for k in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]


def make_near_duplicates():
    for k in range(40):
        tokens = words(300, seed=k % 4)
        tokens[k] = "Changed"
        yield 100 - k, " ".join(tokens)


def test_fingerprints_and_components_match_brute_force(spark, as_if_large):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_duplicates(),
        (1, "Two words"),
        (2, "two\nWORDS"),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    labels = label_components(
        brute_force_near_pairs([p for p in fingerprints if p[0] is not None], 2)
    )
    expected = [
        (doc_id, f"{bits:016x}", labels.get(doc_id, doc_id))
        for doc_id, bits in fingerprints
    ]
    assert len({bits for doc_id, bits in fingerprints if doc_id in labels}) > len(
        set(labels.values())
    )
    assert collect_sorted(simhash.near_duplicates(table(spark, rows))) == sort_rows(
        expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_index_preserves_connected_components(spark, monkeypatch, max_distance):
    monkeypatch.setattr(simhash, "TALLIES_AT_ONCE", 100)
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints = list(enumerate(set(values)))
    signed = [(node, bits - (bits >> 63 << 64)) for node, bits in fingerprints]
    edges_df = simhash.link_similar_fingerprints(
        spark.createDataFrame(signed, "node long, bits long"), max_distance
    )
    expected = label_components(brute_force_near_pairs(fingerprints, max_distance))
    assert label_components(collect_sorted(edges_df)) == expected


@pytest.mark.parametrize(("max_distance", "varying_bits"), [(2, 32), (2, 17), (3, 24)])
def test_splits_skewed_shard_and_preserves_components(
    spark, max_distance, varying_bits
):
    rng = random.Random(varying_bits)
    values = [rng.getrandbits(varying_bits) for _ in range(1000)]
    values += [
        bits ^ 1 << rng.randrange(varying_bits) ^ 1 << rng.randrange(63)
        for bits in values
    ]
    fingerprints = list(enumerate(set(values)))
    df = table(spark, fingerprints, "node long, bits long")
    shard_sizes_df = (
        simhash._assign_shards(df, max_distance, 200).groupBy("mask", "shard").count()
    )
    assert shard_sizes_df.agg({"count": "max"}).first()[0] <= 200
    edges = collect_sorted(
        simhash.link_similar_fingerprints(df, max_distance, max_shard=200)
    )
    assert label_components(edges) == label_components(
        brute_force_near_pairs(fingerprints, max_distance)
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    docs = table(
        spark, [(2, "a b c d"), (1, "A B C D"), (3, "other words"), (None, "a b c d")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id")) == [(1,), (3,), (None,)]


def test_empty_table_and_invalid_max_distance(spark):
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        simhash.link_similar_fingerprints(table(spark, []), 4)
