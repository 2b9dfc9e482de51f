import random

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_text,
    table,
    collect_sorted,
    words,
)
from textmatrix.llm import decontamination
from textmatrix.llm.decontamination import (
    Seeds,
    flag_contamination,
    drop_contaminated,
    find_overlaps,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def has_sliding_window_overlap(doc: list[str], item: list[str]) -> bool:
    min_matches = {8: 7, 9: 7, 10: 8, 11: 9}.get(len(item), 10)
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= k < len(doc) and doc[k] == word for k, word in enumerate(item, offset)
        ]
        if any(sum(matches[k : k + 13]) >= min_matches for k in range(len(item))):
            return len(item) >= 8
    return False


def test_seed_masks_tolerate_any_three_substitutions():
    assert Seeds().is_lossless()
    assert not Seeds(masks=("111111",)).is_lossless()
    with pytest.raises(ValueError):
        Seeds(masks=("012",))


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [words(n, seed=n) for n in (5, 8, 9, 10, 11, 12, 13, 14, 20, 30)]
    docs = []
    for k in range(150):
        quoted = [
            w if rng.random() < 0.8 else "other"
            for w in items[k % 10][rng.randint(0, 1) :]
        ]
        docs.append(
            words(rng.randint(0, 3), 1000 + k)
            + quoted
            + words(rng.randint(0, 3), -k - 99)
        )
    candidate_pairs = [
        (d, i) for d in range(150) for i in range(10) if {*docs[d]} & {*items[i]}
    ]
    expected = {
        (d, i)
        for d, i in candidate_pairs
        if has_sliding_window_overlap(docs[d], items[i])
    }
    actual = find_overlaps(
        table(spark, list(enumerate(map(" ".join, docs)))),
        table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    assert 30 < len(expected) < 120
    assert sorted(collect_sorted(actual.select("doc_id", "item_id"))) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark):
    item = words(20, seed=1)
    contaminated = [
        (1, make_text(30_000, 2) + " " + " ".join(item)),
        (2, "!! | ".join(item).upper()),
    ]
    docs = table(spark, [*EDGE_CASE_DOCUMENTS, *contaminated, (3, " ".join(item[:9]))])
    items = [
        (8, " ".join(item)),
        (7, " ".join(item)),
        (9, None),
        (None, ""),
        (None, make_text(9, 5)),
    ]
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    expected = [(1, 7, 30_000, 30_020, 20, False), (2, 7, 0, 20, 20, False)]
    assert collect_sorted(find_overlaps(docs, benchmark)) == expected

    report = collect_sorted(flag_contamination(docs, benchmark).drop("short_item_ids"))
    assert [row for row in report if row[1]] == [(1, True, [7], 20), (2, True, [7], 20)]
    assert [row[1:] for row in report if not row[1]] == [(False, [], 0)] * (
        len(EDGE_CASE_DOCUMENTS) + 1
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(EDGE_CASE_DOCUMENTS) + 1,
    )


def test_short_items_match_whole_lines_and_documents(spark):
    short_item = make_text(3, 1)
    seven_words = words(7, 2)
    long_item = make_text(20, 3)
    items = [
        (1, short_item),
        (2, " ".join(seven_words)),
        (3, "solo"),
        (4, "Solo!"),
        (5, "?!"),
        (6, long_item),
    ]
    texts = [
        short_item,
        f"{make_text(5, 4)}\r\n\n- {short_item.upper()}?\n{long_item}",
        "\n".join(["before", *seven_words, "after"]),
        "solo",
        f"a {short_item}\n{short_item} b\nsolo solo\nc {' '.join(seven_words)}",
        " ".join(seven_words[:4]),
        " ".join(seven_words[4:]),
        "?!",
    ]
    docs = table(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    for block_bytes in (1 << 20, 1):
        assert collect_sorted(
            find_overlaps(docs, benchmark, block_bytes=block_bytes)
        ) == [
            (0, 1, 0, 3, 3, True),
            (1, 1, 5, 8, 3, True),
            (1, 6, 8, 28, 20, False),
            (2, 2, 1, 8, 7, True),
            (3, 3, 0, 1, 1, True),
            (3, 4, 0, 1, 1, True),
        ]
    assert collect_sorted(
        flag_contamination(docs, benchmark).filter("doc_id IN (1, 3)")
    ) == [
        (1, True, [6], 20, [1]),
        (3, False, [], 0, [3]),
    ]
    short_items_df = benchmark.filter("item_id < 6")
    assert drop_contaminated(docs, short_items_df).count() == docs.count()
    clean_df = drop_contaminated(docs, short_items_df, for_short_items=True)
    assert clean_df.count() == len(EDGE_CASE_DOCUMENTS) + 4


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_deduplicates_shared_prompt_and_scans_corpus_once(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "TILE_SEEDS", 2000)
    prompt = make_text(13, 0)
    rows_read = spark.sparkContext.accumulator(0)
    items = [
        (k, f"{prompt} item{k} {make_text(150 if k == 77 else 5, k)}")
        for k in range(10, 310)
    ]
    texts = [(k, f"{make_text(k, -k)} {prompt} doc{k} of ours") for k in range(1, 6)]
    docs = table(spark, [*texts, (9, items[67][1])]).select("doc_id", "text")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    args = docs.mapInArrow(count_rows, docs.schema), table(
        spark, items, BENCHMARK_SCHEMA
    )
    all_overlaps = collect_sorted(
        find_overlaps(*args, block_bytes=block_bytes).drop("short")
    )
    assert rows_read.value == 6
    expected = {(k, item): (k, k + 13, 13) for k, _ in texts for item, _ in items}
    expected |= {(9, item): (0, 13, 13) for item, _ in items} | {(9, 77): (0, 164, 164)}
    assert {row[:2]: row[2:] for row in all_overlaps} == expected
    deduped_df = find_overlaps(*args, block_bytes=block_bytes, every_item=False)
    assert collect_sorted(deduped_df[["doc_id", "item_id"]]) == [
        *((k, 10) for k, _ in texts),
        (9, 10),
        (9, 77),
    ]


def test_empty_tables(spark):
    rows = [(1, make_text(20, 1))]
    assert (
        flag_contamination(
            table(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    empty_benchmark = table(spark, [], BENCHMARK_SCHEMA)
    assert collect_sorted(flag_contamination(table(spark, rows), empty_benchmark)) == [
        (1, False, [], 0, [])
    ]
