import hashlib
import re
from collections import defaultdict
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_text,
    table,
    collect_sorted,
)
from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.llm import exact_dedup, queries
from textmatrix.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from textmatrix.llm.patricia import PatriciaTrie

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((k, "a hot  text" if k % 2 else "a\thot\r\ntext") for k in range(200, 0, -1)),
    *((300 + k, "shared start " + make_text(8, k % 20)) for k in range(60)),
    *[
        (400, " a hot text"),
        (401, "a hot text "),
        (402, "A hot text"),
        (None, "a hot text"),
    ],
]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), k == 0, digest) for k, doc_id in enumerate(ids)
        )


def test_duplicate_groups_match_brute_force(spark):
    assert collect_sorted(exact_duplicates(table(spark, ROWS))) == sort_rows(
        brute_force_duplicate_groups(ROWS)
    )


def test_query_matches_reference_sql(spark, small_dir):
    actual = queries.exact_copies(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(queries.EXACT_DUPLICATES_SQL, small_dir))


def test_spilling_and_salting_preserve_results(spark, as_if_large):
    result_df = exact_duplicates(table(spark, ROWS), max_trie_bytes=3000)
    assert collect_sorted(result_df) == sort_rows(brute_force_duplicate_groups(ROWS))


def test_input_exceeding_default_partition_capacity_takes_one_pass(spark):
    rows = [
        (k, f"{k} " + "x" * 2000) for k in range(100 * get_shuffle_partitions(spark))
    ]
    with mock.patch.object(
        exact_dedup, "_ask_owners", wraps=exact_dedup._ask_owners
    ) as pass_spy:
        result_df = exact_duplicates(table(spark, rows), max_trie_bytes=250_000)
    assert pass_spy.call_count == 1
    assert collect_sorted(result_df) == sort_rows(brute_force_duplicate_groups(rows))


def test_partition_overflow_is_resolved_in_additional_passes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_owners_needed", lambda rows, max_trie_bytes: 2)
    with mock.patch.object(
        exact_dedup, "_ask_owners", wraps=exact_dedup._ask_owners
    ) as pass_spy:
        result_df = exact_duplicates(table(spark, ROWS), max_trie_bytes=10_000)
    assert pass_spy.call_count > 1
    assert collect_sorted(result_df) == sort_rows(brute_force_duplicate_groups(ROWS))


@given(st.text("a \t\n\v\f\r\x1c\x85\xa0"))
def test_collapses_ascii_whitespace_to_single_space(text):
    assert exact_dedup._normalize_whitespace(text.encode()).decode() == re.sub(
        r"[ \t-\r]+", " ", text
    )


def test_drop_exact_duplicates_preserves_columns_and_keeps_one_row_per_group(spark):
    docs_df = table(
        spark, [(3, "a b"), (2, "a  b"), (5, "c"), (5, "c"), (6, None), (7, "")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (2, "a  b"),
        (5, "c"),
        (6, None),
    ]


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0


@given(
    st.lists(st.text("ab", max_size=6).map(str.encode), max_size=40),
    st.integers(1, 20_000),
)
def test_string_is_either_in_trie_or_spilled_with_all_rows(strings, max_bytes):
    trie = PatriciaTrie()
    spilled = defaultdict(list)
    expected = defaultdict(list)
    for row, string in enumerate(strings):
        expected[string].append((row, 1))
        if not trie.insert(string, (row, 1)):
            spilled[string].append((row, 1))
        while trie.root.n_bytes > max_bytes and trie.root.n_strings > 1:
            spilled.update((key, node.entries) for key, node in trie.spill())
    in_memory = dict(trie.terminals())
    assert in_memory.keys().isdisjoint(spilled) and bool(in_memory) == bool(strings)
    assert {
        **spilled,
        **{string: node.entries for string, node in in_memory.items()},
    } == expected
    assert all(
        node.owner == strings.index(string) for string, node in in_memory.items()
    )
