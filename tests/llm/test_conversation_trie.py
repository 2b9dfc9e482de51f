import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from tests.llm.samples import sort_rows, make_text, table, collect_sorted
from textmatrix.llm import queries
from textmatrix.llm.conversation_legs import SEGMENT_TURNS, split_into_segments
from textmatrix.llm.conversation_trie import build_prefix_trie, with_terminal_digests
from textmatrix.llm.turn_matrix import shard_nodes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# All chat turns in this file are synthetic.
SAMPLE_TURNS = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", "héllo 🙂"),
    ("use", "rhi"),
    ("user", ""),
]
ONE_LETTER_TURNS = st.lists(st.sampled_from(["a" * 7, "a", "b"]), max_size=6).map(
    "".join
)


def brute_force_trie_rows(conversations):
    """Yield the expected ``with_terminal_digests`` rows by enumerating all conversation prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    subtree_stats = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, size = ids_by_prefix[prefix], len(prefix[-1][1]) if prefix else 0
        n_leaves = sum(subtree_stats[child][0] for child in children[prefix]) or 1
        n_saved = (len(ids) - 1) * size + sum(
            subtree_stats[child][1] for child in children[prefix]
        )
        terminal_ids = ",".join(
            str(k) for k in ids if len(conversations[k]) == len(prefix)
        )
        node = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        yield *node, len(children[prefix]), n_leaves, n_saved, size, digest
        subtree_stats[prefix] = n_leaves, n_saved
        children[prefix[:-1]].add(prefix)


def make_turns_df(spark, conversations):
    rows = [
        (k, 3 * n, *turn)
        for k, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return table(spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def make_branching_conversations(n, seed):
    """Generate conversations that fork from earlier ones; a third copy a prefix of the first."""
    rng = random.Random(seed)
    conversations = [rng.choices(SAMPLE_TURNS, k=20)]
    while len(conversations) < n:
        base = rng.choice(conversations)
        fork = base[: rng.randint(0, len(base))] + rng.choices(
            SAMPLE_TURNS, k=rng.choice([0, 0, 1, 9])
        )
        conversations.append(fork if len(conversations) % 3 else conversations[0][:11])
    return dict(zip(rng.sample(range(-50, 5000), n), conversations))


@pytest.mark.parametrize("shard_turns", [10**6, 40, 1])
def test_nodes_are_independent_of_shard_size(spark, shard_turns):
    conversations = make_branching_conversations(150, shard_turns)
    assert [] in conversations.values()
    ids = table(spark, [(k,) for k in conversations], "conv_id long")
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), ids, shard_turns=shard_turns
    )
    assert collect_sorted(with_terminal_digests(trie)) == sort_rows(
        brute_force_trie_rows(conversations)
    )
    assert trie.endings.selectExpr("max(size(ending))").first()[0] <= shard_turns


@pytest.mark.parametrize("leg_turns, shard_turns", [(1, 10**6), (5, 40)])
def test_nodes_are_independent_of_segment_size(spark, leg_turns, shard_turns):
    conversations = make_branching_conversations(150, leg_turns)
    # Identical segments after different prefixes, ending before, at and after a segment boundary.
    conversations |= {
        -100 + n: [SAMPLE_TURNS[n % 2], *[SAMPLE_TURNS[2]] * (n // 2)]
        for n in range(26)
    }
    ids = table(spark, [(k,) for k in conversations], "conv_id long")
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), ids, None, shard_turns, leg_turns
    )
    assert collect_sorted(with_terminal_digests(trie)) == sort_rows(
        brute_force_trie_rows(conversations)
    )


def test_very_long_conversation_is_split_across_rows(spark):
    n, n_shared = 120_000, 5000
    ids = spark.range(n).selectExpr("2L AS conv_id", "id AS turn")
    ids = ids.union(spark.range(n_shared).selectExpr("1L", "id"))
    steps = ids.selectExpr(
        "conv_id", "struct(turn, md5('a') AS digest, 1L AS size) AS step"
    )
    assert (
        split_into_segments(steps, SEGMENT_TURNS).agg(F.max(F.size("sizes"))).first()[0]
        == SEGMENT_TURNS + 2
    )

    nodes = build_prefix_trie(
        ids.selectExpr("*", "'user' AS role", "string(turn % 7) AS text")
    ).nodes
    actual = [
        tuple(row.values()) for row in nodes.toArrow().sort_by("depth").to_pylist()
    ]
    prefix = [(1, d, 1, 2, 1, 1, n_shared - d + 1, 1) for d in range(1, n_shared + 1)]
    suffix = [
        (2, d, 1 + (d > n_shared + 1), 1, int(d < n), 1, 0, 1)
        for d in range(n_shared + 1, n + 1)
    ]
    assert actual == [(1, 0, None, 2, 1, 1, n_shared, 0), *prefix, *suffix]


def test_edge_case_rows_without_broadcast_joins(spark, as_if_large):
    long_text = make_text(40_000, 1)
    many_turns = [("user", str(k)) for k in range(1500)]
    rows = [(1, 5, "user", long_text), (1, None, None, "a"), (None, 0, "user", "lost")]
    rows += [
        (2, 0, "", "a"),
        (2, 1, "user", None),
        (2, 1, "user", None),
        (2, 2, "user", ""),
    ]
    rows += [
        (k, n, *turn) for k in (3, 4) for n, turn in enumerate(many_turns[: 1496 + k])
    ]
    expected = {
        1: [("", "a"), ("user", long_text)],
        2: [("", "a"), *[("user", "")] * 3],
    }
    actual = with_terminal_digests(build_prefix_trie(table(spark, rows, TURNS_SCHEMA)))
    assert collect_sorted(actual) == sort_rows(
        brute_force_trie_rows(expected | {3: many_turns[:-1], 4: many_turns})
    )


def test_deterministic_tie_breaking_and_custom_token_count(spark):
    rows = [(1, 0, "user", "a b c"), (1, 0, "user", "d")]
    rows += [(2, 7, "user", "d"), (2, 7, "user", "a b c")]
    nodes = build_prefix_trie(
        table(spark, rows, TURNS_SCHEMA), n_tokens=F.size(split("text", " "))
    ).nodes
    assert collect_sorted(nodes.select("depth", "n_convs")) == [(0, 2), (1, 2), (2, 2)]
    assert nodes.filter("depth = 0").first().saved_tokens == 4


def test_empty_table(spark):
    assert queries.shared_prefixes(table(spark, [], TURNS_SCHEMA)).count() == 0


def test_query_matches_brute_force_on_stored_table(spark, tiny_dir):
    conversations = defaultdict(list)
    for row in queries.read(spark, tiny_dir, "conversations").orderBy("turn").collect():
        conversations[row.conv_id].append((row.role, row.text))
    expected = [(*node[:-2], node[-1]) for node in brute_force_trie_rows(conversations)]
    assert collect_sorted(queries.conversation_prefixes(spark, tiny_dir)) == sort_rows(
        expected
    )


@given(st.lists(ONE_LETTER_TURNS, min_size=1))
def test_single_shard_matches_brute_force(texts):
    conversations = {
        -k: [("user", letter) for letter in text] for k, text in enumerate(texts)
    }
    shard = {
        "shard": [0] * len(texts),
        "conv_id": list(conversations),
        "path": [b"".join(c.encode().ljust(16, b"\0") for c in text) for text in texts],
        "sizes": pa.array([[1] * len(text) for text in texts], pa.list_(pa.int64())),
    }
    shard |= dict.fromkeys(["leg", "leaves_below", "saved_below"], [0] * len(texts))
    actual = shard_nodes(pa.table(shard)).drop_columns(
        ["shard", "node", "parent", "ending", "leg"]
    )
    expected = [node[:-1] for node in brute_force_trie_rows(conversations)]
    assert sort_rows(tuple(row.values()) for row in actual.to_pylist()) == sort_rows(
        expected
    )
