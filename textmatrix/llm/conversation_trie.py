"""Build a prefix trie of conversation turns and compute the tokens saved by prefix sharing.

Texts are hashed during the scan. Conversations are then sorted and range-partitioned into shards,
and each shard builds its own nodes with ``turn_matrix``. A common prefix or a heavily duplicated
conversation simply spans multiple shards; only the few nodes on shard boundaries need merging.
Very long conversations are first split into segments by ``conversation_legs``.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
)

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import materialize, shuffle_cleanup
from textmatrix.functions.arrow import iter_rows, to_batches
from textmatrix.llm.conversation_legs import (
    SEGMENT_TURNS,
    split_into_segments,
    merge_segment_nodes,
    with_descendant_totals,
)
from textmatrix.llm.corpus import sanitize_text
from textmatrix.llm.turn_matrix import DIGEST_BYTES, PARTIAL_NODES_SCHEMA, shard_nodes
from textmatrix.operators.joins import attach
from textmatrix.operators.ordering import with_row_number

SHARD_TURNS = 500_000
NODE_KEY = ["conv_id", "depth"]
_MIN_COLUMNS = [*NODE_KEY, "leg", "parent", "parent_conv_id", "n_tokens"]
_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_DIGEST_BATCH_BYTES = 1 << 18


class Trie(NamedTuple):
    """A trie with one node per distinct turn prefix, keyed by smallest ``conv_id`` and ``depth``.

    ``nodes`` has ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` (conversations sharing the
    prefix), ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``, which include
    the node itself. Each node saves its last turn's ``n_tokens`` for all but one conversation.

    ``endings`` maps ``(conv_id, depth)`` to ``ending``, the ascending ids of the conversations that
    end at that node. Long lists are split across multiple non-overlapping rows.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: Column | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build a ``Trie`` from ``(conv_id, turn, role, text)`` rows.

    ``conv_ids`` may list additional conversations with no turns, which end at the root.
    ``n_tokens`` computes a turn's size from its role and text, and defaults to the text's length in
    code points. Turns are compared by the first 128 bits of the SHA-256 of role and text. A task
    holds at most about ``shard_turns + segment_turns`` turns, without their texts, so texts and
    conversations can be of any length.

    A null role or text is treated as empty, and a null ``turn`` sorts first. Rows with the same
    ``turn`` are all kept, including duplicates, and ordered by digest. Rows with a null ``conv_id``
    are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if min(shard_turns, segment_turns) < 1:
        raise ValueError("shard_turns and leg_turns must be positive")
    with shuffle_cleanup(turns.sparkSession):
        segments = materialize(
            split_into_segments(_hash_turns(turns, conv_ids, n_tokens), segment_turns)
        )
        if segments.filter("leg > 0").isEmpty():
            return Trie(
                *(df.drop("leg") for df in _build_segment_trie(segments, shard_turns))
            )
        later_trie = _build_segment_trie(segments.filter("leg > 0"), shard_turns)
        segments = materialize(with_descendant_totals(segments, later_trie.nodes))
        tries = [
            _build_segment_trie(segments.filter(condition), shard_turns)
            for condition in ("leg = 0", "leg > 0")
        ]
    return Trie(*(merge_segment_nodes(*dfs, segment_turns) for dfs in zip(*tries)))


def with_terminal_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the comma-joined ids ending at each node.

    SHA-256 cannot be partially aggregated, so long lists are streamed through it row by row.
    """
    id_lists = (
        trie.endings.selectExpr(
            *NODE_KEY, "ending[0] AS first", "array_join(ending, ',') AS ids"
        )
        .repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "first")
    )
    digests = id_lists.mapInArrow(
        lambda batches: to_batches(_compute_digests(batches), _DIGEST_BATCH_BYTES),
        "conv_id long, depth long, ends_sha256 string",
    )
    joined = trie.nodes.join(digests.hint("merge"), NODE_KEY, "left")
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _hash_turns(
    turns: DataFrame, conv_ids: DataFrame | None, n_tokens: Column | None
) -> DataFrame:
    """Return ``(conv_id, step)``, replacing each turn's role and text with its digest and size."""
    conv_id = col("conv_id").cast("long")
    role = sanitize_text("role")
    text = sanitize_text("text")
    digest = sha2(concat_ws(":", length(role), role, text), 256).substr(
        1, 2 * DIGEST_BYTES
    )
    size = coalesce(length(text) if n_tokens is None else n_tokens, lit(0)).cast("long")
    step = struct("turn", digest.alias("digest"), size.alias("size"))
    steps = turns.select(conv_id, step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    return steps.filter("conv_id IS NOT NULL")


def _build_segment_trie(segments: DataFrame, shard_turns: int) -> Trie:
    """Build a ``Trie`` treating each segment as a conversation, keeping each node's ``leg``."""
    shards = _range_shards(segments, shard_turns)
    partial_nodes = materialize(
        shards.groupBy("shard").applyInArrow(shard_nodes, PARTIAL_NODES_SCHEMA)
    )
    boundary_nodes = materialize(
        _merge_partial_nodes(partial_nodes.filter("node IS NOT NULL"))
    )

    def resolve_conv_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        """Set ``id_col`` to the merged ``conv_id`` where ``key_col`` references a boundary node."""
        min_ids = boundary_nodes.select("node", "conv_id").toDF(key_col, id_col)
        resolved = attach(
            df.filter(isnotnull(key_col)).drop(id_col), min_ids, [key_col]
        )
        return df.filter(isnull(key_col)).unionByName(resolved)

    nodes = (
        partial_nodes.filter("node IS NULL")
        .select(boundary_nodes.columns)
        .union(boundary_nodes)
    )
    nodes = resolve_conv_ids(nodes, "parent", "parent_conv_id")
    endings = partial_nodes.filter("size(ending) > 0").select(
        "node", *NODE_KEY, "ending", "leg"
    )
    return Trie(
        nodes.select(*NODE_KEY, "parent_conv_id", *_SUM_COLUMNS, "n_tokens", "leg"),
        resolve_conv_ids(endings, "node", "conv_id").drop("node"),
    )


def _range_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Shard sorted paths by turn count to avoid skew from duplicates of long conversations."""
    n_cells = paths.agg(F.sum("cells")).first()[0] or 1
    n_partitions = get_shuffle_partitions(paths.sparkSession)
    cells_per_shard = min(shard_turns, math.ceil(n_cells / n_partitions))
    return (
        with_row_number(paths, ["path", "conv_id"], running="cells")
        .selectExpr(
            f"(running_cells - 1) div {cells_per_shard} AS shard",
            *paths.drop("cells").columns,
        )
        .repartition(n_partitions, "shard")
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes that span multiple shards.

    Nodes continued from an earlier shard form a path down from the shard's root and need three
    corrections. The shard's first row also saves tokens along that path. Every node but the last
    has its child counted twice. If the last node had no children in earlier shards, the previous
    shard has already counted it as a leaf.
    """
    first_shards = partial_nodes.groupBy("node").agg(
        expr("min(shard) AS first_shard"),
        expr("min(shard) FILTER (WHERE n_children > 0) AS first_branching"),
    )
    bottom_up_window = "OVER (PARTITION BY shard ORDER BY depth DESC)"
    corrections = (
        attach(partial_nodes.drop("ending"), first_shards, ["node"])
        .filter("shard > first_shard")
        .selectExpr(
            "node",
            f"-int(row_number() {bottom_up_window} > 1) AS n_children",
            f"-max(int(shard <= coalesce(first_branching, shard))) {bottom_up_window} AS n_leaves",
            f"sum(n_tokens) {bottom_up_window} AS saved_tokens",
        )
    )
    return (
        partial_nodes.unionByName(corrections, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.min(name).alias(name) for name in _MIN_COLUMNS),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for node_key, rows in itertools.groupby(
        iter_rows(batches), lambda row: [row[k] for k in NODE_KEY]
    ):
        digest = hashlib.sha256(next(rows)["ids"].encode())
        for row in rows:
            digest.update(f",{row['ids']}".encode())
        yield dict(zip(NODE_KEY, node_key), ends_sha256=digest.hexdigest())
