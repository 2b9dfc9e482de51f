"""Connected components using distributed union-find.

Nodes are hash-partitioned. Each partition runs union-find on its edges and compresses the paths. A
node then points to the smallest node of its set *in its own partition*, and only that node points
to the root, so a huge component stays spread across partitions (after Kim, Han and Park, 2022).

Each iteration first shuffles edges to the partition of their larger endpoint, which collapses all
edges from that partition to one root into a single edge. Only then are they sent to the partitions
of both endpoints.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import (
    IterationScratch,
    materialize,
    ensure_materialized,
)
from textmatrix.functions.arrow import coalesce_batches
from textmatrix.llm.arrays import mix64

LINKS_PER_PARTITION = 500_000
_FOREST_SCHEMA = "node long, parent long, node_part int, parent_part int"
_MERGED_SCHEMA = f"{_FOREST_SCHEMA}, component long, own boolean, settled boolean"


def find_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges ``a[k]``-``b[k]`` and the index of each node's root.

    A root is the smallest node in its set. This union-find runs locally within one task.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = endpoints[: len(a)], endpoints[len(a) :], np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return nodes, root


def spanning_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce edges ``(a, b)`` to at most one per node, preserving the connected components."""
    nodes, root = find_roots(a, b)
    has_parent = nodes != nodes[root]
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[root[has_parent]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of ``edges`` ``(a, b)``.

    A component's id is its smallest node. Self-loops and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    edges = ensure_materialized(
        edges.selectExpr("bigint(a) AS a", "bigint(b) AS b").filter("a != b")
    )
    n_edges = edges.count()
    # A root receives an edge from every partition. Capping the partition count at sqrt(n) keeps
    # that fan-in no larger than an average partition.
    target_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_edges / LINKS_PER_PARTITION)
    )
    n_partitions = max(1, min(target_partitions, math.isqrt(n_edges)))

    def build_initial_forest(batches):
        for chunk in coalesce_batches(batches, LINKS_PER_PARTITION):
            nodes, root = find_roots(chunk["a"].to_numpy(), chunk["b"].to_numpy())
            yield pa.record_batch(_build_forest(nodes, root, n_partitions))

    def compress_forest(forest: DataFrame, partition_expr: str) -> DataFrame:
        keyed_df = forest.filter("node != parent").selectExpr(
            f"{partition_expr} AS part", "node", "parent"
        )
        return keyed_df.groupBy("part").applyInArrow(
            lambda table: _compress_paths(table, n_partitions), _MERGED_SCHEMA
        )

    forest, scratch = edges.mapInArrow(
        build_initial_forest, _FOREST_SCHEMA
    ), IterationScratch(spark)
    both_partitions_expr = "explode(array_distinct(array(node_part, parent_part)))"
    while True:
        # Deduplicate, as many partitions find the same two roots and would each send the same
        # edge to the smaller one.
        merged = (
            compress_forest(forest, "node_part")
            .drop("component", "own", "settled")
            .distinct()
        )
        with scratch.next():
            forest = materialize(compress_forest(merged, both_partitions_expr))
        if not forest.filter("NOT settled").count():
            return forest.filter("own").select("node", "component")


def _partition_ids(nodes: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix64(nodes) % np.uint64(n_partitions)).astype(np.int32)


def _build_forest(
    nodes: np.ndarray, root: np.ndarray, n_partitions: int
) -> dict[str, np.ndarray]:
    """Point each node at its set's partition-local minimum, and each such minimum at the root."""
    partition = _partition_ids(nodes, n_partitions)
    _, local_min, group_ids = np.unique(
        root * n_partitions + partition, return_index=True, return_inverse=True
    )
    parent = np.where(
        local_min[group_ids] == np.arange(len(nodes)), root, local_min[group_ids]
    )
    return {
        "node": nodes,
        "parent": nodes[parent],
        "node_part": partition,
        "parent_part": partition[parent],
    }


def _compress_paths(edges: pa.Table, n_partitions: int) -> pa.Table:
    """Run one round of union-find and path compression on a single partition.

    A partition has converged (``settled``) if all its cross-partition edges point to a root. Once
    all have converged, the endpoints of every edge share a root, so roots identify the components.
    """
    child = edges["node"].to_numpy()
    parent = edges["parent"].to_numpy()
    nodes, root = find_roots(child, parent)
    targets = np.searchsorted(
        nodes,
        parent[
            _partition_ids(child, n_partitions) != _partition_ids(parent, n_partitions)
        ],
    )
    forest = _build_forest(nodes, root, n_partitions)
    return pa.table(
        {
            **forest,
            "component": nodes[root],
            "own": forest["node_part"] == edges["part"][0].as_py(),
            "settled": np.full(len(nodes), np.array_equal(root[targets], targets)),
        }
    )
