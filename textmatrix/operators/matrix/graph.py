"""Graph algorithms on a sparse adjacency matrix, where cell ``(i, j)`` is an edge from i to j."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from textmatrix.cluster.scratch import (
    IterationScratch,
    materialize,
    ensure_materialized,
)
from textmatrix.operators.joins import attach, repeated_attach
from textmatrix.operators.matrix.cells import indices

# Number of per-hop updates to accumulate before compacting them into the distance table.
HOPS_PER_FOLD = 16


def max_degree_row(edges: DataFrame) -> DataFrame:
    """Return the ``i`` with the highest out-degree, breaking ties by smallest index."""
    return edges.groupBy("i").count().orderBy(desc("count"), "i").limit(1).select("i")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(i, distance, hops)`` for every node reachable from ``sources``.

    Edge weights must be positive. ``hops`` is the minimum edge count over all paths, not just the
    shortest. Each iteration is a min-plus matrix-vector product that expands the frontier of nodes
    improved by the previous iteration, and writes only the distances it improves.
    """
    updates = [materialize(sources.selectExpr("i", "0D AS distance", "0 AS hops"))]
    scratch = IterationScratch(edges.sparkSession)
    with repeated_attach(edges, ["i"]) as join_edges:
        while True:
            with scratch.next():
                if len(updates) > 1:
                    updates = [
                        materialize(_min_distances(updates)),
                        materialize(updates[-1]),
                    ]
                for _ in range(HOPS_PER_FOLD):
                    if updates[-1].isEmpty():
                        return _min_distances(updates)
                    neighbours = join_edges(updates[-1]).selectExpr(
                        "j", "distance + v", "hops + 1"
                    )
                    candidates = materialize(
                        _min_distances([neighbours.toDF("i", "distance", "hops")])
                    )
                    updates.append(
                        materialize(
                            _improved_distances(
                                candidates, reduce(DataFrame.union, updates)
                            )
                        )
                    )


def _min_distances(tables: list[DataFrame]) -> DataFrame:
    grouped = reduce(DataFrame.union, tables).groupBy("i")
    return grouped.agg(F.min("distance").alias("distance"), F.min("hops").alias("hops"))


def _improved_distances(candidates: DataFrame, reached: DataFrame) -> DataFrame:
    """Return candidates that improve on the best known distance, with the minimum hops so far."""
    known = attach(reached, candidates.select("i"), ["i"], "semi").withColumn(
        "known", lit(True)
    )
    return (
        known.union(candidates.selectExpr("*", "false"))
        .groupBy("i")
        .agg(
            expr("min(distance) AS distance"),
            expr("min(hops) AS hops"),
            expr("min(if(known, distance, NULL)) AS before"),
        )
        .filter("NOT distance <=> before")
        .drop("before")
    )


def independent_blocks(a: DataFrame) -> DataFrame:
    """Return the connected components of A's non-zero cells as ``(i, block_id, block_size)``.

    ``block_id`` is the smallest index in the component. Each round of randomized contraction
    shrinks the graph by a constant factor regardless of its diameter (based on Boegeholz, Brand
    and Todor, 2020). The final labels are then propagated back to the original nodes.
    """
    a = ensure_materialized(a)
    edges = a.filter("v != 0 AND i != j").select("i", "j")
    label_maps = []
    while not edges.isEmpty():
        label_maps.append(_group_labels(edges, seed=len(label_maps)))
        edges = _contract_edges(edges, label_maps[-1])

    labels = None
    for fine_labels in reversed(
        [indices(a).withColumn("label", col("i")), *label_maps]
    ):
        labels = fine_labels if labels is None else _relabel(fine_labels, labels)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("i").alias("block_id"), count("*").alias("block_size")
    )
    return attach(labels, components, ["label"]).select("i", "block_id", "block_size")


def _group_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(i, label)`` assignments for one round of contraction.

    The label is the node's minimum-hash neighbour or that neighbour's own minimum-hash neighbour,
    whichever hashes lower. The second hop gives a hub and all its leaves one label in one round.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(i, j), struct(j AS i, i AS j)))"
    )
    min_neighbours = materialize(
        symmetric_edges.groupBy("i").agg(expr(f"min_by(j, xxhash64({seed}, j)) AS j"))
    )
    return materialize(
        attach(min_neighbours, min_neighbours.toDF("j", "k"), ["j"]).selectExpr(
            "i", f"if(xxhash64({seed}, j) < xxhash64({seed}, k), j, k) AS label"
        )
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("i", "j"):
        edges = attach(edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    cross_edges = edges.filter("new_i != new_j")
    return materialize(
        cross_edges.selectExpr(
            "least(new_i, new_j) AS i", "greatest(new_i, new_j) AS j"
        ).distinct()
    )


def _relabel(fine_labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    joined = attach(
        fine_labels, coarse_labels.toDF("label", "coarser"), ["label"], "left"
    )
    return joined.selectExpr("i", "coalesce(coarser, label) AS label")
