"""Split conversations into bounded-length segments so no task has to hold an entire conversation.

A conversation with n or more turns is split into segments, indexed by the ``leg`` column. Segment s
owns the nodes at depths s*n + 1 to s*n + n, and overlaps by one turn on each side to resolve their
parents and children. The preceding turn's digest is replaced by a hash of the entire prefix, so two
segments share a prefix only if their conversations do. Deeper nodes are summarized in two
descendant totals per segment.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    overlay,
    sort_array,
    unhex,
)

from textmatrix.cluster.scratch import materialize, ensure_materialized
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.ordering import with_group_row_number

SEGMENT_TURNS = 2048
SEGMENT_KEY = ["conv_id", "leg"]
_DESCENDANT_TOTAL_COLUMNS = ["leaves_below", "saved_below"]


def split_into_segments(steps: DataFrame, segment_turns: int) -> DataFrame:
    """Return ``(conv_id, leg, path, sizes, cells)`` per segment, with digests and sizes in turn order.

    ``steps`` has columns ``(conv_id, step)``, where ``step`` is ``(turn, digest, size)``, or null
    if the row only declares a conversation id. Descendant totals are initialized to zero.
    """
    steps = ensure_materialized(steps)
    turn_counts = steps.groupBy("conv_id").agg(count("step.size").alias("n_turns"))
    long_conv_ids = materialize(
        turn_counts.filter(col("n_turns") >= segment_turns).select("conv_id")
    )
    unsplit = steps.selectExpr("*", "0L AS leg")
    if long_conv_ids.isEmpty():
        return _aggregate_segments(unsplit)

    turns = attach(steps.filter("step IS NOT NULL"), long_conv_ids, ["conv_id"], "semi")
    numbered = materialize(with_group_row_number(turns, ["conv_id"], ["step"]))
    segment_ids = (
        f"sequence(greatest(pos - 2, 0) div {segment_turns}, pos div {segment_turns})"
    )
    exploded = numbered.selectExpr(
        "conv_id",
        f"explode({segment_ids}) AS leg",
        "struct(pos, step.digest, step.size) AS step",
    )
    segments = _aggregate_segments(exploded).join(
        _prefix_hashes(numbered, segment_turns).hint("merge"), SEGMENT_KEY, "left"
    )
    segments = segments.withColumn(
        "path", coalesce(overlay("path", "stem", 1), "path")
    ).drop("stem")
    return _aggregate_segments(
        attach(unsplit, long_conv_ids, ["conv_id"], "anti")
    ).unionByName(segments)


def with_descendant_totals(segments: DataFrame, later_nodes: DataFrame) -> DataFrame:
    """Add to each segment the leaf count and saved tokens contributed by all later segments.

    Each subtree rooted in a segment is attributed to its smallest ``conv_id``, which in earlier
    segments belongs only to the subtree's ancestors. The subtree's root is excluded because it was
    already counted as a leaf of the previous segment.
    """
    deltas = later_nodes.filter("depth = 2").selectExpr(
        "conv_id", "leg - 1", "n_leaves - 1", "saved_tokens - (n_convs - 1) * n_tokens"
    )
    reverse_window = "OVER (PARTITION BY conv_id ORDER BY leg DESC)"
    totals = sum_by_key(
        segments.select(*SEGMENT_KEY, *_DESCENDANT_TOTAL_COLUMNS).union(deltas),
        SEGMENT_KEY,
    ).selectExpr(
        *SEGMENT_KEY,
        *(
            f"sum({name}) {reverse_window} AS {name}"
            for name in _DESCENDANT_TOTAL_COLUMNS
        ),
    )
    return segments.drop(*_DESCENDANT_TOTAL_COLUMNS).join(
        totals.hint("merge"), SEGMENT_KEY
    )


def merge_segment_nodes(
    first_nodes: DataFrame, later_nodes: DataFrame, segment_turns: int
) -> DataFrame:
    """Union the nodes of first and later segments, dropping overlap and restoring absolute depth."""
    later_nodes = later_nodes.filter(col("depth").between(2, segment_turns + 1))
    later_nodes = later_nodes.withColumn(
        "depth", expr(f"leg * {segment_turns} + depth - 1")
    )
    return (
        first_nodes.filter(col("depth") <= segment_turns)
        .unionByName(later_nodes)
        .drop("leg")
    )


def _aggregate_segments(steps: DataFrame) -> DataFrame:
    return (
        steps.groupBy(*SEGMENT_KEY)
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            *SEGMENT_KEY,
            "unhex(array_join(steps.digest, '')) AS path",
            "steps.size AS sizes",
            "size(steps) + 1 AS cells",
            *(f"0L AS {name}" for name in _DESCENDANT_TOTAL_COLUMNS),
        )
    )


def _prefix_hashes(numbered: DataFrame, segment_turns: int) -> DataFrame:
    """Return ``(conv_id, leg, stem)`` with a 128-bit prefix hash for each segment after the first.

    The hash covers all turns up to and including the segment's first. Turns are hashed with their
    positions, so the hashes can be combined in any order, segment by segment.
    """
    segment_id = expr(f"(pos - 1) div {segment_turns} + 1 AS leg")
    hash_halves = [
        expr(f"bit_xor(xxhash64({k}, pos, step.digest)) AS half{k}") for k in range(2)
    ]
    running_xors = [
        expr(f"bit_xor(half{k}) OVER (PARTITION BY conv_id ORDER BY leg)")
        for k in (0, 1)
    ]
    prefix_hash = unhex(format_string("%016x%016x", *running_xors))
    return (
        numbered.groupBy("conv_id", segment_id)
        .agg(*hash_halves)
        .select(*SEGMENT_KEY, prefix_hash.alias("stem"))
    )
