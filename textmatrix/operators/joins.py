"""Equi-joins that handle skewed join keys by salting.

Adaptive query execution splits skewed partitions only for some plan shapes, and detects skew from
input bytes rather than output rows. These joins detect hot keys up front and split each into
buckets by salting its rows and replicating the other side's rows for every salt value.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from textmatrix.cluster.partitioning import (
    fits_broadcast,
    choose_loop_partition_count,
    get_shuffle_partitions,
    repartition_if_needed,
)
from textmatrix.cluster.scratch import cached, ensure_materialized

# Target number of output rows per salt bucket. Keys that exceed it are salted.
PIECE_ROWS = 50_000
# Maximum number of salted keys. Any remaining key accounts for under 0.1% of the load.
MAX_HOT_KEYS = 1000
# Expected number of sampled rows per salt bucket when detecting hot keys for a lookup join.
SAMPLED_PIECE_ROWS = 100
# In a broadcast join, a hot key causes task skew only if its rows have more matches than this.
MAX_BROADCAST_MATCHES = 64

# Maps the hash of each hot key to its number of salt buckets.
SaltCounts = dict[int, int]


def attach(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per key.

    The lookup is materialized to measure its size. If it fits the session's broadcast threshold,
    it is broadcast to avoid shuffling ``rows``; otherwise hot keys are salted. ``how`` is
    ``inner``, ``left``, ``semi`` or ``anti``.
    """
    on = list(on)
    _check_key_types(rows, lookup, on)
    lookup = ensure_materialized(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)
    rows = ensure_materialized(rows)
    # Without the merge hint, Spark might broadcast the lookup based on its compressed size.
    if not (salt_counts := _frequent_keys(rows, on)):
        return rows.join(lookup.hint("merge"), on, how)
    salted = rows.withColumn("_salt", _salt(rows, on, salt_counts))
    replicated = lookup.withColumn("_salt", _explode_salts(on, salt_counts))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


@contextmanager
def repeated_attach(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins ``rows`` to a lookup.

    The rows are salted, partitioned and cached once, so each iteration shuffles only its lookup.
    If an executor is lost, its cached blocks are recomputed from the materialized rows.
    """
    on = list(on)
    rows = ensure_materialized(rows)
    n_partitions, join_keys = choose_loop_partition_count(rows), on
    if salt_counts := _frequent_keys(rows, on):
        rows, join_keys = rows.withColumn("_salt", _salt(rows, on, salt_counts)), [
            *on,
            "_salt",
        ]
    with cached(
        rows.repartition(n_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as cached_rows:
        # Populate the cache, because the planner cannot see its partitioning until then.
        cached_rows.count()

        def join_lookup(lookup: DataFrame) -> DataFrame:
            _check_key_types(cached_rows, lookup, on)
            replicated = (
                lookup.withColumn("_salt", _explode_salts(on, salt_counts))
                if salt_counts
                else lookup
            )
            # Without the merge hint, Spark may broadcast the cached rows and defeat the salting.
            return cached_rows.join(replicated.hint("merge"), join_keys).drop("_salt")

        yield join_lookup


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides.

    The cross product of each hot key is split into a grid of near-square buckets, which minimizes
    row replication for a given bucket size.
    """
    on = list(on)
    _check_key_types(left, right, on)
    left = ensure_materialized(left)
    right = ensure_materialized(right)
    tagged_keys = left.select(xxhash64(*on), lit(True)).union(
        right.select(xxhash64(*on), lit(False))
    )
    # Unmatched keys are still shuffled, so count an empty side as one row.
    key_counts = (
        tagged_keys.toDF("key", "is_left")
        .groupBy("key")
        .agg(
            expr("greatest(count_if(is_left), 1) AS n_left"),
            expr("greatest(count_if(NOT is_left), 1) AS n_right"),
        )
    )
    hot_keys = _top_hot_keys(
        key_counts.withColumn("load", expr("double(n_left) * n_right"))
    )
    if fits_broadcast(right) and all(
        row.n_right <= MAX_BROADCAST_MATCHES for row in hot_keys
    ):
        return repartition_if_needed(left, *left.columns).join(broadcast(right), on)

    join_keys = on
    if hot_keys:
        left_salt_counts = {
            row.key: min(
                row.pieces, math.ceil(math.sqrt(row.pieces * row.n_left / row.n_right))
            )
            for row in hot_keys
        }
        right_salt_counts = {
            row.key: math.ceil(row.pieces / left_salt_counts[row.key])
            for row in hot_keys
        }
        left = left.withColumns(
            {
                "_row": _salt(left, on, left_salt_counts),
                "_column": _explode_salts(on, right_salt_counts),
            }
        )
        right = right.withColumns(
            {
                "_row": _explode_salts(on, left_salt_counts),
                "_column": _salt(right, on, right_salt_counts),
            }
        )
        join_keys = [*on, "_row", "_column"]
    n_partitions = get_shuffle_partitions(left.sparkSession)
    joined = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column")


def _frequent_keys(rows: DataFrame, on: list[str]) -> SaltCounts:
    """Estimate salt counts for hot keys from a sample. Sampling does not affect the join result."""
    fraction = min(1.0, SAMPLED_PIECE_ROWS / PIECE_ROWS)
    sampled_keys = rows.select(xxhash64(*on).alias("key")).sample(fraction, seed=0)
    key_loads = sampled_keys.groupBy("key").agg((count("*") / fraction).alias("load"))
    return {row.key: row.pieces for row in _top_hot_keys(key_loads)}


def _top_hot_keys(key_loads: DataFrame) -> list[Row]:
    """Collect the top hot keys by descending ``load``, with their bucket counts in ``pieces``."""
    max_buckets = 4 * get_shuffle_partitions(key_loads.sparkSession)
    hot_keys = key_loads.filter(col("load") > PIECE_ROWS).withColumn(
        "pieces", expr(f"least(ceil(load / {PIECE_ROWS}), {max_buckets})")
    )
    return hot_keys.orderBy(desc("load")).take(MAX_HOT_KEYS)


def _salt_count(on: list[str], salt_counts: SaltCounts) -> Column:
    """Return the salt count for a row's key. The IN check skips the map lookup for non-hot keys."""
    hash_expr = f"xxhash64({', '.join(on)})"
    map_entries = ", ".join(
        f"{key_hash}L, {n_buckets}" for key_hash, n_buckets in salt_counts.items()
    )
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    return expr(
        f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
    )


def _salt(rows: DataFrame, on: list[str], salt_counts: SaltCounts) -> Column:
    """Return a salt for each row that is deterministic across task retries."""
    # Include the partition ID to spread exact duplicate rows across salts.
    row_hash = xxhash64(spark_partition_id(), *rows.columns)
    return pmod(row_hash, _salt_count(on, salt_counts)).cast("int")


def _explode_salts(on: list[str], salt_counts: SaltCounts) -> Column:
    return explode(sequence(lit(0), _salt_count(on, salt_counts) - 1))


def _check_key_types(left: DataFrame, right: DataFrame, on: list[str]) -> None:
    """Raise ``TypeError`` if the join key types differ.

    Equal values of different types would hash differently and get mismatched salts.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in on:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} and {right_types[key]}"
            )
