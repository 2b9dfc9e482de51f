"""Helpers for generating index ranges and for splitting and filtering DataFrames by range."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from textmatrix.cluster.partitioning import get_shuffle_partitions

MIN_STRETCH = 4096
# Limits on the ranges in a pushdown filter, and on the keys or bins collected to build it.
MAX_RANGES, MAX_LISTED_KEYS = 32, 10_000


def expand_range(df: DataFrame, size: Column | str, name: str) -> DataFrame:
    """Repeat each row ``size`` times, adding a zero-based index column ``name``.

    Long ranges are first split into chunks and shuffled, so that a single row with a huge
    ``size`` is expanded across the whole cluster.
    """
    starts_sql = "explode(if(_size > 0, sequence(0L, _size - 1, _step), NULL))"
    chunks = (
        df.withColumn("_size", col(size) if isinstance(size, str) else size)
        .withColumn("_step", expr(f"greatest({MIN_STRETCH}, ceil(sqrt(_size)))"))
        .withColumn("_start", expr(starts_sql))
    )
    indices = expr(
        "explode(sequence(_start, _start + least(_step, _size - _start) - 1))"
    )
    shuffled = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns, "_start"
    )
    return shuffled.select(*df.columns, indices.alias(name))


def split_by_range(df: DataFrame, key: Column, n_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``n_splits`` consecutive equal-width ranges of a non-null integer ``key``.

    Every row belongs to exactly one split.
    """
    low, high = df.select(F.min(key), F.max(key)).first()
    if low is None:
        return [df] * n_splits
    starts = [low + (high - low + 1) * i // n_splits for i in range(n_splits)]
    leading_splits = [
        df.filter((key >= start) & (key < end))
        for start, end in zip(starts, starts[1:])
    ]
    return [*leading_splits, df.filter(key >= starts[-1])]


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a pushdown predicate that matches every value in the first column of ``keys``.

    Values must be non-null integers. The predicate ORs a few ranges that exclude the widest gaps.
    """
    name = keys.columns[0]
    ranges = _compute_key_ranges(keys.select(name))
    split_points = sorted(
        range(1, len(ranges)), key=lambda k: ranges[k - 1][1] - ranges[k][0]
    )
    spans = itertools.pairwise(
        sorted({0, *split_points[: MAX_RANGES - 1], len(ranges)})
    )
    predicates = (
        f"{name} >= {ranges[a][0]}L AND {name} <= {ranges[b - 1][1]}L" for a, b in spans
    )
    return expr(" OR ".join(predicates) or "false")


def _compute_key_ranges(keys: DataFrame) -> list[tuple[int, int]]:
    """Return a bounded number of ascending ``(first, last)`` ranges that cover all keys.

    Small inputs get one range per key. Larger ones use the min and max of each equal-width bin.
    """
    values = keys.limit(MAX_LISTED_KEYS + 1).toArrow().column(0).to_pylist()
    if len(values) <= MAX_LISTED_KEYS:
        return sorted({(value, value) for value in values})
    key = col(keys.columns[0]).cast("long")
    low, high = keys.select(F.min(key), F.max(key)).first()
    width_bits = ((high - low) // MAX_LISTED_KEYS).bit_length()
    bins = keys.groupBy(shiftright(key, width_bits)).agg(F.min(key), F.max(key))
    return sorted((first, last) for _, first, last in bins.collect())
