"""Grouped aggregations. Each reduces map-side before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, max_by, min_by, struct


def sum_by_key(df: DataFrame, keys: Sequence[str], *values: str) -> DataFrame:
    """Sum the ``values`` columns for each key, defaulting to all non-key columns."""
    values = values or [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*[F.sum(value).alias(value) for value in values])


def bits_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bitwise OR of ``bits`` for each key."""
    return df.groupBy(*keys).agg(bit_or("bits").alias("bits"))


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order, max_by)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key."""
    return _select_row_per_key(df, keys, order, min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)


def top_k(
    df: DataFrame, k: int, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows by ``order`` for each key, with a 1-based row number ``pos``.

    Spark optimizes this pattern to keep only ``k`` rows per key in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("pos", row_number).filter(col("pos") <= k)


def grand_total(df: DataFrame, agg_expr: str) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.selectExpr(agg_expr).scalar()
