"""Cleaning and reshaping DataFrames of matrix cells.

A matrix has columns ``(i, j, v)``, a vector has ``(i, v)``, and a matrix pair adds ``tag``.
Duplicate cells are summed. Missing cells are treated as 0, but explicit zeros still count as cells.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, posexplode, when

from textmatrix.functions.matrix_text import TAG_A, TAG_B
from textmatrix.functions.numeric import is_finite
from textmatrix.operators.grouping import sum_by_key


def inner_index() -> Column:
    """Return a tagged cell's join key for matrix multiplication: A's column or B's row."""
    return expr(f"if(tag = {TAG_A}, j, i)")


def outer_index() -> Column:
    """Return a tagged cell's output index in the product: A's row or B's column."""
    return expr(f"if(tag = {TAG_A}, i, j)")


def density_aggregates(condition: str = "true") -> list[Column]:
    """Return aggregates for cell counts (``a_lines``, ``b_lines``) and inner index span (``depth``).

    Only tagged cells that match the SQL ``condition`` are included.
    """
    inner_idx = when(expr(condition), inner_index())
    return [
        expr(f"count_if({condition} AND tag = {TAG_A}) AS a_lines"),
        expr(f"count_if({condition} AND tag = {TAG_B}) AS b_lines"),
        (F.max(inner_idx) - F.min(inner_idx) + 1).alias("depth"),
    ]


def is_valid_cell(cells: DataFrame) -> Column:
    """Return a predicate for rows with no nulls, a finite value and, if tagged, a known tag."""
    checks = [*map(isnotnull, cells.columns), is_finite("v")]
    if "tag" in cells.columns:
        checks.append(col("tag").isin(TAG_A, TAG_B))
    return functools.reduce(operator.and_, checks)


def filter_valid_cells(cells: DataFrame) -> DataFrame:
    """Return the valid cells, including duplicates."""
    return cells.filter(is_valid_cell(cells))


def sum_duplicate_cells(cells: DataFrame) -> DataFrame:
    """Drop invalid rows and sum duplicates to return one row per cell."""
    return sum_by_key(
        filter_valid_cells(cells), [name for name in cells.columns if name != "v"], "v"
    )


def operand(pair: DataFrame, tag: int) -> DataFrame:
    """Extract the matrix with the given ``tag`` from a pair."""
    return pair.filter(col("tag") == tag).drop("tag")


def split_operands(pair: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a pair into matrices A and B, dropping cells with any other tag."""
    return operand(pair, TAG_A), operand(pair, TAG_B)


def as_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Tag and union two matrices into a pair. This is the inverse of ``split_operands``."""
    return a.withColumn("tag", lit(TAG_A)).unionByName(b.withColumn("tag", lit(TAG_B)))


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap the row and column indices of a matrix."""
    return matrix.withColumns({"i": col("j"), "j": col("i")})


def transpose_pair(pair: DataFrame) -> DataFrame:
    """Return the pair ``(B.T, A.T)``, whose product is the transpose of ``A @ B``."""
    return transpose(pair).withColumn(
        "tag", expr(f"if(tag = {TAG_A}, {TAG_B}, {TAG_A})")
    )


def indices(matrix: DataFrame) -> DataFrame:
    """Return the distinct row and column indices in a single column ``i``."""
    return matrix.selectExpr("explode(array(i, j)) AS i").distinct()


def elementwise(pair: DataFrame) -> DataFrame:
    """Compute the elementwise sum, difference and product wherever A or B has a cell.

    A single aggregation sums duplicates and aligns the two matrices, avoiding a join.
    """
    aligned = (
        filter_valid_cells(pair)
        .groupBy("i", "j")
        .agg(
            expr(f"sum(if(tag = {TAG_A}, v, 0)) AS a"),
            expr(f"sum(if(tag = {TAG_B}, v, 0)) AS b"),
            expr("min(tag) != max(tag) AS in_both"),
        )
    )
    # Adding 0 normalizes -0.0 to 0.0.
    return aligned.selectExpr(
        "i",
        "j",
        "a + b AS v_sum",
        "a - b AS v_diff",
        "a * b + 0 AS v_product",
        "in_both",
    )


def line_norms(pair: DataFrame) -> DataFrame:
    """Compute the nonzero count, sum and norms of each row and column of a deduplicated pair."""
    grouped = pair.selectExpr(
        "tag", "v", "explode(map('row', i, 'column', j)) AS (axis, idx)"
    ).groupBy("tag", "axis", "idx")
    return grouped.agg(
        expr("count_if(v != 0) AS n_nonzero"),
        expr("sum(v) AS total"),
        expr("sum(abs(v)) AS l1"),
        expr("sqrt(sum(v * v)) AS l2"),
        expr("max(abs(v)) AS max_abs"),
    )


def vectors_to_cells(df: DataFrame, index_col: str, vector_col: str) -> DataFrame:
    """Explode an array column into cells, dropping non-finite elements without reindexing."""
    elements = df.select(
        col(index_col).alias("i"), posexplode(vector_col).alias("j", "v")
    )
    return filter_valid_cells(
        elements.selectExpr("bigint(i) AS i", "bigint(j) AS j", "double(v) AS v")
    )
