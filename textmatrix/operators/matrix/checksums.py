"""Row and column checksums to verify a matrix product in linear time (Huang and Abraham, 1984)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from textmatrix.cluster.scratch import materialize
from textmatrix.functions.matrix_text import TAG_A
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix.cells import inner_index, outer_index
from textmatrix.operators.ranges import expand_range

CHECKSUM_KEY = ["pair_id", "axis", "idx"]


def product_checksums(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(pair_id, axis, idx, total)`` for every row and column of each pair's product.

    The row sums of ``A @ B`` equal A times the row sums of B, and likewise for the columns, so the
    product itself is never computed.
    """
    entries = materialize(
        cells.select(
            "pair_id",
            (col("tag") == TAG_A).alias("in_a"),
            inner_index().alias("t"),
            outer_index().alias("idx"),
            "v",
        )
    )
    join_keys = ["pair_id", "in_a", "t"]
    other_operand_sums = sum_by_key(entries, join_keys, "v").selectExpr(
        "pair_id", "NOT in_a AS in_a", "t", "v AS opposite"
    )
    terms = attach(entries, other_operand_sums, join_keys).selectExpr(
        "pair_id", "if(in_a, 'row', 'column') AS axis", "idx", "v * opposite AS total"
    )
    axis_lengths = pairs.selectExpr(
        "pair_id", "explode(map('row', m, 'column', p)) AS (axis, length)"
    )
    zeros = expand_range(axis_lengths, "length", "idx").selectExpr(*CHECKSUM_KEY, "0D")
    return sum_by_key(terms.union(zeros), CHECKSUM_KEY, "total")


def find_checksum_mismatches(
    product: DataFrame, checksums: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``(pair_id, axis, idx, expected, found)`` for each checksum mismatch in ``product``.

    A single incorrect cell is reported as the row and column that intersect at it. Out-of-bounds
    rows and columns have a null ``expected``. ``tolerance`` is relative to the sum of absolute
    values in the row or column, floored at 1.
    """
    values_by_axis = product.selectExpr(
        "pair_id", "explode(map('row', i, 'column', j)) AS (axis, idx)", "v"
    )
    comparison = (
        values_by_axis.unionByName(checksums, allowMissingColumns=True)
        .groupBy(*CHECKSUM_KEY)
        .agg(
            expr("sum(total) AS expected"),
            expr("coalesce(sum(v), 0) AS found"),
            expr("greatest(sum(abs(v)), 1) AS magnitude"),
        )
    )
    within_tolerance = expr("abs(found - expected) / magnitude") <= tolerance
    return comparison.filter(isnull("expected") | ~within_tolerance).drop("magnitude")
