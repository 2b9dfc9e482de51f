"""Deterministic generation of random matrix operands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from textmatrix.operators.matrix.cells import as_pair
from textmatrix.operators.matrix.validation import filter_valid_pairs
from textmatrix.operators.ranges import expand_range

# Generated values are integers in [0, VALUE_LIMIT).
VALUE_LIMIT = 16


def generate_pairs(pairs: DataFrame, seed: int = 0) -> DataFrame:
    """Generate ``(pair_id, tag, i, j, v)`` for every cell of both operands of each valid pair.

    Each value is a hash of the seed and the cell's position, so results do not depend on
    partitioning or task retries.
    """
    shapes = filter_valid_pairs(pairs)
    operands = as_pair(
        shapes.selectExpr("pair_id", "m AS height", "n AS width"),
        shapes.selectExpr("pair_id", "n AS height", "p AS width"),
    )
    cells = expand_range(operands, expr("height * width"), "place").selectExpr(
        "pair_id", "tag", "place div width AS i", "place % width AS j"
    )
    cell_hash = xxhash64(lit(seed).cast("long"), *cells.columns)
    return cells.withColumn("v", pmod(cell_hash, lit(VALUE_LIMIT)))
