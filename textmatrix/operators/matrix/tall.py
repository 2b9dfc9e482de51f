"""Multiplication by a small right-hand matrix W, producing dense rows that include zeros.

Inputs are raw ``(i, j, v)`` tables. W is broadcast as a dense array if it is small enough;
otherwise the product falls back to a sparse join.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from textmatrix.cluster.scratch import materialize
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix import vectors
from textmatrix.operators.matrix.cells import sum_duplicate_cells, filter_valid_cells
from textmatrix.operators.matrix.sparse import sparse_product
from textmatrix.operators.ordering import index_values
from textmatrix.operators.ranges import expand_range

# Maximum number of columns in a broadcast W; its rows are capped by vectors.MAX_COLUMNS.
MAX_OUTPUT_COLUMNS = 96


class LocalMatrix(NamedTuple):
    """A dense array with the indices of its rows and columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def tall_product(x: DataFrame, w: DataFrame) -> DataFrame:
    """Compute ``X @ W`` for each row of X and each column of W."""
    local_w = _collect_if_small(w)
    if local_w is None:
        x = materialize(sum_duplicate_cells(x))
        w = materialize(sum_duplicate_cells(w))
        return _fill_missing_with_zeros(sparse_product(x, w), x, w)
    return _to_cells(_multiply_broadcast(x, local_w), local_w)


def chain_product(a: DataFrame, x: DataFrame, w: DataFrame) -> DataFrame:
    """Compute ``A @ X @ W`` for each row of the sparse matrix A and each column of W.

    ``X @ W`` is computed first so that each cell of A joins to a single short vector.
    """
    local_w = _collect_if_small(w)
    if local_w is None:
        a = materialize(sum_duplicate_cells(a))
        w = materialize(sum_duplicate_cells(w))
        return _fill_missing_with_zeros(
            sparse_product(a, sparse_product(sum_duplicate_cells(x), w)), a, w
        )
    projected = _multiply_broadcast(x, local_w).withColumnRenamed("i", "j")
    terms = attach(filter_valid_cells(a), projected, ["j"], "left")
    return _to_cells(vectors.weighted_sums(terms, "i", len(local_w.columns)), local_w)


def dense_positions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return every ``(i, j)`` combination of the rows of ``left`` and the columns of ``right``."""
    columns = materialize(index_values(right, "j", "place"))
    positions = expand_range(left.select("i").distinct(), lit(columns.count()), "place")
    return attach(positions, columns, ["place"]).select("i", "j")


def _collect_if_small(w: DataFrame) -> LocalMatrix | None:
    cells = (
        sum_duplicate_cells(w)
        .limit(vectors.MAX_COLUMNS * MAX_OUTPUT_COLUMNS + 1)
        .toArrow()
    )
    rows, row_positions = np.unique(cells["i"].to_numpy(), return_inverse=True)
    columns, column_positions = np.unique(cells["j"].to_numpy(), return_inverse=True)
    if not (
        0 < len(rows) <= vectors.MAX_COLUMNS and len(columns) <= MAX_OUTPUT_COLUMNS
    ):
        return None
    values = np.zeros((len(rows), len(columns)))
    values[row_positions, column_positions] = cells["v"].to_numpy()
    return LocalMatrix(rows, columns, values)


def _multiply_broadcast(x: DataFrame, w: LocalMatrix) -> DataFrame:
    broadcast_w = x.sparkSession.sparkContext.broadcast(w.values)
    rows = vectors.assemble_row_vectors(filter_valid_cells(x), pa.array(w.rows))
    return vectors.map_vectors(rows, lambda batch: batch @ broadcast_w.value)


def _to_cells(rows: DataFrame, w: LocalMatrix) -> DataFrame:
    column_literals = ", ".join(f"{j}L" for j in w.columns)
    return rows.selectExpr(
        "i", f"inline(arrays_zip(array({column_literals}), vector)) AS (j, v)"
    )


def _fill_missing_with_zeros(
    product: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    zeros = dense_positions(left, right).selectExpr("i", "j", "0D")
    return sum_by_key(product.union(zeros), ["i", "j"], "v")
