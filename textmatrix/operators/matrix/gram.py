"""Gram matrices (X^T X) and the column statistics derived from them."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from textmatrix.cluster.scratch import materialize, ensure_materialized
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix.cells import (
    as_pair,
    sum_duplicate_cells,
    transpose,
    filter_valid_cells,
)
from textmatrix.operators.matrix.products import multiply_dense
from textmatrix.operators.matrix.tall import dense_positions
from textmatrix.operators.matrix.vectors import (
    collect_columns_if_narrow,
    assemble_row_vectors,
    sum_over_rows,
)
from textmatrix.operators.ordering import index_values


class Moments(NamedTuple):
    """Statistics aggregated over the rows of a narrow matrix X, treating missing cells as 0."""

    n_rows: int
    mean: np.ndarray
    gram: np.ndarray  # X^T X
    scatter: np.ndarray  # X^T X after mean-centring the columns
    shared: np.ndarray  # number of rows in which both columns are present


class ShiftedMatrix(NamedTuple):
    """A matrix of any width with zero-based indices and columns shifted for numerical stability.

    Scatter is a difference of sums, which suffers catastrophic cancellation when a column's mean
    is much larger than its spread. This only affects mostly dense columns, so those have a
    ``shift`` subtracted and the rest stay sparse.
    """

    n_rows: int
    width: int
    rows: DataFrame  # (i, row)
    columns: DataFrame  # (j, column, shift)
    original: DataFrame  # (row, column, v)
    cells: DataFrame  # (row, column, v) with the shifts subtracted
    totals: DataFrame  # (column, total) of the shifted cells

    def scatter(self) -> DataFrame:
        """Return every cell ``(i, j, v)`` of the scatter matrix (X^T X with centred columns)."""
        products = self.products(self.cells)
        for index in "ij":
            products = attach(
                products, self.totals.toDF(index, f"total_{index}"), [index]
            )
        return products.selectExpr(
            "i", "j", f"v - total_i * total_j / {self.n_rows} AS v"
        )

    def products(self, *matrices: DataFrame) -> DataFrame:
        """Compute M^T M by tiled multiplication for each matrix M of this shape.

        Returns ``(pair_id, i, j, v)``, where ``pair_id`` is the zero-based argument position.
        """
        shape = [f"{self.width}L AS m", f"{self.n_rows}L AS n", f"{self.width}L AS p"]
        indexed_matrices = (
            matrix.selectExpr(
                f"{k}L AS pair_id", *shape, "row AS i", "column AS j", "v"
            )
            for k, matrix in enumerate(matrices)
        )
        x = reduce(DataFrame.union, indexed_matrices)
        shapes = x.sparkSession.range(len(matrices)).selectExpr("id AS pair_id", *shape)
        return multiply_dense(as_pair(transpose(x), x), shapes.filter("m > 0"))


def shift_columns(cells: DataFrame) -> ShiftedMatrix:
    """Build a ``ShiftedMatrix`` from raw cells with indices of any type."""
    merged = materialize(sum_duplicate_cells(cells))
    rows = materialize(index_values(merged, "i", "row"))
    n_rows = rows.count()
    # Clamp the mean to the column's range so that it is exact for constant columns.
    mean = "greatest(min(v), least(max(v), avg(v)))"
    shifts = merged.groupBy("j").agg(
        expr(f"if(2 * count(*) > {n_rows}, {mean}, 0) AS shift")
    )
    columns = materialize(
        index_values(merged, "j", "column").join(shifts.hint("merge"), "j")
    )
    original = attach(attach(merged, rows, ["i"]), columns, ["j"]).select(
        "row", "column", "v"
    )
    original = materialize(original)

    column_offsets = columns.filter("shift != 0").selectExpr(
        "column AS j", "-shift AS v"
    )
    offsets = attach(
        dense_positions(rows.selectExpr("row AS i"), column_offsets),
        column_offsets,
        ["j"],
    )
    cells = materialize(
        sum_by_key(original.union(offsets.select(*"ijv")), ["row", "column"])
    )
    totals = materialize(cells.groupBy("column").agg(F.sum("v").alias("total")))
    return ShiftedMatrix(
        n_rows, columns.count(), rows, columns, original, cells, totals
    )


def compute_moments(rows: DataFrame) -> Moments | None:
    """Compute the moments of materialized row vectors in one pass, or return None if empty.

    Values are shifted by the first row. This avoids catastrophic cancellation when the mean is
    far from 0, and makes the scatter of a constant column exactly 0.
    """
    first_row = rows.select("vector").first()
    if first_row is None:
        return None
    shift = np.nan_to_num(np.array(first_row.vector, float))
    width = len(shift)

    def aggregate_batch(batch: np.ndarray):
        present = ~np.isnan(batch)
        x = np.where(present, batch, 0.0)
        shifted = x - shift
        indicators = present.astype(float)
        return (
            len(x),
            shifted.sum(axis=0),
            x.T @ x,
            shifted.T @ shifted,
            indicators.T @ indicators,
        )

    gram_shape = (width, width)
    n, shifted_sum, gram, shifted_gram, shared = sum_over_rows(
        rows, aggregate_batch, (), (width,), *[gram_shape] * 3
    )
    return Moments(
        int(n),
        shift + shifted_sum / n,
        gram,
        shifted_gram - np.outer(shifted_sum, shifted_sum) / n,
        shared,
    )


def column_products(cells: DataFrame) -> DataFrame:
    """Compute statistics for each column pair ``j_a <= j_b`` of raw cells with any index type.

    ``v`` is the dot product and ``n_shared`` the number of rows where both columns are present.
    ``covariance`` (divisor N - 1) is null for a single row, ``correlation`` is null if either
    column is constant, and ``cosine`` is null if either is all zero.
    """
    cells = ensure_materialized(filter_valid_cells(cells))
    columns = collect_columns_if_narrow(cells)
    pairs = (
        _products_from_row_vectors(cells, columns)
        if columns
        else _products_from_tiles(cells)
    )

    def build_similarity_expr(name: str) -> str:
        norm_product = f"sqrt({name}_a) * sqrt({name}_b)"
        ratio = f"greatest(-1, least(1, {name} / ({norm_product})))"
        return f"if({name}_a > 0 AND {name}_b > 0, {ratio}, NULL)"

    return pairs.selectExpr(
        "j_a",
        "j_b",
        "bigint(n_shared) AS n_shared",
        "v",
        f"{build_similarity_expr('v')} AS cosine",
        "try_divide(scatter, n_rows - 1) AS covariance",
        f"{build_similarity_expr('scatter')} AS correlation",
    )


def _products_from_row_vectors(cells: DataFrame, columns: pa.Array) -> DataFrame:
    moments = compute_moments(
        materialize(
            assemble_row_vectors(cells, columns, absent="NULL").select("vector")
        )
    )
    a, b = np.triu_indices(len(columns))
    pairs = {
        "j_a": columns.take(a),
        "j_b": columns.take(b),
        "n_shared": moments.shared[a, b],
    }
    for name, matrix in (("v", moments.gram), ("scatter", moments.scatter)):
        pairs |= {
            name: matrix[a, b],
            f"{name}_a": matrix[a, a],
            f"{name}_b": matrix[b, b],
        }
    pairs_df = cells.sparkSession.createDataFrame(pa.table(pairs))
    return pairs_df.withColumn("n_rows", lit(moments.n_rows))


def _products_from_tiles(cells: DataFrame) -> DataFrame:
    """Compute tiled products of a wide matrix's values, shifted values and presence indicators."""
    x = shift_columns(cells)
    sums = materialize(
        x.products(x.original, x.cells, x.original.withColumn("v", lit(1.0)))
        .filter("i <= j")
        .groupBy(col("i").alias("column_a"), col("j").alias("column_b"))
        .agg(
            *(
                expr(f"sum(v) FILTER (WHERE pair_id = {k}) AS {name}")
                for k, name in enumerate(["v", "moved", "n_shared"])
            )
        )
    )
    diagonal = sums.filter("column_a = column_b").withColumnRenamed(
        "column_a", "column"
    )
    column_stats = materialize(
        attach(
            attach(diagonal, x.columns, ["column"]), x.totals, ["column"]
        ).selectExpr(
            "column",
            "j",
            "total",
            "v",
            f"moved - total * total / {x.n_rows} AS scatter",
        )
    )
    for side in "ab":
        renamed = column_stats.toDF(
            *[f"{name}_{side}" for name in column_stats.columns]
        )
        sums = attach(sums, renamed, [f"column_{side}"])
    return sums.selectExpr(
        "*",
        f"moved - total_a * total_b / {x.n_rows} AS scatter",
        f"{x.n_rows}L AS n_rows",
    )
