"""Tall-skinny QR (TSQR) factorization by tree reduction (Demmel et al., 2012).

Row groups are factored with Householder reflections, and their R factors are stacked and factored
recursively. Q is the product of the local Q factors at each level, so its columns are orthonormal
even if the matrix is rank-deficient.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from textmatrix.cluster.scratch import create_local_df, materialize
from textmatrix.functions.arrow import from_matrix, to_matrix
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix import vectors
from textmatrix.operators.matrix.cells import filter_valid_cells

# Target values per group. Groups grow if needed to reduce the rows by a factor of MIN_SHRINKAGE.
GROUP_VALUES, MIN_SHRINKAGE = 1 << 17, 3
# Each task holds a few width x width matrices in memory.
MAX_COLUMNS = 4096
_ROWS = "i long, vector array<double>"


class QR(NamedTuple):
    """All cells ``(i, k, v)`` of Q and ``(k, j, v)`` of R, for k < min(rows, columns)."""

    q: DataFrame
    r: DataFrame


def tall_qr(x: DataFrame) -> QR:
    """Factor raw cells. R is upper triangular in ascending ``j``, with a non-negative diagonal."""
    x, spark = filter_valid_cells(x), x.sparkSession
    columns = vectors.collect_column_indices(x, MAX_COLUMNS)
    if not len(columns):
        return QR(
            *(
                create_local_df(spark, f"{a} long, {b} long, v double")
                for a, b in ("ik", "kj")
            )
        )
    q, r = _factor(
        materialize(vectors.assemble_row_vectors(x, columns), len(columns)),
        len(columns),
    )
    column_map = create_local_df(
        spark, "place int, j long", {"place": range(len(columns)), "j": columns}
    )
    r = attach(
        r.selectExpr("i AS k", "posexplode(vector) AS (place, v)"),
        column_map,
        ["place"],
    )
    q = q.selectExpr("i", "posexplode(vector) AS (k, v)")
    return QR(q.selectExpr("i", "bigint(k) AS k", "v"), r.select("k", "j", "v"))


def _factor(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Recursively compute Q and R as ``(i, vector)`` rows."""
    n_groups = math.ceil(
        rows.count() / max(GROUP_VALUES // width, MIN_SHRINKAGE * width)
    )
    factors = materialize(
        rows.withColumn("part", pmod(xxhash64("i"), lit(n_groups)))
        .groupBy("part")
        .applyInArrow(_factor_group, f"{_ROWS}, part long, in_q boolean"),
        width,
    )
    q = factors.filter("in_q")
    stacked_r = factors.filter("NOT in_q").select("i", "vector")
    if n_groups == 1:
        return q.select("i", "vector"), stacked_r
    parent_q, r = _factor(stacked_r, width)
    parent_q_groups = parent_q.withColumn("part", expr(f"i div {width}")).groupBy(
        "part"
    )
    return (
        q.groupBy("part").cogroup(parent_q_groups).applyInArrow(_update_q_group, _ROWS),
        r,
    )


def _factor_group(group: pa.Table) -> pa.Table:
    group, group_id = group.sort_by("i"), group["part"][0].as_py()
    q, r = np.linalg.qr(to_matrix(group["vector"]))
    signs = np.where(r.diagonal() < 0, -1, 1)
    row_ids = np.append(
        group["i"].to_numpy(), group_id * r.shape[1] + np.arange(len(r))
    )
    # Adding 0 normalizes -0.0 to 0.0.
    factor_rows = pa.concat_arrays(
        [from_matrix(q * signs + 0), from_matrix(r * signs[:, None] + 0)]
    )
    group_ids = np.full(len(row_ids), group_id)
    in_q = np.arange(len(row_ids)) < len(q)
    return pa.table(
        {"i": row_ids, "vector": factor_rows, "part": group_ids, "in_q": in_q}
    )


def _update_q_group(q: pa.Table, mixing: pa.Table) -> pa.Table:
    updated_q = to_matrix(q["vector"]) @ to_matrix(mixing.sort_by("i")["vector"])
    return pa.table({"i": q["i"], "vector": from_matrix(updated_q)})
