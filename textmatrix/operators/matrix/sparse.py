"""Sparse matrix multiplication using joins on the inner index.

Operands have one ``(i, j, v)`` row per cell. The ``by`` columns are grouping keys that identify
independent products. Cost scales with the number of matching cell pairs, not the index range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, hll_sketch_agg

from textmatrix.cluster.scratch import materialize, ensure_materialized
from textmatrix.operators.grouping import sum_by_key, top_k
from textmatrix.operators.joins import attach, salted_join

# 2^12 HyperLogLog registers per row give a standard error of 1.6%.
ROW_SKETCH_BITS = 12


def join_inner_index(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join cells A[i, t] and B[t, j] on ``t``, returning ``(*by, i, j, t, av, bv)``."""
    left = a.selectExpr(*by, "i", "j AS t", "v AS av")
    right = b.selectExpr(*by, "i AS t", "j", "v AS bv")
    return salted_join(left, right, [*by, "t"]).select(*by, "i", "j", "t", "av", "bv")


def term_products(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``join_inner_index`` with a ``term`` column holding the product of the two values."""
    # Adding 0 normalizes -0.0 to 0.0.
    return join_inner_index(a, b, by).withColumn("term", expr("av * bv + 0"))


def sum_terms(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the terms of each cell into ``(*by, i, j, v)``, keeping zero sums."""
    return terms.groupBy(*by, "i", "j").agg(F.sum("term").alias("v"))


def sparse_product(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the cells of ``A @ B`` that have at least one term."""
    return sum_terms(term_products(a, b, by), by)


def top_k_per_row(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Return each row's ``k`` largest cells as ``(i, pos, j, v)``, breaking ties by lowest ``j``."""
    return top_k(matrix, k, ["i"], [desc("v"), "j"]).select("i", "pos", "j", "v")


def masked_product(mask: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute ``(i, j, n_terms, v)`` of ``A @ B`` only at the distinct ``(i, j)`` in ``mask``.

    For each mask cell, the entries of the shorter of A's row and B's column are looked up in the
    longer one. This avoids the Cartesian product of a long row and a long column.
    """
    mask = ensure_materialized(mask.select("i", "j"))
    entries = materialize(
        a.selectExpr("true AS is_row", "i AS line", "j AS t", "v").union(
            b.selectExpr("false", "j", "i", "v")
        )
    )
    lengths = materialize(entries.groupBy("is_row", "line").count())
    row_lengths = lengths.filter("is_row").selectExpr(
        "line AS i", "count AS row_length"
    )
    column_lengths = lengths.filter("NOT is_row").selectExpr(
        "line AS j", "count AS column_length"
    )
    probe_keys = (
        attach(attach(mask, row_lengths, ["i"]), column_lengths, ["j"])
        .selectExpr("i", "j", "row_length <= column_length AS is_row")
        .selectExpr("is_row", "if(is_row, i, j) AS line", "if(is_row, j, i) AS other")
    )
    probe_entries = salted_join(probe_keys, entries, ["is_row", "line"])
    lookup_entries = entries.selectExpr(
        "NOT is_row AS is_row", "line AS other", "t", "v AS other_v"
    )
    terms = attach(probe_entries, lookup_entries, ["is_row", "other", "t"]).selectExpr(
        "if(is_row, line, other) AS i",
        "if(is_row, other, line) AS j",
        "1L AS n_terms",
        "v * other_v AS v",
    )
    zeros = mask.selectExpr("i", "j", "0L", "0D")
    return sum_by_key(terms.union(zeros), ["i", "j"], "n_terms", "v")


def matrix_vector_product(a: DataFrame, x: DataFrame) -> DataFrame:
    """Compute ``A @ x`` as ``(i, v, n_terms, n_cells)`` per row of A, with 0 for unmatched rows."""
    terms = attach(a, x.selectExpr("i AS j", "v AS x"), ["j"], "left")
    return terms.groupBy("i").agg(
        expr("coalesce(sum(v * x), 0) AS v"),
        expr("count(v * x) AS n_terms"),
        expr("count(v) AS n_cells"),
    )


def estimate_row_sizes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the exact ``n_terms`` and estimated ``n_cells`` for each row ``i`` of ``A @ B``.

    A product row's columns are the union of the columns of the matching rows of B, so merging
    their HyperLogLog sketches avoids generating any terms. The estimate is clamped between the
    maximum and total length of those rows.
    """
    b_row_stats = b.groupBy(col("i").alias("t")).agg(
        count("*").alias("length"),
        hll_sketch_agg("j", ROW_SKETCH_BITS).alias("columns"),
    )
    estimate = "hll_sketch_estimate(hll_union_agg(columns))"
    return (
        attach(a.selectExpr("i", "j AS t"), b_row_stats, ["t"])
        .groupBy("i")
        .agg(
            expr("sum(length) AS n_terms"),
            expr(f"least(sum(length), greatest(max(length), {estimate})) AS n_cells"),
        )
    )
