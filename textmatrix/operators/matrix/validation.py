"""Validation of raw matrix lines against each pair's declared shape.

``lines`` has columns ``(pair_id, line)``. ``pairs`` has ``(pair_id, m, n, p, grid_k, grid_l)``,
with one row per multiplication of an m-by-n matrix A with an n-by-p matrix B.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from textmatrix.cluster.scratch import materialize
from textmatrix.functions.matrix_text import TAG_A, parse_cell_fields, is_cell_line
from textmatrix.functions.numeric import is_finite
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix.cells import density_aggregates

HAS_SHAPE = "coalesce(m > 0 AND n > 0 AND p > 0, false)"
HAS_GRID = "coalesce(grid_k > 0 AND grid_l > 0, false)"


def filter_valid_pairs(pairs: DataFrame, with_grid: bool = False) -> DataFrame:
    """Return pairs with positive dimensions and, if ``with_grid`` is set, positive grid sizes."""
    return pairs.filter(f"{HAS_SHAPE} AND {HAS_GRID}" if with_grid else HAS_SHAPE)


def classify_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each line to its pair, parse ``tag, i, j, v`` and add the error code ``problem``.

    ``problem`` is null for a valid cell. Otherwise it is the first matching code:

    - ``untagged``: the line is null or its tag is not exactly 0 or 1, as in a header or comment;
    - ``malformed``: an index is not ASCII digits, or the value is not a finite decimal;
    - ``unlisted``: its ``pair_id`` is not in ``pairs``;
    - ``bad_shape``: the pair's m, n or p is missing or not positive;
    - ``outside``: an index is out of bounds.
    """
    joined = attach(lines, pairs.withColumn("listed", lit(True)), ["pair_id"], "left")
    cell = struct(*parse_cell_fields("line"), is_cell_line("line").alias("readable"))
    # Use a generator so each line is parsed once rather than once per downstream filter.
    parsed = joined.select("*", inline(array(cell)))
    in_bounds = f"coalesce(if(tag = {TAG_A}, i < m AND j < n, i < n AND j < p), false)"
    problem = (
        when(isnull("tag"), "untagged")
        .when(~(col("readable") & is_finite("v")), "malformed")
        .when(isnull("listed"), "unlisted")
        .when(~expr(HAS_SHAPE), "bad_shape")
        .when(~expr(in_bounds), "outside")
    )
    return parsed.withColumn("problem", problem).drop("listed", "readable")


def select_accepted(classified: DataFrame) -> DataFrame:
    """Return the valid cells with their pair columns, without deduplicating."""
    return classified.filter("problem IS NULL").drop("line", "problem")


def select_rejected(classified: DataFrame) -> DataFrame:
    """Return ``(pair_id, line, reason)`` for each rejected line."""
    return classified.filter("problem IS NOT NULL").selectExpr(
        "pair_id", "line", "problem reason"
    )


def parse_valid_cells(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Parse raw lines into cells, skipping any line that is not a valid cell."""
    # The shape filter is pushed down, so lines of pairs without a valid shape are never parsed.
    return select_accepted(classify_lines(lines, pairs).filter(HAS_SHAPE))


def parse_cells_unchecked(lines: DataFrame, valid_pairs: DataFrame) -> DataFrame:
    """Like ``parse_valid_cells``, but unchecked, for pairs that passed ``validate_pairs``."""
    joined = attach(lines, valid_pairs, ["pair_id"])
    return joined.select(*valid_pairs.columns, *parse_cell_fields("line")).filter(
        "tag IS NOT NULL"
    )


def materialize_classified_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Materialize ``classify_lines`` output for reuse. Only rejected lines keep their raw text."""
    classified = classify_lines(lines, pairs.select("pair_id", "m", "n", "p"))
    return materialize(
        classified.withColumn("line", expr("if(problem IS NULL, NULL, line)"))
    )


def validate_pairs(
    lines: DataFrame, pairs: DataFrame, with_grid: bool = False
) -> DataFrame:
    """Return ``pairs`` with their ``density_aggregates`` and a rejection ``reason``, if any.

    Untagged lines are ignored. One malformed or out-of-bounds cell fails its pair, as dropping it
    would silently corrupt the product. ``n_bad_lines`` counts these and ``example`` shows one.
    """
    is_invalid = "problem IN ('malformed', 'outside')"
    pair_stats = (
        classify_lines(lines, pairs)
        .groupBy(
            "pair_id", "problem", expr(f"if({is_invalid}, line, NULL) AS bad_line")
        )
        .agg(count("*").alias("copies"), *density_aggregates("problem IS NULL"))
        .groupBy("pair_id")
        .agg(
            *[F.max(name).alias(name) for name in ("a_lines", "b_lines", "depth")],
            expr(f"sum(if({is_invalid}, copies, 0)) AS n_bad_lines"),
            expr("min(bad_line) AS example"),
            expr("min_by(problem, bad_line) AS reason"),
        )
    )
    reason = when(~expr(HAS_SHAPE), "bad_shape")
    if with_grid:
        reason = reason.when(~expr(HAS_GRID), "bad_grid")
    return (
        pairs.join(pair_stats, "pair_id", "left")
        .fillna(0, ["a_lines", "b_lines", "n_bad_lines"])
        .withColumn("reason", reason.otherwise(col("reason")))
    )


def audit_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each pair's dropped, malformed, out-of-bounds, duplicate and missing cells.

    ``status`` is one of ``unlisted``, ``bad_shape``, ``bad_lines``, ``irregular`` (duplicate or
    missing cells) or ``dense``. Shape-dependent counts are null for pairs without a valid shape.
    """
    cell_key = [
        expr(f"if(problem IS NULL, {name}, NULL) AS {name}")
        for name in ("tag", "i", "j")
    ]
    counts = (
        classify_lines(lines, pairs)
        .groupBy("pair_id", "problem", *cell_key)
        .agg(count("*").alias("copies"))
        .groupBy("pair_id")
        .agg(
            expr("sum(copies) AS n_lines"),
            expr("sum(copies) FILTER (WHERE problem = 'untagged') AS n_dropped"),
            expr("sum(copies) FILTER (WHERE problem = 'malformed') AS n_malformed"),
            expr("sum(copies) FILTER (WHERE problem = 'outside') AS outside"),
            expr("sum(copies - 1) FILTER (WHERE problem IS NULL) AS repeated"),
            expr("count_if(problem IS NULL) AS cells"),
        )
    )
    n_missing = "try_add(try_multiply(m, n), try_multiply(n, p)) - cells"
    status = f"""CASE WHEN listed IS NULL THEN 'unlisted'
                      WHEN NOT {HAS_SHAPE} THEN 'bad_shape'
                      WHEN n_malformed + outside > 0 THEN 'bad_lines'
                      WHEN repeated = 0 AND {n_missing} = 0 THEN 'dense'
                      ELSE 'irregular' END"""
    return (
        counts.join(pairs.withColumn("listed", lit(True)), "pair_id", "full")
        .fillna(0, counts.columns[1:])
        .selectExpr(
            "pair_id",
            "n_lines",
            "n_dropped",
            "n_malformed",
            f"if({HAS_SHAPE}, outside, NULL) AS n_outside",
            f"if({HAS_SHAPE}, repeated, NULL) AS n_repeated",
            f"if({HAS_SHAPE}, {n_missing}, NULL) AS n_missing",
            f"{status} AS status",
        )
    )
