"""Batched multiplication of matrix pairs with declared shapes.

``cells`` has columns ``(pair_id, m, n, p, tag, i, j, v)`` with in-bounds indices, as returned by
``parse_valid_cells``; duplicate cells are allowed. Results are ``(pair_id, i, j, v)``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, greatest, least, lit

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import materialize, ensure_materialized
from textmatrix.functions.matrix_text import TAG_A, TAG_B
from textmatrix.functions.numeric import ceil_div, uniform_hash
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix import tiles
from textmatrix.operators.matrix.cells import (
    as_pair,
    density_aggregates,
    inner_index,
    operand,
    outer_index,
    split_operands,
)
from textmatrix.operators.matrix.kernels import (
    STANDARD_ARITHMETIC,
    Arithmetic,
    add_sorted_terms,
)
from textmatrix.operators.matrix.sparse import join_inner_index, sparse_product
from textmatrix.operators.ordering import with_row_number

SHAPE = ["pair_id", "m", "n", "p"]
# Smaller tiles only increase operand replication; larger ones do not fit comfortably in a task.
MIN_TILE_SIDE, MAX_TILE_SIDE = 128, 1024
DEFAULT_GRID = 4
# Blocks replicated to more tiles than this have their fragments compacted first.
MAX_COPIES_OF_PARTS = 8
# Cost of one joined term, expressed in dense multiplications and in dense tile cells.
MULTIPLICATIONS_PER_TERM = 1024
TILE_CELLS_PER_TERM = 4
# Below this many terms, a join is faster than reindexing the pair for tiling.
MIN_TILED_TERMS = 1 << 17
# In single precision each tile runs in one task, so tiles shrink to about this much work.
MULTIPLICATIONS_PER_SERIAL_TILE = 1 << 22

_TILE_COST = (
    f"double(m) * p * (depth / {MULTIPLICATIONS_PER_TERM} + 1 / {TILE_CELLS_PER_TERM})"
)
# True for multi-tile pairs that are cheaper to join than to tile, assuming uniform density.
_LOOKS_SPARSE = f"""coalesce(
    greatest(m, p) > {MIN_TILE_SIDE} AND double(a_lines) * b_lines / depth < {_TILE_COST}, false)"""


def multiply(
    cells: DataFrame,
    arithmetic: Arithmetic = STANDARD_ARITHMETIC,
    fills: DataFrame | None = None,
) -> DataFrame:
    """Multiply each pair, returning the product cells that have at least one term.

    The cheaper strategy is chosen per pair. Small or dense pairs are tiled. Other pairs use a join
    only if their term count makes it cheaper than tiling their non-empty rows and columns.
    With ``missing_as_one`` every pair is treated as dense, and a cell is in the result if its row
    of A or its column of B is non-empty.

    ``fills`` optionally provides each pair's shape and precomputed ``density_aggregates``.
    """
    fills = ensure_materialized(
        cells.groupBy(*SHAPE).agg(*density_aggregates()) if fills is None else fills
    )
    sparse_pairs = fills.filter(_LOOKS_SPARSE)
    dense_pairs = fills.filter(f"NOT {_LOOKS_SPARSE}")
    if arithmetic.missing_as_one or sparse_pairs.isEmpty():
        return _multiply_tiled(cells, fills, arithmetic)
    sparse_cells, dense_cells = (
        attach(cells, pairs.select("pair_id"), ["pair_id"], "semi")
        for pairs in (sparse_pairs, dense_pairs)
    )
    adaptive_product = _multiply_adaptive(sparse_cells, sparse_pairs, arithmetic)
    return _multiply_tiled(dense_cells, dense_pairs, arithmetic).union(adaptive_product)


def multiply_dense(
    cells: DataFrame,
    pairs: DataFrame,
    arithmetic: Arithmetic = STANDARD_ARITHMETIC,
    use_grid: bool = False,
) -> DataFrame:
    """Return all m * p product cells for each of the valid ``pairs``, including zeros.

    With ``use_grid``, the ``grid_k`` and ``grid_l`` columns of both inputs set the tile size,
    subject to this module's tile size limits. The grid does not affect the result.
    """
    return _multiply_tiled(cells, pairs, arithmetic, in_full=True, use_grid=use_grid)


def matrix_power(cells: DataFrame, pairs: DataFrame, exponent: int) -> DataFrame:
    """Return all cells of A raised to ``exponent``, for pairs where A is square.

    Exponentiation by squaring takes about log2(exponent) products, each feeding the next directly.
    """
    if exponent < 2:
        raise ValueError(f"exponent must be at least 2, not {exponent}")
    shapes = pairs.filter("m = n").selectExpr("pair_id", "m", "n", "m AS p")
    base = operand(cells, TAG_A).filter("m = n").withColumn("p", col("m"))
    base = power = base.select(*SHAPE, "i", "j", "v")

    def multiply_pair(pair: DataFrame) -> DataFrame:
        return _multiply_tiled(
            pair.filter("v != 0"), shapes, STANDARD_ARITHMETIC, in_full=True, keep=SHAPE
        )

    for bit in f"{exponent:b}"[1:]:
        power = multiply_pair(power.withColumn("tag", explode(lit([TAG_A, TAG_B]))))
        if bit == "1":
            power = multiply_pair(as_pair(power, base))
    return power.select("pair_id", "i", "j", "v")


def approximate_product(
    cells: DataFrame,
    pairs: DataFrame,
    error: float = 0.1,
    failure_prob: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``multiply_dense`` by importance sampling of the inner indices.

    Each index is sampled with probability proportional to the product of the norms of its column
    of A and row of B (Drineas, Kannan and Mahoney, 2006). With probability at least
    ``1 - failure_prob``, a pair's Frobenius error is at most ``error * ||A|| * ||B||``. Pairs whose
    inner dimension does not exceed the sample size are computed exactly.
    """
    sample_size = math.ceil(((1 + math.sqrt(-2 * math.log(failure_prob))) / error) ** 2)
    needs_sampling = col("n") > sample_size
    if pairs.filter(needs_sampling).isEmpty():
        return multiply_dense(cells, pairs)

    cell_keys = [*SHAPE, "tag", "i", "j"]
    merged = materialize(
        sum_by_key(cells.filter(needs_sampling), cell_keys, "v").withColumn(
            "t", inner_index()
        )
    )
    norms = [f"sqrt(sum(if(tag = {tag}, v * v, 0)))" for tag in (TAG_A, TAG_B)]
    weights = merged.groupBy("pair_id", "t").agg(
        expr(" * ".join(norms)).alias("weight")
    )
    weights = materialize(weights.filter("weight > 0"))
    totals = weights.groupBy("pair_id").agg(F.sum("weight").alias("total"))
    sampled_indices = (
        attach(weights, totals, ["pair_id"])
        .selectExpr(
            "pair_id", "t", f"least(1, {sample_size} * weight / total) AS chance"
        )
        .filter(uniform_hash(lit(seed), "pair_id", "t") < col("chance"))
    )
    sampled_cells = attach(merged, sampled_indices, ["pair_id", "t"]).selectExpr(
        *cell_keys, f"if(tag = {TAG_A}, v / chance, v) AS v"
    )
    return multiply_dense(
        cells.filter(~needs_sampling).select(*cell_keys, "v").union(sampled_cells),
        pairs,
    )


def _with_tile_sizes(
    df: DataFrame, arithmetic: Arithmetic, use_grid: bool = False
) -> DataFrame:
    # Each split replicates the operands, so use only enough splits to saturate the cluster.
    max_splits = math.ceil(math.sqrt(2 * get_shuffle_partitions(df.sparkSession)))
    serial_tile_size = expr(
        f"ceil(sqrt({MULTIPLICATIONS_PER_SERIAL_TILE} / greatest(n, 1)))"
    )

    def get_tile_size(dim_col: str, grid_col: str) -> Column:
        requested_size = ceil_div(dim_col, grid_col if use_grid else str(DEFAULT_GRID))
        clamped_size = least(
            greatest(requested_size, lit(MIN_TILE_SIDE)), lit(MAX_TILE_SIDE)
        )
        if not arithmetic.single_precision:
            return clamped_size
        return least(
            clamped_size, greatest(serial_tile_size, ceil_div(dim_col, str(max_splits)))
        )

    return df.withColumns(
        {"h": get_tile_size("m", "grid_k"), "w": get_tile_size("p", "grid_l")}
    )


def _multiply_tiled(
    cells: DataFrame,
    pairs: DataFrame,
    arithmetic: Arithmetic,
    in_full: bool = False,
    use_grid: bool = False,
    keep: Sequence[str] = ("pair_id",),
) -> DataFrame:
    """Multiply by tiling, returning cells with at least one term, or all cells if ``in_full``."""
    shapes = ensure_materialized(_with_tile_sizes(pairs, arithmetic, use_grid))
    bands = tiles.assign_bands(_with_tile_sizes(cells, arithmetic, use_grid))
    blocks = tiles.pack_bands(bands, shapes, arithmetic)
    shape_stats = shapes.selectExpr(
        "max(greatest(m / h, p / w)) AS copies", "max(n) AS n"
    )
    max_replication, max_inner_dim = shape_stats.fillna(0).first()
    if max_replication > MAX_COPIES_OF_PARTS:
        blocks = tiles.compact_blocks(blocks, arithmetic)
    required_tiles = tiles.list_tiles(shapes) if in_full else None
    product_tiles = tiles.multiply_tiles(
        tiles.pair_bands(blocks), max_inner_dim, arithmetic, required_tiles
    )
    product = tiles.flatten_tiles(product_tiles, keep)
    return (
        product.withColumn("v", expr("float(v)"))
        if arithmetic.single_precision
        else product
    )


def _multiply_adaptive(
    cells: DataFrame, pairs: DataFrame, arithmetic: Arithmetic
) -> DataFrame:
    """Use a join for pairs with scattered cells, and tiling for pairs with clustered cells.

    Clusters covering less than a quarter of the output shape are first reindexed to remove empty
    rows and columns.
    """
    cells = materialize(sum_by_key(cells, ["pair_id", "tag", "i", "j"], "v"))
    is_clustered = f"n_terms >= greatest({_TILE_COST}, {MIN_TILED_TERMS})"
    clustered_pairs = materialize(_compute_effective_shapes(cells).filter(is_clustered))
    if not clustered_pairs.count():
        return _by_join(cells, arithmetic)
    product = _by_join(attach(cells, clustered_pairs, ["pair_id"], "anti"), arithmetic)
    occupied_areas = clustered_pairs.selectExpr("pair_id", "double(m) * p AS occupied")
    dense_pairs = attach(pairs.select(*SHAPE), occupied_areas, ["pair_id"]).filter(
        "occupied >= m / 4 * p"
    )
    if (dense_pairs := materialize(dense_pairs.drop("occupied"))).count():
        product = product.union(
            _multiply_tiled(
                attach(cells, dense_pairs, ["pair_id"]), dense_pairs, arithmetic
            )
        )
    if (
        pairs_to_compact := materialize(
            attach(clustered_pairs, dense_pairs, ["pair_id"], "anti")
        )
    ).count():
        product = product.union(
            _multiply_compacted(cells, pairs_to_compact, arithmetic)
        )
    return product


def _compute_effective_shapes(cells: DataFrame) -> DataFrame:
    """Compute each pair's ``n_terms`` and its effective rows ``m``, columns ``p`` and ``depth``."""
    index = explode(create_map(lit(True), inner_index(), lit(False), outer_index()))
    return (
        cells.select("pair_id", "tag", index.alias("is_inner", "idx"))
        .groupBy("pair_id", "is_inner", "idx")
        .agg(
            expr(f"count_if(tag = {TAG_A}) AS a"), expr(f"count_if(tag = {TAG_B}) AS b")
        )
        .groupBy("pair_id")
        .agg(
            expr("count_if(NOT is_inner AND a > 0) AS m"),
            expr("max(if(is_inner, idx, 0)) + 1 AS n"),
            expr("count_if(NOT is_inner AND b > 0) AS p"),
            expr("count_if(is_inner AND a > 0 AND b > 0) AS depth"),
            expr("sum(if(is_inner, double(a) * b, 0)) AS n_terms"),
        )
    )


def _multiply_compacted(
    cells: DataFrame, shapes: DataFrame, arithmetic: Arithmetic
) -> DataFrame:
    """Reindex the non-empty rows of A and columns of B from 0, multiply, and restore the indices."""
    operand_keys = ["pair_id", "tag"]
    cells = materialize(
        attach(cells, shapes, ["pair_id"]).withColumn("idx", outer_index())
    )
    ranked = materialize(
        with_row_number(
            cells.select(*operand_keys, "idx").distinct(), [*operand_keys, "idx"]
        )
    )
    offsets = ranked.groupBy(*operand_keys).agg(F.min("pos").alias("start"))
    index_map = materialize(
        attach(ranked, offsets, operand_keys).selectExpr(
            *operand_keys, "idx", "pos - start place"
        )
    )
    reindexed = attach(cells, index_map, [*operand_keys, "idx"]).selectExpr(
        *SHAPE,
        "tag",
        f"if(tag = {TAG_A}, place, i) i",
        f"if(tag = {TAG_A}, j, place) j",
        "v",
    )
    product = _multiply_tiled(reindexed, shapes, arithmetic)
    for index_col, axis_map in zip("ij", split_operands(index_map)):
        product = attach(
            product,
            axis_map.withColumnRenamed("place", index_col),
            ["pair_id", index_col],
        )
        product = product.withColumn(index_col, col("idx")).drop("idx")
    return product.select("pair_id", "i", "j", "v")


def _by_join(cells: DataFrame, arithmetic: Arithmetic) -> DataFrame:
    a, b = split_operands(cells)
    if not arithmetic.single_precision:
        return sparse_product(a, b, by=["pair_id"])
    cell_keys = ["pair_id", "i", "j"]
    return (
        join_inner_index(a, b, by=["pair_id"])
        .selectExpr(*cell_keys, "t", "float(av) * float(bv) AS v")
        .repartition(*cell_keys)
        .sortWithinPartitions(*cell_keys, "t")
        .drop("t")
        .mapInArrow(add_sorted_terms, "pair_id long, i long, j long, v float")
    )
