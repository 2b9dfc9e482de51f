"""Stages of tiled matrix multiplication, batched over many matrix pairs.

The output is partitioned into tiles of ``h`` rows and ``w`` columns. A tile needs one row band of
A and one column band of B, so an input cell is replicated once per tile in its band rather than
once per output cell. Cells are packed into blocks for the shuffle and multiplied with NumPy.

Every stage passes along the pair's geometry columns ``(pair_id, m, n, p, h, w)``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from textmatrix.cluster.partitioning import fits_broadcast, get_shuffle_partitions
from textmatrix.cluster.scratch import materialize, ensure_materialized
from textmatrix.functions.matrix_text import TAG_A
from textmatrix.functions.numeric import ceil_div
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.matrix import kernels
from textmatrix.operators.matrix.cells import inner_index, split_operands
from textmatrix.operators.matrix.kernels import (
    BLOCK_KEY,
    GEOMETRY_COLUMNS,
    SLAB,
    STANDARD_ARITHMETIC,
    TILE,
    Arithmetic,
)
from textmatrix.operators.matrix.sparse import term_products
from textmatrix.operators.ordering import in_bounded_ranges
from textmatrix.operators.ranges import expand_range

# Slabs (slices of the inner dimension) are assigned round-robin to lanes (salt buckets), this many
# at a time. A tile's lanes run independently, so one pair with a large n can use the whole cluster.
SLABS_PER_TURN = 8
MAX_LANES = 1024

TILE_KEY = ["pair_id", "tile_row", "tile_col"]
BAND_CELL = [*GEOMETRY_COLUMNS, "tag", "band", "local_idx", "t"]
_BLOCK_SCHEMA = "tag int, band long, slab long, places binary, values binary"
_TILE_SCHEMA = "height long, width long, cells array<double>, reached array<boolean>"


def with_grid_tile_sizes(df: DataFrame) -> DataFrame:
    """Add the tile height ``h`` and width ``w`` for a ``grid_k`` by ``grid_l`` output grid."""
    return df.withColumns({"h": ceil_div("m", "grid_k"), "w": ceil_div("p", "grid_l")})


def list_tiles(shapes: DataFrame) -> DataFrame:
    """Return ``(*geometry, tile_row, tile_col)`` for each tile that starts within the output."""
    grids = shapes.select(*GEOMETRY_COLUMNS, ceil_div("p", "w").alias("across"))
    return expand_range(grids, ceil_div("m", "h") * col("across"), "place").selectExpr(
        *GEOMETRY_COLUMNS, "place div across AS tile_row", "place % across AS tile_col"
    )


def assign_bands(cells: DataFrame) -> DataFrame:
    """Return ``(*geometry, tag, band, local_idx, t, v)``, banding A by row and B by column."""
    return cells.select(
        *GEOMETRY_COLUMNS,
        "tag",
        expr(f"if(tag = {TAG_A}, i div h, j div w) AS band"),
        expr(f"if(tag = {TAG_A}, i % h, j % w) AS local_idx"),
        inner_index().alias("t"),
        "v",
    )


def merge_duplicate_cells(bands: DataFrame) -> DataFrame:
    """Sum the values of duplicate banded cells, using partitions of bounded size."""
    partitioned = in_bounded_ranges(bands.select(*BAND_CELL, "v"), BAND_CELL)
    return sum_by_key(partitioned, BAND_CELL, "v")


def pack_bands(
    bands: DataFrame, shapes: DataFrame, arithmetic: Arithmetic = STANDARD_ARITHMETIC
) -> DataFrame:
    """Pack the banded cells of the pairs in ``shapes`` into blocks, without shuffling the cells.

    Each task packs its own cells into rows of bounded size, so a block may have many fragments.
    """
    slab_depth = f"least({SLAB}, n - t + t % {SLAB})"
    cells = bands.selectExpr(
        "pair_id",
        "tag",
        "band",
        f"t div {SLAB} AS slab",
        f"int(local_idx * {slab_depth} + t % {SLAB}) AS place",
        "double(v) AS v",
    )
    blocks = cells.mapInArrow(
        _task(kernels.pack_blocks, arithmetic), f"pair_id long, {_BLOCK_SCHEMA}"
    )
    # If the geometry is too large to broadcast, use a sort-merge join. AQE splits skewed pairs by
    # byte size, which reflects their cost here.
    geometry = ensure_materialized(shapes.select(*GEOMETRY_COLUMNS))
    join_hint = "broadcast" if fits_broadcast(geometry) else "merge"
    return blocks.join(geometry.hint(join_hint), "pair_id")


def compact_blocks(
    blocks: DataFrame, arithmetic: Arithmetic = STANDARD_ARITHMETIC
) -> DataFrame:
    """Merge each block's small fragments. The shuffle pays off ahead of heavy replication."""
    return (
        blocks.repartition(*BLOCK_KEY)
        .sortWithinPartitions(*BLOCK_KEY)
        .mapInArrow(
            _task(kernels.merge_blocks, arithmetic),
            f"{_long_columns_ddl(GEOMETRY_COLUMNS)}, {_BLOCK_SCHEMA}",
        )
    )


def pair_bands(bands: DataFrame) -> DataFrame:
    """Replicate each cell or block to every ``(tile_row, tile_col)`` in its band."""
    is_a = col("tag") == TAG_A
    n_copies = when(is_a, ceil_div("p", "w")).otherwise(ceil_div("m", "h"))
    return _replicate_to_tiles(bands.withColumn("copies", n_copies))


def multiply_tiles(
    blocks: DataFrame,
    longest_n: int,
    arithmetic: Arithmetic = STANDARD_ARITHMETIC,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Multiply paired blocks into ``(*geometry, tile_row, tile_col, height, width, cells)``.

    ``cells`` holds a tile in row-major order, clipped to the output bounds. Tiles in ``wanted``
    are emitted even if they have no input blocks. Without ``wanted``, an extra mask ``reached``
    marks the cells with at least one product term. ``longest_n``, the largest inner dimension of
    any pair, only selects the plan: if every tile has one lane, no second shuffle is needed.

    If ``wanted`` has the columns ``split_h`` and ``split_w``, which must divide ``h`` and ``w``,
    the task that finalizes each tile splits it into subtiles of that size.
    """
    # Rounding depends on summation order, so single precision keeps each tile in one lane.
    single_lane = arithmetic.single_precision or longest_n <= SLAB * SLABS_PER_TURN
    tiles = (_multiply_in_one_lane if single_lane else _multiply_in_lanes)(
        blocks, arithmetic, wanted
    )
    return tiles if wanted is None else tiles.drop("reached")


def flatten_tiles(tiles: DataFrame, keep: Sequence[str] = ("pair_id",)) -> DataFrame:
    """Explode tiles into ``(*keep, i, j, v)`` cells, applying the ``reached`` mask if present."""
    tile_exprs = [*keep, "tile_row * h AS top", "tile_col * w AS side", "width"]
    if "reached" in tiles.columns:
        cells = (
            tiles.selectExpr(
                *tile_exprs, "posexplode(arrays_zip(cells, reached)) AS (place, cell)"
            )
            .filter("cell.reached")
            .withColumn("v", col("cell.cells"))
        )
    else:
        cells = tiles.selectExpr(*tile_exprs, "posexplode(cells) AS (place, v)")
    return cells.selectExpr(
        *keep, "top + place div width AS i", "side + place % width AS j", "v"
    )


def compute_tile_loads(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the input cells and multiplications for each tile in a pair's grid.

    A tile's term count is the product of its two bands' cell counts, summed over the inner index,
    so the terms themselves are never computed.
    """
    cell_key = ["pair_id", "tag", "band", "t", "local_idx"]
    index_counts = materialize(
        in_bounded_ranges(
            assign_bands(with_grid_tile_sizes(cells)).select(*cell_key), cell_key
        )
        .distinct()
        .groupBy("pair_id", "tag", "band", "t")
        .agg(count("*").alias("v"))
    )
    a, b = split_operands(index_counts)
    terms = term_products(
        a.toDF("pair_id", "i", "j", "v"),
        b.toDF("pair_id", "j", "i", "v"),
        by=["pair_id"],
    )
    grids = pairs.select("pair_id", "grid_k", "grid_l")
    band_counts = sum_by_key(index_counts, ["pair_id", "tag", "band"], "v").join(
        grids, "pair_id"
    )
    input_counts = _replicate_to_tiles(
        band_counts.withColumn("copies", expr(f"if(tag = {TAG_A}, grid_l, grid_k)"))
    )
    tiles = expand_range(grids, expr("grid_k * grid_l"), "place")
    loads = (
        input_counts.selectExpr(
            *TILE_KEY, f"if(tag = {TAG_A}, v, 0) AS a", "v - a", "0L"
        )
        .union(terms.selectExpr("pair_id", "i", "j", "0L", "0L", "term"))
        .union(
            tiles.selectExpr(
                "pair_id", "place div grid_l", "place % grid_l", "0L", "0L", "0L"
            )
        )
    )
    metric_cols = ["a_cells", "b_cells", "n_terms"]
    return sum_by_key(loads.toDF(*TILE_KEY, *metric_cols), TILE_KEY, *metric_cols)


def _multiply_in_one_lane(
    blocks: DataFrame, arithmetic: Arithmetic, wanted: DataFrame | None
) -> DataFrame:
    rows = blocks.select(*TILE, "tag", "slab", "places", "values")
    if wanted is not None:
        rows = _add_tile_placeholders(
            rows, wanted, "0 AS tag", f"{kernels.NO_SLAB}L AS slab"
        )
    task = _task(kernels.multiply_blocks_to_tiles, arithmetic)
    return _repartition_by_tile(rows, order=["slab"]).mapInArrow(
        task, f"{_long_columns_ddl(TILE)}, {_TILE_SCHEMA}"
    )


def _multiply_in_lanes(
    blocks: DataFrame, arithmetic: Arithmetic, wanted: DataFrame | None
) -> DataFrame:
    # Each lane emits a partial tile, so cap the lanes at the number of shuffle partitions.
    n_lanes = min(MAX_LANES, get_shuffle_partitions(blocks.sparkSession))
    salted = blocks.withColumn("lane", expr(f"slab div {SLABS_PER_TURN} % {n_lanes}"))
    partials = _repartition_by_tile(salted, "lane", order=["lane", "slab"]).mapInArrow(
        _task(kernels.multiply_blocks, arithmetic),
        f"{_long_columns_ddl(kernels.LANE_KEY)}, covered long, start long, sums binary, reached binary",
    )
    if wanted is not None:
        default_exprs = "0L AS covered", "0L AS start", "X'' AS sums", "X'' AS reached"
        partials = _add_tile_placeholders(
            partials, wanted, f"{kernels.NO_LANE}L AS lane", *default_exprs
        )
    task = _task(kernels.add_partial_tiles, arithmetic)
    sorted_partials = _repartition_by_tile(partials, order=["lane", "start"])
    return sorted_partials.mapInArrow(
        task, f"{_long_columns_ddl(TILE)}, {_TILE_SCHEMA}"
    )


def _add_tile_placeholders(
    rows: DataFrame, wanted: DataFrame, *default_exprs: str
) -> DataFrame:
    """Append a placeholder row for each tile in ``wanted``, including any split sizes."""
    split_cols = [name for name in kernels.SPLIT_COLUMNS if name in wanted.columns]
    return rows.unionByName(
        wanted.selectExpr(*TILE, *default_exprs, *split_cols), allowMissingColumns=True
    )


def _task(kernel: Callable, arithmetic: Arithmetic) -> Callable:
    """Bind ``arithmetic`` to a kernel, preserving the kernel's name for query plans."""
    task = partial(kernel, arithmetic=arithmetic)
    task.__name__ = kernel.__name__
    return task


def _repartition_by_tile(
    rows: DataFrame, lane: str = "0", order: Sequence[str] = ()
) -> DataFrame:
    """Repartition rows by tile and lane, then sort each partition by tile and ``order``.

    A pair's tiles and lanes go to consecutive partitions. Hash partitioning would cause skew,
    giving some tasks several of these large work units and others none.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    work_unit_id = f"({lane} * ceil(m / h) + tile_row) * ceil(p / w) + tile_col"
    partition_id = expr(f"int(pmod(hash(pair_id) + {work_unit_id}, {n_partitions}))")
    return rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        *TILE_KEY, *order
    )


def _replicate_to_tiles(bands: DataFrame) -> DataFrame:
    """Replicate each band of A across its tile row and each band of B across its tile column."""
    replicated = bands.withColumn("copy", expr("explode(sequence(0L, copies - 1))"))
    tile_coords = {
        "tile_row": expr(f"if(tag = {TAG_A}, band, copy)"),
        "tile_col": expr(f"if(tag = {TAG_A}, copy, band)"),
    }
    return replicated.withColumns(tile_coords).drop("band", "copies", "copy")


def _long_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in names)
