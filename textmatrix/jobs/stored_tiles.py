"""Tiled matrix multiplication with persisted operands and results, so long jobs can resume."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from textmatrix.cluster.filesystem import require_absent
from textmatrix.cluster.scratch import materialize, write_table
from textmatrix.functions.arrow import iter_rows
from textmatrix.functions.matrix_text import TAG_A
from textmatrix.functions.numeric import ceil_div
from textmatrix.operators.matrix import products, tiles
from textmatrix.operators.matrix.kernels import PART_CELLS, TILE
from textmatrix.operators.matrix.tiles import TILE_KEY
from textmatrix.sources.store import Store, Table

TILES = Table(
    "tiles",
    "pair_id long, m long, n long, p long, h long, w long, tile_row long, tile_col long, "
    "height long, width long, cells array<double>",
)
# Limits the work lost to an interruption to a few minutes per core.
MULTIPLICATIONS_PER_CORE_AND_COMMIT = 2e11
# Small tiles are computed in groups of at most this many cells, a quarter of the per-task limit.
GROUP_CELLS = 512 * 512
# Pairs with a large inner dimension get smaller groups, because one task sums all lanes of a group.
MULTIPLICATIONS_PER_GROUP = 2**33
# Groups are hash-partitioned across commits, so each commit needs several to avoid skew.
MIN_GROUPS_PER_COMMIT = 8

_GROUP_KEY = ["pair_id", "tile_row div group_rows", "tile_col div group_cols"]


def store_bands(cells: DataFrame, output_path: str) -> DataFrame:
    """Split operands into bands by each pair's grid, write one row per cell and return the table."""
    require_absent(cells.sparkSession, output_path)
    bands = tiles.merge_duplicate_cells(
        tiles.assign_bands(tiles.with_grid_tile_sizes(cells))
    )
    return write_table(bands.sortWithinPartitions(*tiles.BAND_CELL), output_path)


def compute_missing_tiles(
    store: Store, bands: DataFrame, pairs: DataFrame, commits: int | None = None
) -> None:
    """Compute and commit the product tiles of ``pairs`` that are not yet in the store.

    Tiles are committed in batches. By default, the number of commits scales with the number of
    multiplications. Rerunning after an interruption computes only the missing tiles. A tile too
    large for one task is computed in parts, which are merged only to build its output row. Small
    adjacent tiles are computed and committed as a group, with a single copy of their shared bands.
    """
    shapes = tiles.with_grid_tile_sizes(pairs)
    all_tiles = tiles.list_tiles(shapes)
    missing = materialize(
        all_tiles.join(store.read(TILES).select(*TILE_KEY), TILE_KEY, "anti")
    )
    n_missing, total_work, max_tile_cells, max_side, max_n = missing.selectExpr(
        "count(*)",
        "sum(double(h) * w * n)",
        "max(h * w)",
        "max(greatest(h, w))",
        "max(n)",
    ).first()
    if not n_missing:
        return
    if commits is None:
        cores = store.spark.sparkContext.defaultParallelism
        commits = min(
            n_missing, 1 + int(total_work / cores / MULTIPLICATIONS_PER_CORE_AND_COMMIT)
        )
    group_work = _max_group_work(store, missing, total_work, commits)
    bands, shapes, missing = (
        _with_group_size(df, group_work) for df in (bands, shapes, missing)
    )
    blocks = tiles.pack_bands(
        _group_bands(_split_bands(bands)), _grouped(_split_geometry(shapes))
    )
    if commits > 1:
        blocks = materialize(tiles.compact_blocks(blocks), row_values=PART_CELLS)
    for batch_id in range(commits):
        in_batch = pmod(xxhash64(*map(F.expr, _GROUP_KEY)), lit(commits)) == batch_id
        parts = _split_tiles(missing.filter(in_batch))
        groups = _group_tiles(parts)
        paired = tiles.pair_bands(blocks)
        if commits > 1 or store.version():
            paired = paired.join(groups.select(*TILE_KEY), TILE_KEY, "semi")
        computed = tiles.multiply_tiles(paired, max_n, wanted=groups)
        if max_side > products.MAX_TILE_SIDE:
            with_offsets = computed.join(
                parts.select(*TILE_KEY, "whole", "top", "left"), TILE_KEY
            )
            computed = with_offsets.groupBy("whole").applyInArrow(
                _merge_tile_parts, TILES.schema
            )
        with store.commit("tiles", store.version()) as commit:
            commit.write(TILES, computed, row_values=max_tile_cells)


def read_stored_product(store: Store) -> DataFrame:
    """Return the committed tiles as ``(pair_id, i, j, v)`` cells."""
    return tiles.flatten_tiles(store.read(TILES))


def _max_group_work(
    store: Store, missing: DataFrame, total_work: float, commits: int
) -> float:
    """Return the multiplication limit per group, or 0 if a group would include a stored tile."""
    max_work = MULTIPLICATIONS_PER_GROUP
    if commits > 1:
        max_work = min(max_work, total_work / commits / MIN_GROUPS_PER_COMMIT)
    if not store.version():
        return max_work
    stored_groups, missing_groups = (
        _with_group_size(tiles_df, max_work).selectExpr(*_GROUP_KEY)
        for tiles_df in (store.read(TILES), missing)
    )
    return max_work if stored_groups.intersect(missing_groups).isEmpty() else 0


def _with_group_size(df: DataFrame, max_work: float) -> DataFrame:
    """Add ``group_rows`` and ``group_cols``, the dimensions in tiles of a roughly square group."""
    cells = least(lit(min(GROUP_CELLS, products.MAX_TILE_SIDE**2)), max_work / col("n"))

    def n_tiles(side: str, other: str) -> Column:
        return greatest(floor(cells / greatest(other, sqrt(cells)) / col(side)), lit(1))

    return df.withColumns(
        {"group_rows": n_tiles("h", "w"), "group_cols": n_tiles("w", "h")}
    )


def _grouped(df: DataFrame) -> DataFrame:
    """Scale the tile dimensions so each group is computed as one tile and split afterwards."""
    sides = {
        "h": "h * group_rows",
        "w": "w * group_cols",
        "split_h": "h",
        "split_w": "w",
    }
    return df.withColumns({name: F.expr(side) for name, side in sides.items()})


def _group_bands(bands: DataFrame) -> DataFrame:
    size = f"if(tag = {TAG_A}, group_rows, group_cols)"
    side = f"if(tag = {TAG_A}, h, w)"
    band = f"band div {size}"
    local_idx = f"band % {size} * {side} + local_idx"
    return _grouped(
        bands.withColumns({"band": F.expr(band), "local_idx": F.expr(local_idx)})
    )


def _group_tiles(tiles_df: DataFrame) -> DataFrame:
    """Return one row per tile group in ``tiles_df``."""
    first_tiles = tiles_df.filter(
        "tile_row % group_rows = 0 AND tile_col % group_cols = 0"
    )
    return _grouped(first_tiles).withColumns(
        dict(zip(TILE_KEY, map(F.expr, _GROUP_KEY)))
    )


def _split_geometry(df: DataFrame) -> DataFrame:
    """Resize the grid so each tile has ``down`` by ``across`` parts, padding split dimensions."""
    for length, side, splits in (("m", "h", "down"), ("p", "w", "across")):
        df = df.withColumn(splits, ceil_div(side, str(products.MAX_TILE_SIDE)))
        padded = ceil_div(length, side) * col(splits) * ceil_div(side, splits)
        total_length = when(col(splits) > 1, padded).otherwise(col(length))
        df = df.withColumns({length: total_length, side: ceil_div(side, splits)})
    return df


def _split_bands(bands: DataFrame) -> DataFrame:
    splits = f"if(tag = {TAG_A}, down, across)"
    side = f"if(tag = {TAG_A}, h, w)"
    band = f"band * {splits} + local_idx div {side}"
    local_idx = f"local_idx % {side}"
    return _split_geometry(bands).withColumns(
        {"band": F.expr(band), "local_idx": F.expr(local_idx)}
    )


def _split_tiles(tiles_df: DataFrame) -> DataFrame:
    """Explode tiles into parts, each with its parent tile ``whole`` and ``top``/``left`` offsets."""
    position_exprs = {
        "tile_row": "tile_row * down + part div across",
        "tile_col": "tile_col * across + part % across",
        "top": "part div across * h",
        "left": "part % across * w",
    }
    return (
        _split_geometry(tiles_df.withColumn("whole", struct(*TILE)))
        .withColumn("part", F.expr("explode(sequence(0L, down * across - 1))"))
        .withColumns({name: F.expr(expr) for name, expr in position_exprs.items()})
    )


def _merge_tile_parts(parts: pa.Table) -> pa.Table:
    tile = parts["whole"][0].as_py()
    height = min(tile["h"], tile["m"] - tile["tile_row"] * tile["h"])
    width = min(tile["w"], tile["p"] - tile["tile_col"] * tile["w"])
    cells = np.zeros((height, width))
    for part in iter_rows(parts.to_batches()):
        target = cells[part["top"] :, part["left"] :][: part["height"], : part["width"]]
        target[:] = part["cells"].reshape(-1, part["width"])[
            : len(target), : target.shape[1]
        ]
    merged_tile = {**tile, "height": height, "width": width, "cells": cells.ravel()}
    return pa.Table.from_pylist([merged_tile])
