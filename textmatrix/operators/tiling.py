"""Tiled joins on the ``list`` key that split skewed groups into tiles of bounded size."""

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from textmatrix.cluster.partitioning import get_shuffle_partitions
from textmatrix.cluster.scratch import materialize_in_stages, materialize
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach

TILE_KEY = ["list", "tile_row", "tile_column"]
# Disk budget for one batch of replicated rows: the larger of these multiples of the total input
# load and of ``max_load``, respectively.
WAVE_COPIES, MIN_WAVE_SIDES = 3, 64


class TiledJoinResult(NamedTuple):
    """The output ``rows`` of all tiles and the number of matching input row pairs, ``n_pairs``."""

    rows: DataFrame
    n_pairs: float


def cogroup_by_tile(
    left_df: DataFrame,
    right_df: DataFrame,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    max_load: int,
) -> TiledJoinResult:
    """Apply ``tile_func(left, right)`` per tile, covering each row pair with the same ``list`` once.

    The inputs and the two Arrow tables have the same columns as the inputs and outputs of
    ``assign_tiles``. Replication can grow quadratically with group size, so tiles are processed
    in batches, each of which rereads the inputs.
    """

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return tile_func(left, right) if left and right else pa.table({})

    def process_batch(batch_filter: Column) -> DataFrame:
        n_partitions = get_shuffle_partitions(spark)
        left, right = (
            df.filter(batch_filter)
            .repartition(n_partitions, *TILE_KEY)
            .groupBy(*TILE_KEY)
            for df in tiled_dfs
        )
        return left.cogroup(right).applyInArrow(process_tile, schema)

    spark = left_df.sparkSession
    grids, n_pairs = _plan_tile_grids(left_df, right_df, max_load)
    tiled_dfs = _replicate_to_tiles(left_df, right_df, grids)
    loads = grids.selectExpr("sum(l + r)", "sum(l * tile_columns + r * tile_rows)")
    input_load, replicated_load = (total or 0 for total in loads.first())
    n_batches = math.ceil(
        replicated_load / max(WAVE_COPIES * input_load, MIN_WAVE_SIDES * max_load)
    )
    rows = (
        materialize_in_stages(spark, process_batch, n_batches, *TILE_KEY)
        if n_batches > 1
        else process_batch(lit(True))
    )
    return TiledJoinResult(rows, n_pairs)


def assign_tiles(
    left_df: DataFrame, right_df: DataFrame, max_load: int
) -> tuple[DataFrame, DataFrame, float]:
    """Return both inputs replicated to their tiles (``TILE_KEY``) and the matching pair count.

    Each row must have a positive ``load``. Each side of a tile gets a total load of roughly
    ``max_load`` at most. A ``list`` group that exceeds this on either side is split into a grid
    of tiles by row hash. Both inputs are read twice.
    """
    grids, n_pairs = _plan_tile_grids(left_df, right_df, max_load)
    return *_replicate_to_tiles(left_df, right_df, grids), n_pairs


def _plan_tile_grids(
    left_df: DataFrame, right_df: DataFrame, max_load: int
) -> tuple[DataFrame, float]:
    """Return the loads ``l`` and ``r`` and grid shape per join key, and the matching pair count."""
    row_loads = left_df.selectExpr(
        "list", "1D n_left", "0D n_right", "load l", "0D r"
    ).union(right_df.selectExpr("list", "0D", "1D", "0D", "load"))
    loads = materialize(sum_by_key(row_loads, ["list"]).filter("l > 0 AND r > 0"))
    n_pairs, total_cost = loads.selectExpr(
        "sum(n_left * n_right)", "sum(l * r)"
    ).first()
    tile_size = min(
        max_load,
        math.ceil(
            math.sqrt((total_cost or 1) / get_shuffle_partitions(loads.sparkSession))
        ),
    )
    grids = loads.selectExpr(
        "list",
        "l",
        "r",
        f"ceil(l / {tile_size}) AS tile_rows",
        f"ceil(r / {tile_size}) AS tile_columns",
    )
    return grids, n_pairs or 0


def _replicate_to_tiles(
    left_df: DataFrame, right_df: DataFrame, grids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    grids = grids.drop("l", "r")

    def replicate(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        tile_coords = {
            hash_axis: pmod(xxhash64(*df.columns), f"{hash_axis}s"),
            replication_axis: expr(f"explode(sequence(0L, {replication_axis}s - 1))"),
        }
        df = (
            attach(df, grids, ["list"])
            .withColumns(tile_coords)
            .drop("tile_rows", "tile_columns")
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        return df.toDF(*df.columns)

    return replicate(left_df, *TILE_KEY[1:]), replicate(
        right_df, *reversed(TILE_KEY[1:])
    )
