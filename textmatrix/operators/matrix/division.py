"""Batched solver for square systems AX = B using tiled QR decomposition.

Orthogonal transformations are applied to pairs of tile rows of [A | B] until A is block upper
triangular, and X is then computed by back substitution. This is numerically stable without
pivoting. Each task holds two tiles and their transformation. A single-tile A needs only the back
substitution step.
"""

import itertools
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from textmatrix.cluster.scratch import IterationScratch, materialize
from textmatrix.functions.arrow import iter_rows, to_batches
from textmatrix.functions.matrix_text import TAG_A
from textmatrix.functions.numeric import ceil_div
from textmatrix.operators.grouping import sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.ranges import expand_range

TILE_SIDE = 512
# Number of random probe columns appended to B. Their solutions estimate the norm of A's inverse.
N_PROBES = 16
# The estimate uses Frobenius norms, so it is roughly 1 to n times the true condition number.
MAX_CONDITION = 2e11

# Tile columns from `size` onwards belong to B. `values` holds a tile's doubles in row-major order.
_TILE_COLUMNS = ["pair_id", "size", "r", "c", "width"]
_TILES_SCHEMA = "pair_id long, size long, r long, c long, width long, values binary"


class SolveResult(NamedTuple):
    """All solution cells ``(pair_id, i, j, v)`` and the unsolved pairs ``(pair_id, reason)``."""

    cells: DataFrame
    unsolved: DataFrame


def solve_pairs(
    cells: DataFrame,
    pairs: DataFrame,
    max_condition: float = MAX_CONDITION,
    side: int = TILE_SIDE,
) -> SolveResult:
    """Solve each of the valid ``pairs`` with a square A, given ``(pair_id, tag, i, j, v)`` cells.

    A pair is reported as unsolved if A has an all-zero row (``empty_row``), or if its estimated
    condition number exceeds ``max_condition`` or X is not finite (``ill_conditioned``). Other
    pairs are unaffected.
    """
    square_pairs = pairs.filter("m = n").select("pair_id", "n", "p")
    cells = attach(cells, square_pairs.select("pair_id"), ["pair_id"], "semi")
    cells = materialize(
        sum_by_key(cells, ["pair_id", "tag", "i", "j"], "v").filter("v != 0")
    )
    a = cells.filter(f"tag = {TAG_A}")
    a_stats = a.groupBy("pair_id").agg(
        expr("count(DISTINCT i) n"), expr("max(abs(v)) scale")
    )
    shapes = materialize(
        square_pairs.join(a_stats.hint("merge"), ["pair_id", "n"]).withColumn(
            "size", ceil_div("n", side)
        )
    )

    tiles = materialize(
        _build_augmented_tiles(attach(cells, shapes, ["pair_id"]), shapes, side),
        side * side,
    )
    n_steps = shapes.selectExpr("max(size)").first()[0] or 1
    solution_tiles = _back_substitute(
        _forward_eliminate(tiles, n_steps, side), n_steps, side
    )
    x = materialize(attach(_tiles_to_cells(solution_tiles, side), shapes, ["pair_id"]))

    norm_terms = attach(a, shapes, ["pair_id"]).selectExpr(
        "pair_id", "pow(v / scale, 2) a", "0D x"
    )
    norm_terms = norm_terms.union(
        x.selectExpr("pair_id", "0D", f"if(j < p, v - v, v * v / {N_PROBES})")
    )
    condition = expr("sqrt(a * x)")
    well_conditioned = materialize(
        sum_by_key(norm_terms, ["pair_id"]).filter(condition < max_condition)
    )
    reason = "if(size IS NULL, 'empty_row', 'ill_conditioned') AS reason"
    return SolveResult(
        attach(
            x.filter("j < p").select("pair_id", "i", "j", "v"),
            well_conditioned,
            ["pair_id"],
            "semi",
        ),
        square_pairs.join(well_conditioned.hint("merge"), "pair_id", "anti")
        .join(shapes.hint("merge"), "pair_id", "left")
        .selectExpr("pair_id", reason),
    )


def _build_augmented_tiles(cells: DataFrame, shapes: DataFrame, side: int) -> DataFrame:
    """Tile [A | B | probes], clipping at the edges and dividing A and B by A's scale."""
    grids = shapes.withColumn("across", col("size") + ceil_div(f"p + {N_PROBES}", side))
    tile_specs = (
        expand_range(grids, expr("size * across"), "place")
        .selectExpr("*", "place div across AS r", "place % across AS c")
        .withColumn(
            "given", expr(f"if(c < size, n - c * {side}, p - (c - size) * {side})")
        )
        .withColumn(
            "width", expr(f"least({side}, given + if(c < size, 0, {N_PROBES}))")
        )
        .selectExpr(*_TILE_COLUMNS, "given", f"least({side}, n - r * {side}) AS height")
    )
    tiled_cells = cells.selectExpr(
        "pair_id",
        f"i div {side} AS r",
        f"j div {side} + if(tag = {TAG_A}, 0, size) AS c",
        f"i % {side} AS i",
        f"j % {side} AS j",
        "v / scale AS v",
    )

    def build_tile(spec: pa.Table, entries: pa.Table) -> pa.Table:
        (tile,) = spec.to_pylist()
        values = np.zeros((tile.pop("height"), tile["width"]))
        values[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries[
            "v"
        ].to_numpy()
        probes = values[:, max(0, tile.pop("given")) :]
        probes[:] = np.random.default_rng([tile["r"], tile["c"]]).normal(
            size=probes.shape
        )
        return pa.Table.from_pylist([{**tile, "values": values.tobytes()}])

    key = ["pair_id", "r", "c"]
    return (
        tile_specs.groupBy(*key)
        .cogroup(tiled_cells.groupBy(*key))
        .applyInArrow(build_tile, _TILES_SCHEMA)
    )


def _forward_eliminate(tiles: DataFrame, n_steps: int, side: int) -> DataFrame:
    """Eliminate the tiles below the diagonal and return the block upper triangular system."""
    finished = [tiles.filter("size = 1")]
    scratch = IterationScratch(tiles.sparkSession)
    for k in range(n_steps - 1):
        tiles = tiles.filter(f"r >= {k} AND size > {k + 1}")
        for level in range((n_steps - k - 1).bit_length()):
            with scratch.next():
                tiles = materialize(_rotate(tiles, k, 1 << level, side), side * side)
        finished.append(
            materialize(tiles.filter(f"r = {k} OR size = {k + 2}"), side * side)
        )
    return reduce(DataFrame.union, finished)


def _rotate(tiles: DataFrame, k: int, stride: int, side: int) -> DataFrame:
    """Pair tile rows ``stride`` apart and eliminate tile column ``k`` from each lower row."""
    tiles = tiles.withColumn("top", expr(f"r - (r - {k}) % {2 * stride}"))
    is_paired = expr(f"(r - {k}) % {stride} = 0 AND top + {stride} < size")
    stacks = (
        tiles.filter(is_paired)
        .groupBy("pair_id", "size", "top", "c", "width")
        .agg(expr("listagg(values) WITHIN GROUP (ORDER BY r) AS values"))
        .withColumnRenamed("top", "r")
    )

    def compute_rotation(stack: dict):
        q = np.linalg.qr(_tile_to_matrix(stack), mode="complete").Q
        yield {"width": len(q), "values": q.T.tobytes()}

    def apply_rotation(stack: dict):
        values = _tile_to_matrix(stack, "q_") @ _tile_to_matrix(stack)
        yield {"values": values[:side].tobytes()}
        if stack["c"] != k:
            yield {"r": stack["r"] + stride, "values": values[side:].tobytes()}

    rotations = _map_tiles(stacks.filter(f"c = {k}"), compute_rotation)
    rotated_tiles = _map_tiles(
        _join_on_axis(stacks, rotations, "r", "q_"), apply_rotation
    )
    return rotated_tiles.union(tiles.filter(~is_paired).drop("top"))


def _back_substitute(tiles: DataFrame, n_steps: int, side: int) -> DataFrame:
    """Compute the tiles of X by block back substitution."""

    def solve_tile(tile: dict):
        q, r = np.linalg.qr(_tile_to_matrix(tile, "a_"))
        is_invertible = np.isfinite(r).all() and r.diagonal().all()
        x = (
            np.linalg.solve(r, q.T @ _tile_to_matrix(tile))
            if is_invertible
            else _tile_to_matrix(tile) * np.nan
        )
        yield {"values": x.tobytes()}

    def update_rhs(tile: dict):
        yield {
            "values": (
                _tile_to_matrix(tile)
                - _tile_to_matrix(tile, "a_") @ _tile_to_matrix(tile, "x_")
            ).tobytes()
        }

    rhs = tiles.filter("c >= size")
    solutions = []
    scratch = IterationScratch(tiles.sparkSession)
    pending = rhs.limit(0)
    for k in reversed(range(n_steps)):
        pending = pending.union(rhs.filter(f"size = {k + 1}"))
        pending = _join_on_axis(
            pending, tiles.filter(f"c = {k} AND c < size"), "r", "a_"
        )
        solutions.append(
            materialize(_map_tiles(pending.filter(f"r = {k}"), solve_tile), side * side)
        )
        if k:
            upper_tiles = _join_on_axis(
                pending.filter(f"r < {k}"), solutions[-1], "c", "x_"
            )
            with scratch.next():
                pending = materialize(_map_tiles(upper_tiles, update_rhs), side * side)
    return reduce(DataFrame.union, solutions)


def _join_on_axis(
    tiles: DataFrame, other_tiles: DataFrame, axis: str, prefix: str
) -> DataFrame:
    """Join ``other_tiles`` on pair and tile row or column, prefixing the added column names."""
    renamed = other_tiles.selectExpr(
        "pair_id", axis, f"width {prefix}width", f"values {prefix}values"
    )
    return tiles.join(renamed.hint("merge"), ["pair_id", axis])


def _tile_to_matrix(tile: dict, prefix: str = "") -> np.ndarray:
    return np.frombuffer(tile[f"{prefix}values"]).reshape(-1, tile[f"{prefix}width"])


def _map_tiles(
    tiles: DataFrame, transform: Callable[[dict], Iterable[dict]]
) -> DataFrame:
    def transform_tile(tile: dict) -> list[dict]:
        with np.errstate(all="ignore"):
            return [
                {name: tile[name] for name in _TILE_COLUMNS} | update
                for update in transform(tile)
            ]

    def map_partition(batches):
        return to_batches(
            itertools.chain.from_iterable(map(transform_tile, iter_rows(batches)))
        )

    return tiles.mapInArrow(map_partition, _TILES_SCHEMA)


def _tiles_to_cells(tiles: DataFrame, side: int) -> DataFrame:
    def explode_tiles(batches):
        for tile in iter_rows(batches):
            i, j = np.indices(_tile_to_matrix(tile).shape).reshape(2, -1)
            i = i + tile["r"] * side
            j = j + (tile["c"] - tile["size"]) * side
            pair_id = np.full(len(i), tile["pair_id"])
            v = _tile_to_matrix(tile).ravel() + 0.0
            yield pa.record_batch({"pair_id": pair_id, "i": i, "j": j, "v": v})

    return tiles.mapInArrow(explode_tiles, "pair_id long, i long, j long, v double")
