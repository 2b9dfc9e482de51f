"""Executor-side NumPy kernels for tiled matrix multiplication.

Spark handles partitioning, shuffling and sorting. Each kernel streams its sorted rows and holds one
output tile and two operand blocks in memory, regardless of the inner dimension. Between kernels,
arrays are serialized as raw bytes in chunks of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from textmatrix.functions.arrow import (
    to_binary_array,
    split_arrays,
    coalesce_batches,
    iter_runs,
    to_batches,
)
from textmatrix.functions.matrix_text import TAG_A, TAG_B

# Number of consecutive inner indices per slab. A block is the intersection of a band and a slab.
SLAB = 256
NO_SLAB = NO_LANE = -1
PACK_ROWS = 200_000
# Spark sends tasks batches of 10,000 rows, so limiting the cells per row bounds task memory.
PART_CELLS = 64
# Pair ID, matrix dimensions, and tile height and width.
GEOMETRY_COLUMNS = ["pair_id", "m", "n", "p", "h", "w"]
TILE = [*GEOMETRY_COLUMNS, "tile_row", "tile_col"]
LANE_KEY = [*TILE, "lane"]
BLOCK_KEY = ["pair_id", "tag", "band", "slab"]
# Optional height and width of the subtiles that an output tile is split into.
SPLIT_COLUMNS = ["split_h", "split_w"]

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Arithmetic:
    """Non-standard multiplication semantics, for reproducing results computed with them.

    ``missing_as_one``: treat missing cells as 1 and multiply duplicate cells.
    ``single_precision``: use float32 cells, terms and partial sums, added in inner index order.
    """

    missing_as_one: bool = False
    single_precision: bool = False


STANDARD_ARITHMETIC = Arithmetic()


def pack_blocks(batches: Batches, arithmetic: Arithmetic) -> Iterator[pa.RecordBatch]:
    """Pack a partition's cells into ``places`` and ``values`` by block, merging duplicates."""
    agg_func = "product" if arithmetic.missing_as_one else "sum"
    for cells in coalesce_batches(batches, PACK_ROWS):
        merged = cells.group_by([*BLOCK_KEY, "place"], use_threads=False).aggregate(
            [("v", agg_func)]
        )
        list_aggs = [("place", "list"), (f"v_{agg_func}", "list")]
        packed = merged.group_by(BLOCK_KEY, use_threads=False).aggregate(list_aggs)
        yield from map(
            _chunk_arrays,
            packed.rename_columns([*BLOCK_KEY, "places", "values"]).to_batches(),
        )


def merge_blocks(batches: Batches, arithmetic: Arithmetic) -> Iterator[pa.RecordBatch]:
    """Compact consecutive chunks of the same block into as few chunks as possible."""

    def merge_chunks(block: dict, chunks: Iterable[dict]) -> dict:
        size = max(block["h"], block["w"]) * min(SLAB, block["n"])
        values, present = _densify_blocks(chunks, {block["tag"]: size}, arithmetic)[
            block["tag"]
        ]
        offsets = np.flatnonzero(present).astype(np.int32)
        return {
            **block,
            "tag": np.int32(block["tag"]),
            "places": offsets,
            "values": values[offsets],
        }

    key_columns = [*GEOMETRY_COLUMNS, *BLOCK_KEY[1:]]
    runs = groupby(iter_runs(batches, key_columns), itemgetter(*key_columns))
    return map(
        _chunk_arrays,
        to_batches(
            merge_chunks(dict(zip(key_columns, key)), chunks) for key, chunks in runs
        ),
    )


def multiply_blocks(
    batches: Batches, arithmetic: Arithmetic
) -> Iterator[pa.RecordBatch]:
    """Compute a chunked partial tile per tile and lane from blocks sorted by tile, lane and slab."""
    lanes = groupby(
        iter_runs(batches, [*LANE_KEY, "slab", "tag"]), itemgetter(*LANE_KEY)
    )
    tiles = (
        _compute_partial_tile(dict(zip(LANE_KEY, key)), blocks, arithmetic)
        for key, blocks in lanes
    )
    return map(_chunk_arrays, to_batches(tiles))


def add_partial_tiles(
    batches: Batches, arithmetic: Arithmetic
) -> Iterator[pa.RecordBatch]:
    """Sum each output tile's partial chunks, sorted by lane and start.

    A ``NO_LANE`` row is a placeholder that only identifies the tile.
    """
    return to_batches(
        _finalize_tiles(iter_runs(batches, LANE_KEY), _merge_partial_tiles, arithmetic)
    )


def multiply_blocks_to_tiles(
    batches: Batches, arithmetic: Arithmetic
) -> Iterator[pa.RecordBatch]:
    """Compute each output tile from all of its blocks, sorted by slab.

    A ``NO_SLAB`` row is a placeholder that only identifies the tile.
    """

    def compute_tile(tile: dict, rows: Iterable[dict], arithmetic: Arithmetic) -> dict:
        blocks = (row for row in rows if row["slab"] != NO_SLAB)
        return _merge_partial_tiles(
            tile, [_compute_partial_tile(tile, blocks, arithmetic)], arithmetic
        )

    runs = iter_runs(batches, [*TILE, "slab", "tag"])
    return to_batches(_finalize_tiles(runs, compute_tile, arithmetic))


def add_sorted_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum the float32 terms ``(pair_id, i, j, v)`` of each cell in input order."""
    carryover = []
    for batch in batches:
        terms = pa.concat_batches([*carryover, batch])
        keys = np.column_stack(terms.columns[:3])
        is_group_start = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        sums = np.zeros(is_group_start.sum(), np.float32)
        with np.errstate(over="ignore", invalid="ignore"):
            np.add.at(sums, is_group_start.cumsum() - 1, terms["v"].to_numpy())
        summed = terms.filter(is_group_start).set_column(
            3, terms.field("v"), pa.array(sums)
        )
        carryover = [summed[-1:]]
        yield summed[:-1]
    yield from carryover


def _finalize_tiles(
    rows: Iterable[dict], finalize: Callable, arithmetic: Arithmetic
) -> Iterator[dict]:
    """Apply ``finalize`` per tile, splitting the result if its first row sets ``SPLIT_COLUMNS``."""
    for key, group in groupby(rows, itemgetter(*TILE)):
        first_row = next(group)
        tile = finalize(dict(zip(TILE, key)), chain([first_row], group), arithmetic)
        h, w = map(first_row.get, SPLIT_COLUMNS)
        yield from _split_tile(tile, h, w) if h else [tile]


def _split_tile(tile: dict, h: int, w: int) -> Iterator[dict]:
    """Split an output tile into ``h`` by ``w`` subtiles, which must divide its nominal size."""
    cells, output_mask = (
        tile[name].reshape(-1, tile["width"]) for name in ("cells", "reached")
    )
    for top in range(0, tile["height"], h):
        for left in range(0, tile["width"], w):
            region = np.s_[top : top + h, left : left + w]
            yield tile | {
                "h": h,
                "w": w,
                "tile_row": (tile["tile_row"] * tile["h"] + top) // h,
                "tile_col": (tile["tile_col"] * tile["w"] + left) // w,
                "height": min(h, tile["height"] - top),
                "width": min(w, tile["width"] - left),
                "cells": cells[region].ravel(),
                "reached": output_mask[region].ravel(),
            }


def _chunk_arrays(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Split the two trailing array columns into binary chunks of up to ``PART_CELLS`` cells.

    Each chunk becomes a row. If there is a ``start`` column, it is set to the chunk's offset.
    """
    *key_columns, first, second = batch.columns
    (row_ids, first), (_, second) = (
        split_arrays(x, PART_CELLS) for x in (first, second)
    )
    columns = [
        *(column.take(row_ids) for column in key_columns),
        to_binary_array(first),
        to_binary_array(second),
    ]
    chunks = dict(zip(batch.schema.names, columns))
    if "start" in chunks:
        chunks["start"] = PART_CELLS * (
            np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)
        )
    return pa.record_batch(chunks)


def _empty_tile(tile: dict, arithmetic: Arithmetic) -> tuple[np.ndarray, np.ndarray]:
    """Allocate a zeroed accumulator and mask, clipped to the bounds of the output matrix."""
    height = min(tile["h"], tile["m"] - tile["tile_row"] * tile["h"])
    width = min(tile["w"], tile["p"] - tile["tile_col"] * tile["w"])
    dtype = np.float32 if arithmetic.single_precision else np.float64
    return np.zeros((height, width), dtype), np.zeros((height, width), bool)


def _compute_partial_tile(
    tile: dict, blocks: Iterable[dict], arithmetic: Arithmetic
) -> dict:
    """Compute the sums, output mask and number of inner indices ``covered`` for the given slabs."""
    sums, output_mask = _empty_tile(tile, arithmetic)
    n_covered = 0
    for slab, chunks in groupby(blocks, itemgetter("slab")):
        if arithmetic.missing_as_one and arithmetic.single_precision:
            _add_ones(sums, slab * SLAB - n_covered)
            n_covered = slab * SLAB
        inner_size = min(SLAB, tile["n"] - slab * SLAB)
        with np.errstate(over="ignore", invalid="ignore"):
            _accumulate_block_product(sums, output_mask, inner_size, chunks, arithmetic)
        n_covered += inner_size
    payload = {"sums": sums.ravel(), "reached": output_mask.ravel().view(np.uint8)}
    return {**tile, "covered": n_covered, "start": 0, **payload}


def _densify_blocks(
    chunks: Iterable[dict], sizes: dict[int, int], arithmetic: Arithmetic
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the dense block values and presence mask for each tag."""
    merge_op = np.multiply if arithmetic.missing_as_one else np.add
    blocks = {
        tag: (np.full(size, float(merge_op.identity)), np.zeros(size, bool))
        for tag, size in sizes.items()
    }
    for chunk in chunks:
        values, present = blocks[chunk["tag"]]
        offsets = np.frombuffer(chunk["places"], np.int32)
        merge_op.at(values, offsets, np.frombuffer(chunk["values"], np.float64))
        present[offsets] = True
    return blocks


def _accumulate_block_product(
    sums: np.ndarray,
    output_mask: np.ndarray,
    inner_size: int,
    chunks: Iterable[dict],
    arithmetic: Arithmetic,
) -> None:
    height, width = sums.shape
    blocks = _densify_blocks(
        chunks, {TAG_A: height * inner_size, TAG_B: width * inner_size}, arithmetic
    ).values()
    # Both blocks have a row per outer index and a column per inner index.
    a, b = (
        values.reshape(-1, inner_size).astype(sums.dtype, copy=False)
        for values, _ in blocks
    )
    mask_a, mask_b = (present.reshape(-1, inner_size) for _, present in blocks)

    if arithmetic.missing_as_one:
        output_mask |= mask_a.any(axis=1)[:, None] | mask_b.any(axis=1)
        mask_a[:], mask_b[:] = True, True
    shared = np.flatnonzero(mask_a.any(axis=0) & mask_b.any(axis=0))
    if len(shared) < inner_size:
        a = a[:, shared]
        b = b[:, shared]
        mask_a = mask_a[:, shared]
        mask_b = mask_b[:, shared]
    if not arithmetic.missing_as_one and not output_mask.all():
        output_mask |= mask_a.astype(np.float32) @ mask_b.astype(np.float32).T > 0

    if not (np.isfinite(a).all() and np.isfinite(b).all()):
        # Mask out missing cells so that overflowed values do not produce NaN (inf * 0).
        for t in range(len(shared)):
            terms = np.outer(a[:, t], b[:, t])
            both_present = np.outer(mask_a[:, t], mask_b[:, t])
            np.add(sums, terms, out=sums, where=both_present)
    elif arithmetic.single_precision:
        for column, row in zip(a.T.copy(), b.T.copy()):
            sums += column[:, None] * row
    else:
        sums += a @ b.T


def _merge_partial_tiles(
    tile: dict, partials: Iterable[dict], arithmetic: Arithmetic
) -> dict:
    sums, output_mask = _empty_tile(tile, arithmetic)
    n_covered = 0
    for partial in partials:
        chunk_slice = slice(
            partial["start"], partial["start"] + len(partial["reached"])
        )
        sums.ravel()[chunk_slice] += np.frombuffer(partial["sums"], sums.dtype)
        output_mask.ravel()[chunk_slice] |= np.frombuffer(partial["reached"], bool)
        n_covered += 0 if partial["start"] else partial["covered"]
    if arithmetic.missing_as_one:
        _add_ones(sums, tile["n"] - n_covered)
    height, width = sums.shape
    cells = sums.ravel().astype(np.float64, copy=False)
    return {
        **tile,
        "height": height,
        "width": width,
        "cells": cells,
        "reached": output_mask.ravel(),
    }


def _add_ones(sums: np.ndarray, count: int) -> None:
    """Add 1 in place for each of the ``count`` inner indices missing from both operands.

    In float32, this reproduces the rounding of sequential addition. Adding 1 is exact until a sum
    crosses zero or a power of two, so the increments between those boundaries are batched.
    """
    if sums.dtype == np.float64 or not count:
        sums += count
        return
    remaining = np.full(sums.shape, float(count))
    while remaining.any():
        in_range = np.abs(sums) <= 2**24
        exact = np.where(in_range, sums, 0).astype(np.float64)
        boundary = np.where(
            exact < 0, 0, np.minimum(np.ldexp(1.0, np.frexp(exact)[1]), 2**24)
        )
        increment = np.minimum(np.floor(boundary - exact) * in_range, remaining)
        sums += increment.astype(np.float32)
        remaining -= increment
        rounded = sums + (remaining > 0).astype(np.float32)
        remaining = np.where(rounded > sums, remaining - 1, 0)
        sums[:] = rounded
