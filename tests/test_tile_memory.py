"""Tests that per-task memory in tiled multiplication stays bounded as the input grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.conditions import settings
from tests.test_multiplication import ONES, make_pair, random_operands, to_array
from tests.test_tile_parts import longest_row, with_columns
from textmatrix.functions import arrow
from textmatrix.operators.matrix import kernels, products
from textmatrix.operators.matrix.kernels import STANDARD_ARITHMETIC

MATRIX_SIZE = 50
BATCH_ROWS = 10_000
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def rebatch(batches, n_rows):
    return pa.Table.from_batches(batches).combine_chunks().to_batches(n_rows)


def make_packed_pair():
    """Return two square operands as packed blocks with geometry, and their flattened product."""
    operands = (
        np.random.default_rng(0)
        .integers(16, size=(2, MATRIX_SIZE * MATRIX_SIZE))
        .astype(float)
    )
    tag, flat_index = np.indices(operands.shape, np.int32).reshape(2, -1)
    cells = [pa.record_batch({"tag": tag, "place": flat_index, "v": operands.ravel()})]
    packed = kernels.pack_blocks(
        with_columns(cells, pair_id=0, band=0, slab=0), STANDARD_ARITHMETIC
    )
    a, b = operands.reshape(2, MATRIX_SIZE, MATRIX_SIZE)
    return (
        with_columns(
            packed, **dict.fromkeys(kernels.GEOMETRY_COLUMNS[1:], MATRIX_SIZE)
        ),
        (a @ b.T).ravel(),
    )


def make_single_cell_pairs(n_pairs, n):
    """Return paired blocks for 1x1 products whose operands have one cell each, valued 2 and 3."""
    pair_id, tag = np.indices((n_pairs, 2)).reshape(2, -1)
    cells = [pa.record_batch({"pair_id": pair_id, "tag": tag, "v": tag + 2.0})]
    packed = kernels.pack_blocks(
        with_columns(cells, band=0, slab=0, place=np.int32(0)), STANDARD_ARITHMETIC
    )
    paired = with_columns(
        packed, m=1, n=n, p=1, h=1, w=1, tile_row=0, tile_col=0, lane=0
    )
    return pa.Table.from_batches(paired).sort_by("pair_id").to_batches(BATCH_ROWS)


def measure_sum_and_peak_memory(tiles):
    """Return the sum of all cells and the peak Python memory, in bytes, used to compute them."""
    tracemalloc.start()
    try:
        total = sum(batch["cells"].flatten().to_numpy().sum() for batch in tiles)
        return total, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_iter_runs_concatenates_bytes_within_batch_boundaries(kind):
    content = pa.array([b"skipped", b"a", b"bc", None, b"d", b"e"], kind)
    batch = pa.record_batch(
        {"key": [1, 1, 1, 2, 3, 3], "row": range(6), "content": content}
    )
    runs = arrow.iter_runs([batch[:0], batch[1:5], batch[5:]], ["key"])
    actual = [(run["key"], run["row"], bytes(run["content"])) for run in runs]
    assert actual == [(1, 1, b"abc"), (2, 3, b""), (3, 4, b"d"), (3, 5, b"e")]


@pytest.mark.parametrize("n_rows", [1, 7, BATCH_ROWS])
def test_full_block_batch_payload_is_under_8_mb(n_rows):
    packed, product = make_packed_pair()
    merged = list(kernels.merge_blocks(rebatch(packed, n_rows), STANDARD_ARITHMETIC))
    paired = rebatch(with_columns(merged, tile_row=0, tile_col=0), n_rows)
    (tiles,) = kernels.multiply_blocks_to_tiles(paired, STANDARD_ARITHMETIC)

    np.testing.assert_array_equal(tiles["cells"][0].as_py(), product)
    assert BATCH_ROWS * max(longest_row(packed), longest_row(merged)) < 8e6


def test_full_partial_tile_batch_payload_is_under_8_mb():
    packed, product = make_packed_pair()
    paired = with_columns(packed, tile_row=0, tile_col=0)
    lane_batches = [
        batch for lane in range(3) for batch in with_columns(paired, lane=lane)
    ]
    partials = list(kernels.multiply_blocks(lane_batches, STANDARD_ARITHMETIC))
    (tiles,) = kernels.add_partial_tiles(rebatch(partials, 7), STANDARD_ARITHMETIC)

    np.testing.assert_array_equal(tiles["cells"][0].as_py(), 3 * product)
    assert BATCH_ROWS * longest_row(partials) < 8e6


def test_grid_product_sums_partial_tiles_split_across_batches(spark):
    a, b = random_operands(130, 4500, 9, fill=0.01)
    with settings(spark, SMALL_BATCH_CONF):
        product = products.multiply_dense(
            *make_pair(spark, a, b, grid=(2, 1)), use_grid=True
        )
        actual = to_array(product, (130, 9))
    np.testing.assert_allclose(
        actual, np.nan_to_num(a) @ np.nan_to_num(b), rtol=0, atol=1e-12
    )


def test_task_memory_is_bounded_with_many_small_tiles():
    total, peak = measure_sum_and_peak_memory(
        kernels.multiply_blocks_to_tiles(
            make_single_cell_pairs(20_000, 1), STANDARD_ARITHMETIC
        )
    )
    assert total == 20_000 * 6
    assert peak < 12e6


def test_partial_tile_sum_memory_is_bounded_with_missing_as_one():
    partials = rebatch(
        kernels.multiply_blocks(make_single_cell_pairs(20_000, 5000), ONES), BATCH_ROWS
    )
    total, peak = measure_sum_and_peak_memory(kernels.add_partial_tiles(partials, ONES))
    assert total == 20_000 * (6 + 4999)
    assert peak < 12e6


def test_missing_cells_count_once_when_partial_tiles_span_batches(spark):
    a, b = random_operands(30, 6500, 20, fill=0.01)
    a[:, 2000:4100] = b[2000:4100] = np.nan
    with settings(spark, SMALL_BATCH_CONF):
        actual = to_array(products.multiply(make_pair(spark, a, b)[0], ONES), (30, 20))
    np.testing.assert_allclose(
        actual, np.nan_to_num(a, nan=1) @ np.nan_to_num(b, nan=1), rtol=1e-12
    )
