"""Tests that intermediate rows in tiled multiplication stay small regardless of block size."""

import numpy as np
import pyarrow as pa
import pytest

from textmatrix.operators.matrix import kernels
from textmatrix.operators.matrix.kernels import STANDARD_ARITHMETIC, Arithmetic

MATRIX_SIZE = 70


def with_columns(batches, **values):
    table = pa.Table.from_batches(batches)
    for name, value in values.items():
        table = table.append_column(name, pa.array([value] * len(table)))
    return table.to_batches()


def longest_row(batches):
    rows = pa.Table.from_batches(batches).to_pylist()
    return max(
        sum(len(x) for x in row.values() if isinstance(x, bytes)) for row in rows
    )


@pytest.mark.parametrize(
    "arithmetic",
    [
        STANDARD_ARITHMETIC,
        Arithmetic(single_precision=True),
        Arithmetic(missing_as_one=True),
    ],
)
def test_10k_intermediate_rows_stay_under_32_mb(arithmetic):
    operands = (
        np.random.default_rng(0)
        .integers(16, size=(2, MATRIX_SIZE * MATRIX_SIZE))
        .astype(float)
    )
    tag, flat_index = np.indices(operands.shape, np.int32).reshape(2, -1)
    cells = [pa.record_batch({"tag": tag, "place": flat_index, "v": operands.ravel()})]
    geometry = dict.fromkeys(kernels.GEOMETRY_COLUMNS[1:], MATRIX_SIZE)

    packed = list(
        kernels.pack_blocks(with_columns(cells, pair_id=0, band=0, slab=0), arithmetic)
    )
    merged = list(kernels.merge_blocks(with_columns(packed, **geometry), arithmetic))
    paired = with_columns(merged, tile_row=0, tile_col=0, lane=0)
    partials = list(kernels.multiply_blocks(paired, arithmetic))
    (tiles,) = kernels.add_partial_tiles(partials, arithmetic)

    assert 10_000 * max(map(longest_row, (packed, merged, partials))) < 32e6
    a, b = operands.reshape(2, MATRIX_SIZE, MATRIX_SIZE)
    np.testing.assert_array_equal(tiles["cells"][0].as_py(), (a @ b.T).ravel())
