"""Tests that small stored tiles are computed in groups that share one copy of their input bands."""

from unittest import mock

import numpy as np
import pytest

from tests.comparison import rows
from tests.conditions import stop_before_commit
from tests.test_multiplication import make_pair, random_operands, to_array
from textmatrix.jobs import stored_tiles
from textmatrix.operators.matrix import products, tiles
from textmatrix.sources.store import Store


def compute_and_record_commits(store, cells, pair, **options):
    """Compute missing tiles and return the paired blocks and requested tiles for each commit."""
    bands = tiles.assign_bands(tiles.with_grid_tile_sizes(cells))
    with mock.patch.object(tiles, "multiply_tiles", wraps=tiles.multiply_tiles) as spy:
        stored_tiles.compute_missing_tiles(store, bands, pair, **options)
    return [(call.args[0], call.kwargs["wanted"]) for call in spy.call_args_list]


def assert_stored_product(store, a, b):
    actual = to_array(stored_tiles.read_stored_product(store), (len(a), b.shape[1]))
    np.testing.assert_allclose(
        actual, np.nan_to_num(a) @ np.nan_to_num(b), rtol=0, atol=1e-12
    )


def test_each_cell_is_shuffled_once_with_a_fine_grid(spark, tmp_path):
    a, b = random_operands(23, 5, 17, fill=1)
    store = Store(spark, str(tmp_path))
    ((paired, _),) = compute_and_record_commits(
        store, *make_pair(spark, a, b, grid=(8, 6))
    )
    assert paired.selectExpr("sum(length(values)) div 8").first()[0] == a.size + b.size
    sizes = store.read(stored_tiles.TILES).groupBy("h", "w", "height", "width").count()
    assert rows(sizes) == [
        (3, 3, 2, 2, 1),
        (3, 3, 2, 3, 5),
        (3, 3, 3, 2, 7),
        (3, 3, 3, 3, 35),
    ]
    assert_stored_product(store, a, b)


@pytest.mark.parametrize(
    ("n", "fill", "grid"),
    [(4, 1, (7, 6)), (4500, 0.02, (20, 4)), (4, 0, (5, 5)), (4, 1, (1, 11))],
)
def test_handles_edge_tiles_lanes_duplicates_and_empty_pairs(
    spark, tmp_path, monkeypatch, n, fill, grid
):
    monkeypatch.setattr(products, "MAX_TILE_SIDE", 7)
    a, b = random_operands(13, n, 11, fill)
    cells, pair = make_pair(spark, a, b, grid)
    compute_and_record_commits(
        store := Store(spark, str(tmp_path)), cells.union(cells), pair
    )
    assert_stored_product(store, 2 * a, 2 * b)


@pytest.mark.parametrize(("n", "side"), [(10, 510), (1 << 20, 90), (1 << 40, 10)])
def test_group_size_shrinks_as_inner_dimension_grows(spark, tmp_path, n, side):
    cells, pair = make_pair(
        spark, *random_operands(600, 1, 600, fill=0.01), grid=(60, 60)
    )
    cells, pair = (df.withColumn("n", df.n * n) for df in (cells, pair))
    ((_, requested_tiles),) = compute_and_record_commits(
        Store(spark, str(tmp_path)), cells, pair, commits=1
    )
    assert rows(requested_tiles.select("h", "w").distinct()) == [(side, side)]


@pytest.mark.parametrize("group_cells", [16, stored_tiles.GROUP_CELLS])
def test_restart_does_not_recompute_stored_tiles(
    spark, tmp_path, monkeypatch, group_cells
):
    monkeypatch.setattr(stored_tiles, "GROUP_CELLS", group_cells)
    a, b = random_operands(24, 3, 24, fill=1)
    store = Store(spark, str(tmp_path))
    operands = make_pair(spark, a, b, grid=(12, 12))
    with stop_before_commit(after=1):
        compute_and_record_commits(store, *operands, commits=2)
    n_stored = stored_tiles.read_stored_product(store).count()
    ((_, requested_tiles),) = compute_and_record_commits(store, *operands)
    assert (
        0
        < requested_tiles.selectExpr("sum(h * w)").first()[0]
        == 24 * 24 - n_stored
        < 24 * 24
    )
    assert_stored_product(store, a, b)
