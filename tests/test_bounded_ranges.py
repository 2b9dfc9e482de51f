"""Test that jobs which sort or group individual matrix cells limit the number of rows per task."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import rows
from tests.test_multiplication import make_pair
from textmatrix.jobs import multiplication, stored_tiles
from textmatrix.operators import ordering
from textmatrix.operators.matrix import tiles
from textmatrix.sources.store import Store
from textmatrix.streaming import matrices
from textmatrix.streaming.runner import read_file_stream

RANGE_ROWS = 100
ONES = np.ones((30, 30))


@pytest.fixture(autouse=True)
def short_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "RANGE_ROWS", RANGE_ROWS)


def test_tile_loads_are_computed_in_bounded_partitions(spark, monkeypatch):
    def record_partition_sizes(df, order):
        partitioned_df = ordering.in_bounded_ranges(df, order)
        partition_sizes.extend(
            n for _, n in partitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        return partitioned_df

    partition_sizes = []
    monkeypatch.setattr(tiles, "in_bounded_ranges", record_partition_sizes)
    cells, pair = make_pair(spark, ONES, ONES, grid=(1, 2))
    loads = tiles.compute_tile_loads(cells.union(cells.filter("i = 0")), pair)
    assert rows(loads) == [(0, 0, column, 900, 450, 13_500) for column in (0, 1)]
    assert sum(partition_sizes) == 1860 and max(partition_sizes) <= 2 * RANGE_ROWS


def file_row_counts(directory):
    return [
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    ]


def test_bands_are_merged_and_sorted_in_bounded_partitions(spark, tmp_path):
    cells, _ = make_pair(spark, ONES, ONES, grid=(1, 1))
    bands = stored_tiles.store_bands(
        cells.union(cells.filter("i = 0")), str(tmp_path / "bands")
    )
    assert rows(bands.groupBy("v").count()) == [(1, 1740), (2, 60)]
    assert max(file_row_counts(tmp_path / "bands")) <= 2 * RANGE_ROWS


def test_large_micro_batch_is_sorted_in_bounded_partitions(spark, tmp_path):
    line_expr = "concat_ws(',', id div 900, id div 30 % 30, id % 30, 1) AS line"
    spark.range(1800).selectExpr("0L AS pair_id", line_expr).coalesce(1).write.parquet(
        f"{tmp_path}/in"
    )
    store = Store(spark, f"{tmp_path}/store")
    pair = multiplication.build_single_pair(spark, 30, 30, 30)
    lines = read_file_stream(spark, f"{tmp_path}/in", "pair_id long, line string")
    matrices.multiply_arriving(lines, pair, store).awaitTermination()
    assert rows(store.read(matrices.PRODUCTS)) == [
        (0, i, j, 30) for i, j in np.ndindex(30, 30)
    ]
    assert (
        max(file_row_counts(tmp_path / "store" / matrices.RECEIVED_CELLS.name))
        <= 2 * RANGE_ROWS
    )
