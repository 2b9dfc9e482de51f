"""End-to-end tests for the multiplication jobs, and tiled product checks against NumPy."""

from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.brute_force import read_output_lines, to_cells, write_files
from tests.comparison import assert_same_rows, rows, run_sql
from tests.conditions import settings, stop_before_commit
from textmatrix.jobs import exports, multiplication, stored_matrices, stored_tiles
from textmatrix.operators.matrix import checksums, kernels, products, tiles
from textmatrix.operators.matrix.cells import as_pair
from textmatrix.operators.matrix.generation import generate_pairs
from textmatrix.operators.matrix.kernels import Arithmetic
from textmatrix.plans import inputs, stages
from textmatrix.plans.inputs_sql import PAIRS_CTES
from textmatrix.plans.pairs import approx_matmul, generate_matrix_pairs
from textmatrix.sources.matrix_files import read_pair_lines, write_matrix_text
from textmatrix.sources.reports import read_report
from textmatrix.sources.store import Store
from textmatrix.sources.tables import read_table

A = np.array([[1, 2, 3], [4, 5, 6]])
B = np.array([[2, 0], [1, 7], [3, 1]])
LINES = [
    f"{tag},{i},{j},{v}"
    for tag, x in enumerate((A, B))
    for (i, j), v in np.ndenumerate(x)
]
ONES = Arithmetic(missing_as_one=True)
SINGLE = Arithmetic(single_precision=True)


@pytest.fixture
def multiply(spark, tmp_path):
    def run(lines, shape=(2, 3, 2), **options):
        input_dir = write_files(tmp_path / "in", {"pair": "\n".join(lines)})
        multiplication.multiply_pair(
            spark, input_dir, str(tmp_path / "out"), *shape, **options
        )
        return sorted(read_output_lines(tmp_path / "out"))

    return run


def make_pair(spark, a, b, grid=None):
    """Build the cell and shape DataFrames for one matrix pair. NaN marks a missing cell."""
    pair = multiplication.build_single_pair(spark, *a.shape, b.shape[1], grid)
    cells = as_pair(to_cells(spark, a), to_cells(spark, b)).selectExpr(
        "0L AS pair_id", "*"
    )
    return cells.join(pair, "pair_id"), pair


def to_array(product, shape):
    cells = product.toArrow()
    dense = np.full(shape, np.nan)
    dense[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["v"].to_numpy()
    assert np.count_nonzero(~np.isnan(dense)) == cells.num_rows
    return dense


def random_operands(m, n, p, fill):
    rng = np.random.default_rng(0)
    return [
        np.where(rng.random(shape) < fill, rng.normal(size=shape), np.nan)
        for shape in ((m, n), (n, p))
    ]


def multiply_float32(a, b):
    sums = np.zeros((len(a), b.shape[1]), np.float32)
    for column, row in zip(a.T.astype(np.float32), b.astype(np.float32)):
        sums += np.outer(column, row)
    return sums


@pytest.mark.parametrize("grid", [None, (5, 5)])
def test_product_ignores_untagged_lines(multiply, grid):
    noise = ["", "tag,row,col,value", "2,0,0,x", "00,0,0,5"]
    assert multiply([*noise, *LINES], grid=grid) == [
        "0,0,13.0",
        "0,1,17.0",
        "1,0,31.0",
        "1,1,41.0",
    ]


def test_missing_as_one_multiplies_duplicates_and_counts_unused_inner_indices(multiply):
    lines = [*LINES[1:], "0,1,2,6"]
    assert multiply(lines, (2, 1003, 2), arithmetic=ONES) == [
        "0,0,1013.0",
        "0,1,1017.0",
        "1,0,1121.0",
        "1,1,1071.0",
    ]


def test_single_precision_rounds_each_sum_and_overflows_only_for_matched_cells(
    multiply,
):
    a = ["0,0,0,16777216", "0,0,1,1", "0,0,2,1", "0,1,0,1e39", "0,1,1,1e7"]
    b = ["1,0,0,1", "1,1,0,1", "1,2,0,1", "1,1,1,1"]
    assert multiply([*a, *b], arithmetic=SINGLE) == [
        "0,0,1.6777216E7",
        "0,1,1.0",
        "1,0,Infinity",
        "1,1,1.0E7",
    ]


@pytest.mark.parametrize(
    ("line", "reason"), [("0,0,0,x", "malformed"), ("0,0,3,1", "outside")]
)
def test_invalid_cell_fails_job_before_writing_output(multiply, tmp_path, line, reason):
    with pytest.raises(multiplication.MatrixInputError, match=f"{line}.*{reason}"):
        multiply([*LINES, line])
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "options", [{"shape": (2, 0, 2)}, {"shape": (None, 3, 2)}, {"grid": (0, 1)}]
)
def test_rejects_invalid_arguments(multiply, options):
    with pytest.raises(ValueError, match="positive integer"):
        multiply(LINES, **options)


def test_rejects_existing_output_path(multiply, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        multiply(LINES)


def test_each_failed_run_is_reported(spark, awkward_dir, tmp_path):
    lines, pairs = inputs.read_lines_and_pairs(spark, awkward_dir)
    multiplication.multiply_pairs(lines, pairs, str(tmp_path / "out"), tiled=True)
    assert (tmp_path / "out" / "_SUCCESS").exists()
    failed_runs = spark.read.parquet(f"{tmp_path}/out/runs").filter(
        "reason IS NOT NULL"
    )
    assert rows(failed_runs.select("pair_id", "reason", "n_bad_lines")) == [
        (3, "malformed", 1),
        (4, "outside", 2),
        (5, "malformed", 6),
        (6, "malformed", 5),
        (8, "bad_grid", 0),
        (9, "bad_grid", 0),
        (10, "bad_shape", 0),
        (11, "bad_shape", 1),
    ]


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    lines = [
        "0\t0,1,2,3",
        "0\t1,0,0,4",
        "0\t1,0,2,4",
        "0\t0,0",
        "0\t#",
        "7\t0,0,0,1",
        "0,0,0,1",
    ]
    raw = read_pair_lines(
        spark, write_files(tmp_path / "in", {"pairs": "\n".join(lines)})
    )
    pair = multiplication.build_single_pair(spark, 2, 3, 2)
    a, b = multiplication.load_operands(raw, pair, str(tmp_path / "out"))
    assert (rows(a), rows(b)) == ([(0, 1, 2, 3.0)], [(0, 0, 0, 4.0)])
    assert set(spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == {
        (0, "1,0,2,4", "outside"),
        (0, "0,0", "malformed"),
        (0, "#", "untagged"),
        (7, "0,0,0,1", "unlisted"),
        (None, "0,0,0,1", "unlisted"),
    }


@pytest.mark.parametrize(
    ("shape", "grid"),
    [((300, 270, 131), (7, 2)), ((3, 5000, 2), (1, 1)), ((1100, 2, 3), (1, 9))],
)
def test_dense_product_across_tiles_and_inner_dimension_splits(spark, shape, grid):
    a, b = random_operands(*shape, fill=0.8)
    product = products.multiply_dense(*make_pair(spark, a, b, grid), use_grid=True)
    expected = np.nan_to_num(a) @ np.nan_to_num(b)
    np.testing.assert_allclose(to_array(product, expected.shape), expected, atol=1e-10)


def test_partial_blocks_are_merged_before_replication_to_many_tiles(spark):
    a, b = random_operands(3, 260, 1200, fill=0.3)
    cells, pair = make_pair(spark, a, b, grid=(1, 10))
    product = products.multiply_dense(
        cells.union(cells).repartition(5), pair, use_grid=True
    )
    assert "merge_blocks" in product._jdf.queryExecution().analyzed().toString()
    expected = 4 * np.nan_to_num(a) @ np.nan_to_num(b)
    np.testing.assert_allclose(to_array(product, expected.shape), expected, atol=1e-10)


@pytest.mark.parametrize(("fill", "joined"), [(0.06, False), (0.01, True)])
def test_tiled_and_join_strategies_match_exactly_in_single_precision(
    spark, fill, joined
):
    a, b = random_operands(140, 600, 130, fill)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        product = products.multiply(make_pair(spark, a, b)[0], SINGLE)
        actual = to_array(product, (140, 130))
    assert (
        "add_sorted_terms" in product._jdf.queryExecution().analyzed().toString()
    ) == joined
    sums = multiply_float32(np.nan_to_num(a), np.nan_to_num(b))
    np.testing.assert_array_equal(
        actual, np.where(~np.isnan(a) @ ~np.isnan(b), sums, np.nan)
    )


def test_missing_as_one_in_single_precision_sums_missing_terms_in_order(spark):
    a, b = random_operands(3, 1200, 4, fill=0.5)
    a[:, 200:600] = b[200:600] = a[:, 900:] = b[900:] = np.nan
    arithmetic = Arithmetic(missing_as_one=True, single_precision=True)
    actual = to_array(products.multiply(make_pair(spark, a, b)[0], arithmetic), (3, 4))
    expected = multiply_float32(np.nan_to_num(a, nan=1), np.nan_to_num(b, nan=1))
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize(
    "changes",
    [{"n": "64000L"}, {"m": "1000000000L", "n": "64000L", "p": "1000000000L"}],
    ids=["one far cell", "corner of a huge shape"],
)
def test_dense_region_of_sparse_matrix_uses_tiled_strategy(spark, changes):
    a, b = random_operands(150, 20, 140, fill=1)
    cells = make_pair(spark, a, b)[0].withColumns(
        {name: expr(v) for name, v in changes.items()}
    )
    cells = cells.withColumn("i", expr("if(tag = 0, m - 1 - i, i)"))
    outlier = cells.filter("tag = 0").limit(1).withColumn("j", lit(63_999))
    with mock.patch.object(products, "_by_join", wraps=products._by_join) as join_spy:
        product = products.multiply(cells.union(outlier), SINGLE)
    assert join_spy.call_args.args[0].isEmpty()
    product = product.withColumn("i", cells.first().m - 1 - col("i"))
    np.testing.assert_array_equal(to_array(product, (150, 140)), multiply_float32(a, b))


def test_single_precision_product_with_large_inner_dimension_is_parallelized(
    spark, monkeypatch
):
    monkeypatch.setattr(products, "MULTIPLICATIONS_PER_SERIAL_TILE", 2000)
    a, b = random_operands(12, 2000, 12, fill=1)
    product = products.multiply(make_pair(spark, a, b)[0], SINGLE)
    assert product.select(spark_partition_id()).distinct().count() >= 8
    np.testing.assert_array_equal(to_array(product, (12, 12)), multiply_float32(a, b))


def test_add_ones_exactly_matches_repeated_increments():
    edge_cases = [
        0,
        -0.3,
        1e-9,
        2**24 - 5,
        2**24 + 2,
        -(2**24) - 2,
        -(2**25),
        2**23 - 0.5,
    ]
    random_values = np.random.default_rng(0).normal(size=300) * np.geomspace(
        1, 1e8, 300
    )
    initial = np.float32([*edge_cases, np.inf, np.nan, *random_values])
    expected = initial.copy()
    for count in range(3000):
        if count < 20 or count % 97 == 0:
            kernels._add_ones(sums := initial.copy(), count)
            np.testing.assert_array_equal(sums, expected)
        expected += 1
    kernels._add_ones(sums := initial[:3].copy(), 10**15)
    assert sums.tolist() == [2**24] * 3


def test_oversized_stored_tile_is_computed_in_subtiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(products, "MAX_TILE_SIDE", 3)
    a, b = random_operands(13, 4, 5, fill=1)
    cells, pair = make_pair(spark, a, b, grid=(2, 1))
    store = Store(spark, str(tmp_path))
    bands = tiles.assign_bands(tiles.with_grid_tile_sizes(cells))
    stored_tiles.compute_missing_tiles(store, bands, pair, commits=2)
    assert rows(store.read(stored_tiles.TILES).select("height", "width")) == [
        (6, 5),
        (7, 5),
    ]
    np.testing.assert_allclose(
        to_array(stored_tiles.read_stored_product(store), (13, 5)), a @ b
    )


def test_matrix_power_with_odd_exponent(spark):
    a = np.arange(9.0).reshape(3, 3) - 4
    power = products.matrix_power(*make_pair(spark, a, B), exponent=5)
    np.testing.assert_array_equal(to_array(power, (3, 3)), np.linalg.matrix_power(a, 5))


def test_approximate_product_is_deterministic_and_within_error_bound(spark):
    a, b = (np.abs(x) for x in random_operands(3, 20_000, 2, fill=1))
    a[0, 5], b[5, 1] = 300, -300
    cells, pair = make_pair(spark, a, b)
    first, second = (
        to_array(products.approximate_product(df, pair), (3, 2))
        for df in (cells, cells.repartition(5))
    )
    assert (
        1e-6
        < np.linalg.norm(first - a @ b) / np.linalg.norm(a) / np.linalg.norm(b)
        < 0.1
    )
    np.testing.assert_allclose(first, second)


def test_approximate_products_with_few_inner_indices_are_exact(spark, awkward_dir):
    exact = run_sql(f"WITH {PAIRS_CTES} SELECT * FROM dense", awkward_dir)
    assert_same_rows(approx_matmul(spark, awkward_dir).toArrow(), exact)


def test_product_is_unchanged_after_shuffle_output_loss(spark, as_if_large):
    a, b = random_operands(140, 20, 3, fill=0.9)
    product = products.multiply(make_pair(spark, a, b)[0])
    before = rows(product)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(product) == before


def test_checksums_locate_corrupted_cell(spark):
    expected_sums = checksums.product_checksums(*make_pair(spark, A, B))
    product = to_cells(spark, A @ B).selectExpr("0L AS pair_id", "*")
    assert checksums.find_checksum_mismatches(product, expected_sums).isEmpty()
    corrupted = product.withColumn("v", expr("if(i = 1 AND j = 0, v + 1, v)"))
    assert rows(checksums.find_checksum_mismatches(corrupted, expected_sums)) == [
        (0, "column", 0, 44, 45),
        (0, "row", 1, 72, 73),
    ]


def test_interrupted_run_resumes_from_committed_tiles(spark, tmp_path):
    a, b = random_operands(7, 4, 9, fill=1)
    cells, pair = make_pair(spark, a, b, grid=(3, 4))
    bands = stored_tiles.store_bands(cells, str(tmp_path / "bands"))
    store = Store(spark, str(tmp_path / "tiles"))
    with stop_before_commit(after=1):
        stored_tiles.compute_missing_tiles(store, bands, pair, commits=2)
    assert 0 < store.read(stored_tiles.TILES).count() < 9
    for _ in range(2):
        stored_tiles.compute_missing_tiles(store, bands, pair)
    assert (store.version(), store.read(stored_tiles.TILES).count()) == (2, 9)
    np.testing.assert_allclose(
        to_array(stored_tiles.read_stored_product(store), (7, 9)), a @ b
    )


def test_generated_values_are_uniform_uncorrelated_and_deterministic_per_seed(spark):
    pair = multiplication.build_single_pair(spark, 110, 100, 3)
    cells = rows(generate_pairs(pair))
    assert [cell[1:4] for cell in cells] == [
        (tag, *index)
        for tag, shape in enumerate([(110, 100), (100, 3)])
        for index in np.ndindex(shape)
    ]
    a = np.array([cell[4] for cell in cells[:11_000]]).reshape(110, 100)
    value_counts = Counter(a.ravel().tolist())
    assert sorted(value_counts) == list(range(16))
    assert all(0.045 < count / a.size < 0.08 for count in value_counts.values())
    assert (a[:, 1:] == a[:, :-1]).mean() < 0.1 and (a[1:] == a[:-1]).mean() < 0.1
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert rows(generate_pairs(pair)) == cells != rows(generate_pairs(pair, seed=1))


def test_generated_pairs_round_trip_through_text(spark, awkward_dir):
    shapes = read_table(spark, awkward_dir, "matrix_pairs")
    expected = generate_pairs(shapes).withColumn("v", expr("double(v)")).toArrow()
    assert set(expected["pair_id"].to_pylist()) == {*range(10), 12, 13}
    assert_same_rows(generate_matrix_pairs(spark, awkward_dir).toArrow(), expected)


def test_text_output_matches_product(spark, awkward_dir):
    fields = (
        line.split(",")
        for (line,) in stages.write_matrix_text(spark, awkward_dir).collect()
    )
    actual = sorted((int(i), int(j), float(v)) for i, j, v in fields)
    assert actual == rows(stages.sum_terms(spark, awkward_dir))


def test_matrix_text_is_prefixed_with_pair_id(spark, tmp_path):
    cells = spark.createDataFrame(
        [(7, 1, 2, 1e7)], "pair_id long, i long, j long, v float"
    )
    write_matrix_text(cells, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["7\t1,2,1.0E7"]


def test_corpus_export_writes_matrix_lookup_tables_and_shape(spark, tmp_path):
    files = spark.createDataFrame(
        [(9, "b a b"), (4, ""), (2, "c b")], "file_id long, text string"
    )
    output_dir = str(tmp_path / "out")
    exports.export_term_file_matrix(files, output_dir)
    lines = sorted(read_output_lines(tmp_path / "out" / "matrix"))
    assert lines == ["0,0,0,1.0", "0,0,2,1.0", "0,1,0,2.0", "0,1,1,1.0"]
    assert rows(spark.read.parquet(f"{output_dir}/files")) == [(2, 0), (9, 1)]
    assert rows(spark.read.parquet(f"{output_dir}/words")) == [
        ("a", 1),
        ("b", 0),
        ("c", 2),
    ]
    assert exports.read_shape(spark, output_dir) == (2, 3)


def test_vector_export_writes_shape(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    exports.export_vectors(
        read_table(spark, awkward_dir, "embeddings"), "vec_id", "embedding", output_dir
    )
    assert exports.read_shape(spark, output_dir) == (6, 6)


def test_sparse_product_reports_skipped_rows(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    stored_matrices.multiply_sparse_pair(
        read_table(spark, awkward_dir, "sparse_cells"), output_dir
    )
    assert read_report(spark, output_dir) == {"input_rows": 49, "skipped_rows": 8}
