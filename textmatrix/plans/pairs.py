"""Queries over the matrix pairs in a data directory, which are stored as raw text lines."""

from pyspark.sql import DataFrame, SparkSession

from textmatrix.cluster.scratch import scratch_path
from textmatrix.jobs import multiplication, stored_tiles
from textmatrix.operators.matrix import checksums, products, tiles
from textmatrix.operators.matrix.cells import as_pair
from textmatrix.operators.matrix.generation import generate_pairs
from textmatrix.operators.matrix.kernels import STANDARD_ARITHMETIC, Arithmetic
from textmatrix.operators.matrix.validation import validate_pairs, audit_lines
from textmatrix.plans import inputs
from textmatrix.sources.matrix_files import read_matrix_text, write_matrix_text
from textmatrix.sources.store import Store
from textmatrix.sources.tables import read_table


def _run_matmul_job(
    spark: SparkSession,
    data_dir: str,
    tiled: bool = False,
    arithmetic: Arithmetic = STANDARD_ARITHMETIC,
) -> DataFrame:
    """Run the multiplication job and return the cells that it wrote."""
    output_path = scratch_path(spark, "products")
    lines, pairs = inputs.read_lines_and_pairs(spark, data_dir)
    multiplication.multiply_pairs(lines, pairs, output_path, tiled, arithmetic)
    value_type = "float" if arithmetic.single_precision else "double"
    schema = f"pair_id long, i long, j long, v {value_type}"
    return read_matrix_text(
        spark, f"{output_path}/{multiplication.PRODUCT_FOLDER}", schema
    )


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each valid pair, returning only cells with at least one partial product."""
    return _run_matmul_job(spark, data_dir)


def matmul_tiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense product of each valid pair using its tile grid."""
    return _run_matmul_job(spark, data_dir, tiled=True)


def matmul_missing_as_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``matmul``, treating missing cells as 1 and multiplying duplicate cells."""
    return _run_matmul_job(spark, data_dir, arithmetic=Arithmetic(missing_as_one=True))


def matmul_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``matmul`` in single precision, summing each cell's terms by ascending inner index."""
    return _run_matmul_job(
        spark, data_dir, arithmetic=Arithmetic(single_precision=True)
    )


def matmul_missing_as_one_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``matmul_missing_as_one`` in single precision, to reproduce results computed that way."""
    arithmetic = Arithmetic(missing_as_one=True, single_precision=True)
    return _run_matmul_job(spark, data_dir, arithmetic=arithmetic)


def matmul_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that ``matmul_tiled`` rejects, with the reason and an example bad line."""
    validated_pairs = validate_pairs(
        *inputs.read_lines_and_pairs(spark, data_dir), with_grid=True
    )
    return validated_pairs.filter("reason IS NOT NULL").select(
        "pair_id", "reason", "n_bad_lines", "example"
    )


def matrix_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve ``A @ X = B`` for each pair whose A is square and sufficiently well-conditioned."""
    output_path = scratch_path(spark, "quotients")
    multiplication.divide_pairs(
        *inputs.read_lines_and_pairs(spark, data_dir), output_path
    )
    quotient_path = f"{output_path}/{multiplication.QUOTIENT_FOLDER}"
    return read_matrix_text(
        spark, quotient_path, "pair_id long, i long, j long, v double"
    )


def generate_matrix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random dense operands for each declared shape and write them as ``matmul`` input."""
    output_path = scratch_path(spark, "generated_pairs")
    write_matrix_text(
        generate_pairs(read_table(spark, data_dir, "matrix_pairs")), output_path
    )
    return read_matrix_text(
        spark, output_path, "pair_id long, tag int, i long, j long, v double"
    )


def read_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed cells and quarantine all other lines."""
    output_path = scratch_path(spark, "operands")
    a, b = multiplication.load_operands(
        *inputs.read_lines_and_pairs(spark, data_dir), output_path
    )
    return as_pair(a, b).select("pair_id", "tag", "i", "j", "v")


def audit_matrix_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each pair's input lines without computing the product."""
    return audit_lines(*inputs.read_lines_and_pairs(spark, data_dir))


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the operands as row bands of A and column bands of B."""
    cells, _ = inputs.read_cells_and_pairs(spark, data_dir, with_grid=True)
    bands = stored_tiles.store_bands(cells, scratch_path(spark, "bands"))
    return bands.select("pair_id", "tag", "band", "local_idx", "t", "v")


def tile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input cells and multiplications per tile, for evaluating a tile grid."""
    return tiles.compute_tile_loads(
        *inputs.read_cells_and_pairs(spark, data_dir, with_grid=True)
    )


def product_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the products as dense tiles, stored so that an interrupted run can resume."""
    cells, pairs = inputs.read_cells_and_pairs(spark, data_dir, with_grid=True)
    store = Store(spark, scratch_path(spark, "product_tiles"))
    bands = tiles.assign_bands(tiles.with_grid_tile_sizes(cells))
    stored_tiles.compute_missing_tiles(store, bands, pairs)
    return store.read(stored_tiles.TILES).select(
        *tiles.TILE_KEY, "height", "width", "cells"
    )


def product_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected row and column sums of each product."""
    return checksums.product_checksums(*inputs.read_cells_and_pairs(spark, data_dir))


def matrix_power(spark: SparkSession, data_dir: str, exponent: int = 8) -> DataFrame:
    """Raise A to ``exponent`` for each pair whose A is square."""
    return products.matrix_power(
        *inputs.read_cells_and_pairs(spark, data_dir), exponent
    )


def approx_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each product to within ``0.1 * ||A|| * ||B||``, sampling large inner dimensions."""
    return products.approximate_product(*inputs.read_cells_and_pairs(spark, data_dir))
