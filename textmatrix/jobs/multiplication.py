"""Jobs that generate, load, multiply and divide matrix pairs stored as text lines.

Every job fails if its output path already exists, and writes a ``_SUCCESS`` marker only on
completion.
"""

from pyspark.sql import DataFrame, SparkSession

from textmatrix.cluster.filesystem import new_output, require_absent
from textmatrix.cluster.scratch import create_local_df, materialize, write_table
from textmatrix.operators.matrix import products, validation
from textmatrix.operators.matrix.cells import split_operands
from textmatrix.operators.matrix.division import solve_pairs
from textmatrix.operators.matrix.generation import generate_pairs
from textmatrix.operators.matrix.kernels import STANDARD_ARITHMETIC, Arithmetic
from textmatrix.sources.matrix_files import read_pair_lines, write_matrix_text
from textmatrix.sources.tables import SCHEMAS

PRODUCT_FOLDER, RUNS_FOLDER = "product", "runs"
QUOTIENT_FOLDER = "quotient"
UNSOLVED_FOLDER = "unsolved"

Grid = tuple[int, int]


class MatrixInputError(ValueError):
    """Raised when the input lines of a matrix pair fail validation."""


def generate_pair(
    spark: SparkSession, output_path: str, m: int, n: int, p: int, seed: int = 0
) -> None:
    """Write a random dense m×n matrix A and n×p matrix B as ``tag,row,col,value`` lines."""
    cells = generate_pairs(build_single_pair(spark, m, n, p), seed)
    write_matrix_text(cells.drop("pair_id"), output_path)


def multiply_pair(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    m: int,
    n: int,
    p: int,
    grid: Grid | None = None,
    arithmetic: Arithmetic = STANDARD_ARITHMETIC,
) -> None:
    """Multiply the pair in a text file or directory and write ``row,col,value`` lines.

    With a ``grid`` of output tiles, the output is dense. Otherwise only cells with at least one
    contributing term are written. Malformed or out-of-bounds cells raise ``MatrixInputError``
    before any output is written.
    """
    pair = build_single_pair(spark, m, n, p, grid)
    require_absent(spark, output_path)
    lines = read_pair_lines(spark, input_path, pair_id=0)
    validation_result = materialize(validation.validate_pairs(lines, pair))
    if failure := validation_result.filter("reason IS NOT NULL").first():
        raise MatrixInputError(
            f"{input_path} has {failure.n_bad_lines} bad line(s), "
            f"such as {failure.example!r} ({failure.reason})"
        )
    product = _compute_product(lines, validation_result, grid is not None, arithmetic)
    write_matrix_text(product.drop("pair_id"), output_path)


def multiply_pairs(
    lines: DataFrame,
    pairs: DataFrame,
    output_path: str,
    tiled: bool = False,
    arithmetic: Arithmetic = STANDARD_ARITHMETIC,
) -> None:
    """Multiply any number of matrix pairs in one job, using each pair's grid if ``tiled``.

    Writes ``pair_id<TAB>row,col,value`` lines to ``product`` and one row per pair to ``runs``. An
    invalid pair has a ``reason`` in ``runs``, produces no lines and does not affect other pairs.
    """
    with new_output(lines.sparkSession, output_path):
        validation_results = validation.validate_pairs(lines, pairs, tiled)
        valid_pairs = write_table(
            validation_results, f"{output_path}/{RUNS_FOLDER}"
        ).filter("reason IS NULL")
        product = _compute_product(lines, valid_pairs, tiled, arithmetic)
        write_matrix_text(product, f"{output_path}/{PRODUCT_FOLDER}")


def multiply_pair_files(
    spark: SparkSession,
    input_path: str,
    pairs_path: str,
    output_path: str,
    tiled: bool = False,
    arithmetic: Arithmetic = STANDARD_ARITHMETIC,
) -> None:
    """``multiply_pairs`` for ``pair_id<TAB>tag,row,col,value`` text and a table of pairs."""
    pairs = spark.read.schema(SCHEMAS["matrix_pairs"]).parquet(pairs_path)
    multiply_pairs(
        read_pair_lines(spark, input_path), pairs, output_path, tiled, arithmetic
    )


def divide_pairs(lines: DataFrame, pairs: DataFrame, output_path: str) -> None:
    """Solve AX = B for each pair where A is square, skipping invalid lines.

    Writes every cell of X to ``quotient`` as a ``pair_id<TAB>row,col,value`` line. Square pairs
    that are singular or near-singular are recorded in the ``unsolved`` table.
    """
    pairs = validation.filter_valid_pairs(pairs).filter("m = n")
    with new_output(lines.sparkSession, output_path):
        cells, unsolved = solve_pairs(validation.parse_valid_cells(lines, pairs), pairs)
        write_table(unsolved, f"{output_path}/{UNSOLVED_FOLDER}")
        write_matrix_text(cells, f"{output_path}/{QUOTIENT_FOLDER}")


def divide_pair_files(
    spark: SparkSession, input_path: str, pairs_path: str, output_path: str
) -> None:
    """Solve A·X = B for ``pair_id<TAB>tag,row,col,value`` text and a table of pairs."""
    pairs = spark.read.schema(SCHEMAS["matrix_pairs"]).parquet(pairs_path)
    divide_pairs(read_pair_lines(spark, input_path), pairs, output_path)


def load_operands(
    lines: DataFrame, pairs: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Load valid lines into the typed tables ``a`` and ``b``, and return both.

    Rejected lines are written to the ``quarantine`` table with their pair and rejection reason.
    """
    with new_output(lines.sparkSession, output_path):
        lines = validation.materialize_classified_lines(lines, pairs)
        write_table(validation.select_rejected(lines), f"{output_path}/quarantine")
        a, b = split_operands(
            validation.select_accepted(lines).select("pair_id", "tag", "i", "j", "v")
        )
        return write_table(a, f"{output_path}/a"), write_table(b, f"{output_path}/b")


def build_single_pair(
    spark: SparkSession, m: int, n: int, p: int, grid: Grid | None = None
) -> DataFrame:
    """Validate the dimensions and grid up front and return them as a single-row pairs table."""
    grid_k, grid_l = (1, 1) if grid is None else grid
    dimensions = {"m": m, "n": n, "p": p, "grid_k": grid_k, "grid_l": grid_l}
    for name, value in dimensions.items():
        if not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive integer, not {value!r}")
    columns = {name: [value] for name, value in {"pair_id": 0, **dimensions}.items()}
    return create_local_df(spark, SCHEMAS["matrix_pairs"], columns)


def _compute_product(
    lines: DataFrame, valid_pairs: DataFrame, tiled: bool, arithmetic: Arithmetic
) -> DataFrame:
    """Multiply validated pairs. Reparsing lines is cheaper than storing cells during validation."""
    cells = validation.parse_cells_unchecked(
        lines, valid_pairs.select(*products.SHAPE, "grid_k", "grid_l")
    )
    if tiled:
        return products.multiply_dense(cells, valid_pairs, arithmetic, use_grid=True)
    return products.multiply(cells, arithmetic, fills=valid_pairs)
