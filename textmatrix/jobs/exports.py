"""Jobs that export data as matrix operands for the multiplication jobs."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit

from textmatrix.cluster.filesystem import create_file, new_output, read_file
from textmatrix.cluster.scratch import write_table
from textmatrix.functions.matrix_text import TAG_A
from textmatrix.operators.matrix.cells import vectors_to_cells
from textmatrix.operators.text.weights import file_word_counts, term_file_matrix
from textmatrix.sources.matrix_files import write_matrix_text

MATRIX_FOLDER, SHAPE_FILE = "matrix", "shape.json"


def export_term_file_matrix(files: DataFrame, output_path: str) -> DataFrame:
    """Export the file-by-word counts as a left operand and return the cells with files and words.

    The output contains the ``matrix`` text, its shape, and ``files`` and ``words`` lookup tables.
    """
    with new_output(files.sparkSession, output_path):
        matrix = term_file_matrix(file_word_counts(files))
        n_rows = write_table(matrix.files, f"{output_path}/files").count()
        n_cols = write_table(matrix.words, f"{output_path}/words").count()
        _write_left_operand(matrix.cells, n_rows, n_cols, output_path)
    return matrix.cells


def export_vectors(
    df: DataFrame, row_col: str, vector_col: str, output_path: str
) -> None:
    """Export a table with one vector per ``row_col`` index as a left operand, with its shape."""
    with new_output(df.sparkSession, output_path):
        n_rows, n_cols = df.select(
            F.max(row_col) + 1, F.max(array_size(vector_col))
        ).first()
        cells = vectors_to_cells(df, row_col, vector_col)
        _write_left_operand(cells, n_rows or 0, n_cols or 0, output_path)


def read_shape(spark: SparkSession, output_path: str) -> tuple[int, int]:
    """Read the ``(rows, columns)`` shape of an exported matrix."""
    shape = json.loads(read_file(spark, f"{output_path}/{SHAPE_FILE}"))
    return shape["rows"], shape["columns"]


def _write_left_operand(
    cells: DataFrame, n_rows: int, n_cols: int, output_path: str
) -> None:
    write_matrix_text(
        cells.withColumn("tag", lit(TAG_A)), f"{output_path}/{MATRIX_FOLDER}"
    )
    shape_json = json.dumps({"rows": n_rows, "columns": n_cols})
    create_file(cells.sparkSession, f"{output_path}/{SHAPE_FILE}", shape_json)
