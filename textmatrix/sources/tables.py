"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "corpus_files": (
        "file_id long, folder string, file_name string, body string, added_at timestamp, "
        "topic string"
    ),
    "file_changes": (
        "change_id long, file_id long, file_name string, body string, changed_at timestamp"
    ),
    "feed_lines": (
        "line_id long, channel string, line string, written_at timestamp, received_at timestamp"
    ),
    "saved_counts": "run_id long, cnt long, word string",
    "documents": "doc_id long, text string, lang string",
    "matrix_pairs": "pair_id long, m long, n long, p long, grid_k long, grid_l long",
    "matrix_lines": "pair_id long, line string",
    "sparse_cells": "tag int, i long, j long, v double",
    "cell_updates": "update_id long, tag int, i long, j long, v double, changed_at timestamp",
    "tall_cells": "i long, j long, v double",
    "weight_cells": "i long, j long, v double",
    "vector_cells": "i long, v double",
    "embeddings": "vec_id long, embedding array<float>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
