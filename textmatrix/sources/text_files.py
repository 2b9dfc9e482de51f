"""Text input and tab-separated text output.

A corpus comes in one of two formats: ``text``, a file or a directory of UTF-8 files, or
``parquet``, a table with one row ``(file_id, file_name, body)`` per file. In both, hidden files
are skipped and a leading byte-order mark (BOM) is stripped from the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    monotonically_increasing_id,
    split,
    when,
)

from textmatrix.cluster.filesystem import require_absent
from textmatrix.cluster.partitioning import repartition_if_needed
from textmatrix.cluster.scratch import create_local_df, materialize
from textmatrix.functions.text import BYTE_ORDER_MARK
from textmatrix.operators.joins import attach
from textmatrix.operators.text.lines import lines_with_offsets, filter_visible_files
from textmatrix.sources.positioned_lines import (
    SPLIT_BYTES,
    read_positioned_lines,
    filter_hidden_files,
)
from textmatrix.sources.tables import SCHEMAS

INPUT_FORMATS = ("text", "parquet")
CHUNK_LINES = 1 << 16


def check_input_format(input_format: str) -> None:
    """Raise ``ValueError`` for an unknown corpus format."""
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"input_format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet corpus and return its non-hidden files with a ``text`` column."""
    return filter_visible_files(
        repartition_if_needed(
            spark.read.schema(SCHEMAS["corpus_files"]).parquet(path), "file_id"
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as one row per ``line``, splitting on LF, CRLF or CR."""
    return filter_hidden_files(spark.read.text(path)).select(col("value").alias("line"))


def read_texts(spark: SparkSession, path: str, input_format: str = "text") -> DataFrame:
    """Read a corpus as ``text`` rows: one per file for Parquet input, one per line for text."""
    check_input_format(input_format)
    if input_format == "parquet":
        return read_file_table(spark, path).select("text")
    return read_lines(spark, path).toDF("text")


def read_lines_with_offsets(
    spark: SparkSession,
    path: str,
    input_format: str = "text",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read every line of a corpus with its starting byte offset within its file.

    The columns are ``(file, byte_offset, line)``, where ``file`` is a URI, or
    ``(file_id, byte_offset, line)`` for Parquet input.
    """
    check_input_format(input_format)
    if input_format == "parquet":
        return lines_with_offsets(
            read_file_table(spark, path), "body", keep=["file_id"]
        )
    return read_positioned_lines(spark, [path], split_bytes)


def write_kv_text(df: DataFrame, path: str) -> None:
    """Write the columns as unquoted tab-separated lines to a new directory, preserving order."""
    require_absent(df.sparkSession, path)
    df.select(concat_ws("\t", *df.columns)).write.text(path)


def write_kv_files(df: DataFrame, path: str, file: str, n_files: int) -> None:
    """Write like ``write_kv_text``, with one part file per value of the ``file`` column.

    Rows must be sorted by ``file`` and then by enough columns to break all ties. Lines are
    concatenated into large chunks in parallel, so each file's write task only sorts the chunks.
    """
    require_absent(df.sparkSession, path)
    line = concat_ws("\t", *df.drop(file).columns).alias("line")
    chunks = (
        df.select(
            col(file).alias("file"), monotonically_increasing_id().alias("place"), line
        )
        .groupBy("file", expr(f"place div {CHUNK_LINES} AS chunk"))
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, line))).line, '\n') AS text"
            )
        )
    )
    chunks.repartitionById(n_files, "file").sortWithinPartitions("chunk")[
        ["text"]
    ].write.text(path)


def read_kv_text(spark: SparkSession, path: str, **types: str) -> DataFrame:
    """Read the output of ``write_kv_text`` and add each line's position.

    ``types`` maps column names to data types, in column order. Three columns are appended:
    ``part``, the part number from the file name; ``part_pos``, the 1-based line number within
    that file; and ``pos``, the line number across all files in order.
    """
    fields = split("line", "\t", len(types))
    columns = [
        fields[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(types.items())
    ]
    return _read_numbered_lines(spark, path).select(*columns, "part", "part_pos", "pos")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number lines within each split, then offset by the line counts of the preceding splits."""
    # Materialize because two scans are not guaranteed to use the same split boundaries.
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_name AS file",
            "_metadata.file_size AS file_bytes",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS row_id",
            "value",
        )
    )
    splits = (
        lines.groupBy("file", "file_bytes", "split")
        .agg(
            expr("int(regexp_extract(file, '[0-9]+', 0)) AS part"),
            expr("min(row_id) AS first_id"),
            expr("count(*) AS n_lines"),
            expr("sum(octet_length(value) + 1) AS n_bytes"),
        )
        .toArrow()
        .to_pandas()
        .sort_values(["part", "file", "split"])
    )
    per_file = splits.groupby("file")
    splits["before"] = splits.n_lines.cumsum() - splits.n_lines
    splits["before_in_file"] = per_file.n_lines.cumsum() - splits.n_lines
    # The line reader drops U+FEFF at the start of a file, but here it belongs to the first key.
    splits["lost_mark"] = (splits.split == 0) & (
        per_file.n_bytes.transform("sum") < splits.file_bytes
    )
    split_offsets = create_local_df(
        spark,
        "file string, split long, part int, first_id long, before long, before_in_file long, "
        "lost_mark boolean",
        splits,
    )
    bom_prefix = when(
        expr("lost_mark AND row_id = first_id"), BYTE_ORDER_MARK
    ).otherwise("")
    return attach(lines, split_offsets, ["file", "split"]).select(
        concat(bom_prefix, "value").alias("line"),
        "part",
        expr("row_id - first_id + before_in_file + 1 AS part_pos"),
        expr("row_id - first_id + before + 1 AS pos"),
    )
