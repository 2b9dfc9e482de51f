"""Matrices as text: ``tag,row,col,value`` lines for operands, ``row,col,value`` for products.

Files that hold many pairs put the pair's id and a tab before each line. A folder per pair would
turn a million small pairs into a million small files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, replace, size, split, when
from pyspark.sql.types import StructType

from textmatrix.cluster.filesystem import require_absent
from textmatrix.sources.text_files import read_lines


def write_matrix_text(cells: DataFrame, path: str) -> None:
    """Write ``(i, j, v)`` to a new folder, prefixed with ``pair_id`` and ``tag`` if present.

    Values use JVM formatting for their type: ``23`` for an integer, ``23.0`` and ``1.0E7`` for a
    float or double, always with enough precision to round-trip.
    """
    require_absent(cells.sparkSession, path)
    line = concat_ws(
        ",", *[name for name in ("tag", "i", "j", "v") if name in cells.columns]
    )
    if "pair_id" in cells.columns:
        line = concat_ws("\t", "pair_id", line)
    cells.select(line).write.text(path)


def read_matrix_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_matrix_text``; ``schema`` lists the written columns in order.

    Lines are not validated. Use ``classify_lines`` for external input.
    """
    fields = split(replace("value", lit("\t"), lit(",")), ",")
    return spark.read.text(path).select(
        *[
            fields[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(StructType.fromDDL(schema))
        ]
    )


def read_pair_lines(
    spark: SparkSession, path: str, pair_id: int | None = None
) -> DataFrame:
    """Read unvalidated ``(pair_id, line)`` rows from text files.

    If ``pair_id`` is given, it applies to all lines. Otherwise the ID is parsed from each line's
    prefix, and is null if the prefix is missing or invalid.
    """
    lines = read_lines(spark, path)
    if pair_id is not None:
        return lines.select(lit(pair_id).cast("long").alias("pair_id"), "line")
    fields = split("line", "\t", 2)
    parsed_id = when(size(fields) == 2, fields[0].try_cast("long"))
    return lines.select(
        parsed_id.alias("pair_id"),
        when(parsed_id.isNull(), col("line")).otherwise(fields[1]).alias("line"),
    )
