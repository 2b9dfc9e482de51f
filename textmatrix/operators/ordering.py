"""Global sorting and row numbering without single-partition windows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from textmatrix.cluster.scratch import (
    create_local_df,
    materialize,
    scratch_path,
    ensure_materialized,
    write_table,
)
from textmatrix.operators.joins import attach

# Groups with more rows than this are sorted across multiple tasks.
WINDOW_ROWS = 100_000
# Number of narrow rows that one task can sort or aggregate in a few hundred megabytes.
RANGE_ROWS = 1 << 19


def frequency_order() -> list[Column]:
    """Return sort columns for descending count, breaking ties by the word's UTF-8 bytes."""
    return [desc("cnt"), asc("word")]


def sort_by_key(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Sort ascending by ``key``. Strings compare by UTF-8 bytes, so ``as_text`` gives 0, 12, 6."""
    return df.orderBy(col(key).cast("string") if as_text else key)


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Return ``(cnt, word)`` globally sorted by descending frequency."""
    return counts.select("cnt", "word").orderBy(*frequency_order())


def sort_by_count_bucketed(counts: DataFrame, buckets: int = 3) -> DataFrame:
    """Return ``(bucket, cnt, word)`` sorted by bucket (``cnt % buckets``), then by frequency.

    The sort is range-partitioned, so the large bucket of words that occur once spans many tasks.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be positive, not {buckets}")
    bucket = pmod("cnt", lit(buckets)).cast("int").alias("bucket")
    return counts.select(bucket, "cnt", "word").orderBy("bucket", *frequency_order())


def in_bounded_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order``, with at most about ``RANGE_ROWS`` rows per partition.

    Spark sizes tasks by compressed bytes, which can mean tens of millions of narrow, compressible
    rows per task, so this uses the row count. Grouping by ``order`` needs no further shuffle.
    """
    spark = df.sparkSession
    rows = write_table(df, scratch_path(spark, "table"), file_rows=RANGE_ROWS // 2)
    if (n_ranges := math.ceil(rows.count() / RANGE_ROWS)) <= 1:
        return rows
    return rows.repartitionByRange(
        max(n_ranges, spark.sparkContext.defaultParallelism), *order
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], running: str | None = None
) -> DataFrame:
    """Add ``pos``, the 1-based row number by ``order``, which must have no ties.

    If ``running`` names an integer column, add its inclusive cumulative sum as ``running_<name>``.
    """
    return with_presorted_row_number(df.orderBy(*order), running)


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add ``pos``, the 1-based row number by ``order`` within each group of non-null ``keys``.

    Only exact duplicates may tie. Groups with more than ``max_window_rows`` rows are
    range-partitioned across tasks, even if all their rows are identical.
    """
    df = ensure_materialized(df)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    large_groups = materialize(group_sizes.where(col("_size") > max_window_rows))
    if large_groups.isEmpty():
        return df.withColumn("pos", row_number.cast("long"))

    large_groups = with_row_number(large_groups, keys, running="_size")
    large_groups = materialize(
        large_groups.selectExpr(*keys, "running__size - _size AS _before")
    )
    large_group_rows = attach(
        df.withColumn("_task", spark_partition_id()), large_groups, keys
    )
    numbered_large = with_row_number(
        large_group_rows, [*keys, *order, "_task"]
    ).withColumn("pos", expr("pos - _before"))
    numbered_small = attach(df, large_groups, keys, "anti").withColumn(
        "pos", row_number
    )
    return numbered_large.select(*df.columns, "pos").unionByName(numbered_small)


def with_presorted_row_number(df: DataFrame, running: str | None = None) -> DataFrame:
    """Like ``with_row_number``, but for a DataFrame that is already sorted.

    Each sorted partition is written to a file. A row's number is its index in that file plus the
    row counts of preceding files, so only one summary row per file is collected to the driver.
    """
    rows = materialize(df).selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    file_stats = (
        rows.groupBy("_file")
        .agg(
            expr("int(regexp_extract(_file, '[0-9]+', 0)) AS part"),
            expr("count(*) AS n_rows"),
            expr(f"coalesce(sum({running or 0}), 0) AS total"),
        )
        .toArrow()
        .to_pandas()
        .sort_values(["part", "_file"])
    )
    file_stats["_rows_before"] = file_stats.n_rows.cumsum() - file_stats.n_rows
    file_stats["_total_before"] = file_stats.total.cumsum() - file_stats.total
    file_offsets = create_local_df(
        df.sparkSession,
        "_file string, _rows_before long, _total_before long",
        file_stats,
    )
    new_cols = [expr("_rows_before + _index + 1 AS pos")]
    if running:
        file_cumsum = F.sum(running).over(Window.partitionBy("_file").orderBy("_index"))
        new_cols.append(
            (col("_total_before") + file_cumsum).alias(f"running_{running}")
        )
    return attach(rows, file_offsets, ["_file"]).select(*df.columns, *new_cols)


def index_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """Assign a zero-based index to each distinct value of ``column``, in ascending order."""
    numbered = with_row_number(df.select(column).distinct(), [column])
    return numbered.select(column, (col("pos") - 1).alias(name))
