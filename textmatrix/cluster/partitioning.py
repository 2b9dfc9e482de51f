"""Table size estimation and partition sizing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
ADAPTIVE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Bounds on the on-disk bytes per task. Below the minimum, task overhead outweighs the speedup.
MIN_TASK_BYTES = 128 * 1024
MAX_TASK_BYTES = 64 * 1024 * 1024
# Spark's minimum file split size under the default configuration.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Maximum uncompressed size of a broadcast table, as a multiple of the broadcast threshold.
MAX_BROADCAST_EXPANSION = 8
# Per-row hash table overhead, excluding the values.
ROW_OVERHEAD_BYTES = 32


def estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of a stored table, scaled to the selected columns."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table suits ``spark.sql.autoBroadcastJoinThreshold``, packed and unpacked.

    File sizes alone prove nothing: tens of millions of regular keys compress to a few megabytes.
    So a table with small files is also read once, to add up the size of its rows in memory.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_stored_bytes(df) > threshold:
        return False
    memory_bytes = (
        df.coalesce(1).agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0
    )
    return memory_bytes <= MAX_BROADCAST_EXPANSION * threshold


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df``."""
    field_sizes = (
        _uncompressed_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return sum(field_sizes, lit(ROW_OVERHEAD_BYTES).cast("long"))


def _uncompressed_bytes(col: Column, dtype: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(dtype, (StringType, BinaryType)):
        data_bytes = octet_length(col)
    elif isinstance(dtype, StructType):
        data_bytes = sum(
            (_uncompressed_bytes(col[f.name], f.dataType) for f in dtype), slot_bytes
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        data_bytes = slot_bytes * array_size(col)
    elif isinstance(dtype, ArrayType):
        data_bytes = aggregate(
            col,
            slot_bytes,
            lambda acc, x: acc + _uncompressed_bytes(x, dtype.elementType),
        )
    else:
        return slot_bytes
    return slot_bytes + coalesce(data_bytes, lit(0))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds a compute-heavy stage.

    An explicit count stops adaptive query execution from coalescing the partitions by size.
    Uses the session's configured count, with a minimum of one partition per core.
    """
    counts = (
        int(spark.conf.get(key, None) or 0)
        for key in (SHUFFLE_SETTING, ADAPTIVE_SETTING)
    )
    return max(*counts, spark.sparkContext.defaultParallelism)


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count based on a stored table's size.

    Uses up to one partition per core, or more if needed to stay within ``MAX_TASK_BYTES``.
    """
    size_bytes = estimate_stored_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, size_bytes // MIN_TASK_BYTES),
        math.ceil(size_bytes / MAX_TASK_BYTES),
    )


def choose_loop_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a table that is iteratively joined to its own aggregates.

    Prefers the session's shuffle partition count when reasonable, because aggregates are then
    already partitioned for the next join. Otherwise falls back to ``choose_partition_count``.
    """
    spark = df.sparkSession
    recommended = choose_partition_count(df)
    configured = int(spark.conf.get(SHUFFLE_SETTING))
    max_partitions = 4 * max(recommended, spark.sparkContext.defaultParallelism)
    return configured if recommended <= configured <= max_partitions else recommended


def repartition_if_needed(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition a stored table if it has too few row groups to keep most cores busy.

    Other tables, including any that need more than one task per core, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = choose_partition_count(df)
    if (
        not 1 < target_partitions <= cores
        or 2 * len(df.inputFiles()) > target_partitions
    ):
        return df
    if 2 * estimate_stored_bytes(df) > target_partitions * MIN_SPLIT_BYTES:
        # There are enough splits, but some may be empty: each row group belongs to only one.
        if (
            2 * df.selectExpr("spark_partition_id()").distinct().count()
            > target_partitions
        ):
            return df
    return df.repartition(target_partitions, *keys)
