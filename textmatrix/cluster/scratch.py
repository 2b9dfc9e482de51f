"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused across steps or iterations are written once as Parquet. This truncates their
lineage, survives executor loss, and gives the optimizer size statistics for downstream joins.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textmatrix.cluster.filesystem import resolve_hadoop_path
from textmatrix.cluster.session import configured

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_GROUP_VALUES = 1 << 22

_RUN_FOLDER = f"textmatrix-{uuid.uuid4().hex}"
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="textmatrix-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(_local_folder().name).as_uri()


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in this run's own folder under ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    scratch_dir = _block_folder.get() or f"{_shared_folder(spark)}/{_RUN_FOLDER}"
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect intermediate tables to a new directory that is deleted on exit.

    Any result needed afterwards must be written elsewhere before the context exits.
    """
    scratch_dir = scratch_path(spark, "block")
    token = _block_folder.set(scratch_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files when the query ends.

    Otherwise the files remain until garbage collection, so peak disk usage across consecutive
    steps is the sum of their shuffles instead of the largest one.
    """
    return configured(spark, SHUFFLE_CLEANUP_SETTING, "true")


class IterationScratch:
    """Scratch space for a loop where each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: str | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Use a new scratch directory for this iteration and delete the previous one on success."""
        scratch_dir = scratch_path(self._spark, "pass")
        token = _block_folder.set(scratch_dir)
        try:
            yield
        finally:
            _block_folder.reset(token)
        if self._previous:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self._previous)
            fs.delete(hadoop_path, True)
        self._previous = scratch_dir


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def write_table(
    df: DataFrame,
    path: str,
    row_values: int | None = None,
    file_rows: int | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it.

    For rows with long arrays, pass the maximum array length as ``row_values``. This keeps row
    groups small, because readers decode thousands of rows at once regardless of compressed size.
    ``file_rows`` limits the rows per file, and therefore the rows per read task.
    """
    writer = df.write.option("maxRecordsPerFile", file_rows) if file_rows else df.write
    if row_values:
        rows_per_group = max(1, ROW_GROUP_VALUES // row_values)
        writer = writer.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, row_values: int | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    return write_table(df, scratch_path(df.sparkSession, "table"), row_values)


def materialize_in_stages(
    spark: SparkSession, step: Callable[[Column], DataFrame], n_waves: int, *keys: str
) -> DataFrame:
    """Materialize ``step`` one hash bucket at a time to limit intermediate disk usage.

    ``keys`` are hashed into ``n_waves`` buckets, and ``step`` receives a filter predicate for each.
    A bucket's shuffle files and intermediate tables are deleted before the next one starts.
    """
    results = []
    for bucket in range(n_waves):
        in_bucket = pmod(xxhash64(lit("wave"), *keys), lit(n_waves)) == bucket
        path = scratch_path(spark, "wave")
        with temporary_scratch(spark), shuffle_cleanup(spark):
            results.append(write_table(step(in_bucket), path))
    return functools.reduce(DataFrame.union, results)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its plan contains only scans, filters, projections and unions."""
    return (
        df
        if _is_scan_only(df._jdf.queryExecution().optimizedPlan())
        else materialize(df)
    )


def _is_scan_only(plan) -> bool:
    if plan.nodeName() not in ("Project", "Filter", "Union"):
        return plan.nodeName() in ("LogicalRelation", "LocalRelation")
    children = plan.children()
    return all(_is_scan_only(children.apply(i)) for i in range(children.size()))


def create_local_df(
    spark: SparkSession, schema: str, columns: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Create a small DataFrame from driver-side ``columns``, or an empty one if omitted."""
    struct = StructType.fromDDL(schema)
    data = {name: [] if columns is None else columns[name] for name in struct.names}
    return spark.createDataFrame(pa.table(data, schema=to_arrow_schema(struct)), struct)
