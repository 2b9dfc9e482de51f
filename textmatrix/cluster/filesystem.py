"""Existence checks, success markers and renames for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_SUCCESS"
ATTEMPT_PREFIX = "_attempt-"


def jvm_class(spark: SparkSession, name: str):
    """Return the JVM class with the given fully qualified name."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists. Jobs never overwrite existing data."""
    if exists(spark, path):
        raise FileExistsError(f"output path {path} already exists")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed job."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker, if missing, so readers know ``folder`` is complete."""
    if not is_complete(spark, folder):
        create_file(spark, f"{folder}/{COMPLETE_MARKER}")


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[None]:
    """Raise if ``folder`` already exists; otherwise mark it complete when the block succeeds."""
    require_absent(spark, folder)
    yield
    mark_complete(spark, folder)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden sibling staging path and rename it to ``path`` when the block succeeds.

    An interrupted attempt leaves no partial output at ``path``, so a retry needs no cleanup.
    """
    require_absent(spark, path)
    fs, target = resolve_hadoop_path(spark, path)
    parent = fs.makeQualified(target).getParent().toString()
    staging_path = f"{parent}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    yield staging_path
    require_absent(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], target):
        raise OSError(f"could not rename {staging_path} to {path}")
