"""Context managers for overriding Spark configuration and injecting failures in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from textmatrix.cluster import filesystem
from textmatrix.operators import joins


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_scale_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small data: no broadcasts, salting, multiple partitions."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides), mock.patch.object(joins, "PIECE_ROWS", 3):
        yield


@contextmanager
def stop_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits, then fail once the data is written but its version is uncommitted."""
    allowed_commits = iter(range(after))
    create_file = filesystem.create_file

    def create_file_or_fail(*args):
        if next(allowed_commits, None) is None:
            raise RuntimeError("stopped on purpose")
        create_file(*args)

    with mock.patch.object(filesystem, "create_file", create_file_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
