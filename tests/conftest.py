import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.conditions import large_scale_paths
from textmatrix.cluster.scratch import temporary_scratch
from textmatrix.cluster.session import DEFAULTS
from textmatrix.operators.matrix import vectors

pytest.register_assert_rewrite("tests.comparison")

# Test jobs are short and small, so favor fast JIT compilation over peak JVM performance.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC "
    "-XX:MetaspaceSize=512m"
)


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    os.environ.setdefault("JDK_JAVA_OPTIONS", FAST_JVM_OPTIONS)
    conf = {
        **DEFAULTS,
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    spark = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with temporary_scratch(session):
        yield session


@pytest.fixture
def as_if_large(spark):
    with large_scale_paths(spark):
        yield


@pytest.fixture
def as_if_wide(monkeypatch):
    """Force the wide-matrix code paths on matrices with only a few columns."""
    monkeypatch.setattr(vectors, "MAX_COLUMNS", 1)


@pytest.fixture(scope="session")
def data_root():
    hint = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(hint, pytrace=False)


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
