"""Tests for joins, row numbering, range operators and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    spark_partition_id,
)

from tests.comparison import rows
from tests.conditions import settings
from textmatrix.cluster import scratch
from textmatrix.cluster.partitioning import estimate_stored_bytes
from textmatrix.operators import joins
from textmatrix.operators.ordering import with_row_number
from textmatrix.operators.ranges import expand_range, split_by_range

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def make_skewed_df(spark, n_rows, value_col):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"id AS {value_col}"
    )


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 60, "x").union(
        spark.range(20).selectExpr("nullif(id % 2 * 99, 0)", "1")
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS y")
    actual = joins.attach(df, lookup_df, ["key"], how)
    expected = df.join(lookup_df, "key", how)
    assert sorted(actual.collect(), key=repr) == sorted(expected.collect(), key=repr)


@pytest.mark.parametrize(
    ("n_rows", "payload"), [(300_000, "0"), (200, "array(struct(repeat('x', 50000)))")]
)
def test_highly_compressed_lookup_is_not_broadcast(spark, n_rows, payload):
    keys_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id div 500 AS i", "id % 500 AS j"
    )
    lookup_df = scratch.materialize(keys_df.withColumn("payload", expr(payload)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert estimate_stored_bytes(lookup_df) < 1 << 20
        joined_df = joins.attach(keys_df.limit(3), lookup_df, ["i", "j"])
        assert len(joined_df.collect()) == 3
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_iteration_scratch_keeps_only_latest_iteration(spark):
    iteration_scratch = scratch.IterationScratch(spark)
    df = spark.range(3)
    files = []
    for _ in range(3):
        with iteration_scratch.next():
            df = scratch.materialize(df.selectExpr("id + 1 AS id"))
        files.append(Path(df.inputFiles()[0].removeprefix("file:")))
    assert [file.exists() for file in files] == [False, False, True]
    assert rows(df) == [(3,), (4,), (5,)]


def test_lookup_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "PIECE_ROWS", 200)
    with settings(spark, NO_BROADCAST):
        joined_df = joins.attach(
            make_skewed_df(spark, 30_000, "x"), spark.range(30_000).toDF("key"), ["key"]
        )
        assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize(("n_left", "n_right"), [(400, 400), (2, 40_000), (40_000, 2)])
def test_salted_join_handles_skew_on_either_side(spark, monkeypatch, n_left, n_right):
    monkeypatch.setattr(joins, "PIECE_ROWS", 200)
    left = make_skewed_df(spark, n_left, "x")
    right = make_skewed_df(spark, n_right, "y")
    with settings(spark, NO_BROADCAST):
        joined_df = joins.salted_join(left, right, ["key"])
        assert rows(joined_df) == rows(left.join(right, "key"))
        assert max_partition_fraction(joined_df) < 0.2


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint and int"):
        joins.attach(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_row_numbers_and_running_totals_span_files(spark, as_if_large):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS x")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        numbered_df = with_row_number(df, [desc("x")], running="x")
    assert rows(numbered_df) == [
        (x, 1000 - x, sum(range(x, 1000))) for x in range(1000)
    ]


def test_large_range_is_expanded_across_partitions(spark):
    df = spark.createDataFrame([(0,), (-1,), (None,), (1,), (400_001,)], "size long")
    expanded_df = expand_range(df, "size", "k")
    summary_df = expanded_df.groupBy("size").agg(
        count("k"), count_distinct("k"), F.max("k")
    )
    assert rows(summary_df) == [(1, 1, 1, 0), (400_001, 400_001, 400_001, 400_000)]
    assert max_partition_fraction(expanded_df) < 0.3


@pytest.mark.parametrize(
    "values", [[5], [1, 2, 3, 4, 5, 6, 7], [-(2**63), 0, 2**63 - 1]]
)
def test_split_by_range_includes_each_row_exactly_once(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x long")
    splits = split_by_range(df, col("x"), 3)
    assert len(splits) == 3
    assert [x for split in splits for (x,) in rows(split)] == values


def test_temporary_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    with scratch.temporary_scratch(spark):
        scratch.materialize(spark.range(3))
        assert set(checkpoint_dir.rglob("*.parquet")) > files_before
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(mock_spark, "table")
