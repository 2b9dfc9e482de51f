import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.samples import EDGE_CASE_DOCUMENTS, sort_rows, table, collect_sorted
from textmatrix.cluster.scratch import create_local_df
from textmatrix.llm import queries, sharding
from textmatrix.llm.sharding import fisher_yates, write_shards


def positions_after_swaps(draws):
    elements = list(range(len(draws)))
    for i, j in enumerate(draws):
        elements[i], elements[j] = elements[j], elements[i]
    return np.argsort(elements).tolist()


def assert_balanced_and_contiguous(sharded_df, n_shards):
    positions = sorted(collect_sorted(sharded_df.select("shard", "slot")))
    shard_sizes = [sum(shard == k for shard, _ in positions) for k in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert positions == [
        (k, slot) for k, size in enumerate(shard_sizes) for slot in range(size)
    ]


def test_fisher_yates_matches_in_place_swaps(spark):
    rng = random.Random(0)
    cases = [
        list(c)
        for n in range(1, 7)
        for c in itertools.product(*map(range, range(1, n + 1)))
    ]
    cases += [
        [rng.randint(0, step) for step in range(20_000)],
        [0, *range(1024)],
        [0] * 100,
        [],
    ]
    draws_df = create_local_df(spark, "draws array<int>", {"draws": cases})
    actual = draws_df.select("draws", fisher_yates(col("draws"))).collect()
    assert [positions for _, positions in actual] == [
        positions_after_swaps(case) for case, _ in actual
    ]


def test_write_shards_preserves_edge_case_rows_and_sorts_files_by_slot(spark, tmp_path):
    docs = table(spark, [*EDGE_CASE_DOCUMENTS, *((k, f"text {k}") for k in range(200))])
    docs = docs.selectExpr(
        "*", "map(1, doc_id) AS `a.b`", "'old' AS shard", "1 hash", "2 bucket"
    )
    sharded_df = write_shards(docs, f"{tmp_path}/out", n_shards=4, bucket_bytes=30_000)
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        docs.drop("shard")
    )
    assert_balanced_and_contiguous(sharded_df, 4)
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        slots = [
            pq.read_table(file)["slot"].to_pylist()
            for file in sorted(shard_dir.glob("part-*"))
        ]
        assert len(slots) > 1 and sum(slots, []) == list(range(sum(map(len, slots))))
    with pytest.raises(FileExistsError):
        write_shards(docs, f"{tmp_path}/out", n_shards=4)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    def get_shuffled_ids(name, n_partitions, seed):
        sharded_df = write_shards(
            spark.range(0, 4000, 1, n_partitions), f"{tmp_path}/{name}", 4, seed
        )
        return sharded_df.orderBy("shard", "slot").toArrow()["id"].to_numpy()

    baseline = get_shuffled_ids("a", 1, 7)
    same_seed = get_shuffled_ids("b", 5, 7)
    other_seed = get_shuffled_ids("c", 5, 8)
    assert np.array_equal(baseline, same_seed)
    # Each correlation has a standard deviation of 0.016 if the order is random.
    for other_order in (np.arange(4000), np.roll(baseline, 1), other_seed):
        assert abs(np.corrcoef(baseline, other_order)[0, 1]) < 0.06


def test_duplicate_rows_are_distributed_across_all_buckets(
    spark, as_if_large, tmp_path
):
    docs = table(spark, [(None, "again")] * 3000 + [(k, "once") for k in range(1000)])
    sharded_df = write_shards(docs, f"{tmp_path}/out", n_shards=4)
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        docs.drop("shard")
    )
    assert_balanced_and_contiguous(sharded_df, 4)
    unique_rows_per_shard = Counter(
        collect_sorted(sharded_df.where("text = 'once'").select("shard"))
    )
    assert len(unique_rows_per_shard) == 4 and min(unique_rows_per_shard.values()) > 200


def test_rows_differing_only_in_null_positions_do_not_cause_skew(spark, tmp_path):
    flag_exprs = [f"if(bit_get(id, {k}) = 1, 'x', NULL) AS flag{k}" for k in range(12)]
    id_dfs = (spark.range(0, 4096, 1, n_partitions) for n_partitions in (1, 5))
    input_dfs = [df.where("bit_count(id) = 6").selectExpr(flag_exprs) for df in id_dfs]
    first_df, second_df = (
        write_shards(df, f"{tmp_path}/{k}", 4) for k, df in enumerate(input_dfs)
    )
    assert collect_sorted(first_df.drop("shard", "slot")) == collect_sorted(
        input_dfs[0]
    )
    assert collect_sorted(first_df) == collect_sorted(second_df)
    shuffled_df, n_rows = sharding._shuffle_records(input_dfs[0], 4, 0, 1 << 20)
    assert (
        max(Counter(collect_sorted(shuffled_df.select(spark_partition_id()))).values())
        < n_rows / 3
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_records_than_shards(spark, tmp_path, n_rows):
    sharded_df = write_shards(
        table(spark, [(k, "a") for k in range(n_rows)]), f"{tmp_path}/out", 5
    )
    assert sharded_df.count() == n_rows
    assert_balanced_and_contiguous(sharded_df, 5)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, tiny_dir):
    shuffled_df, _ = sharding._shuffle_records(
        queries.read(spark, tiny_dir, "documents"), 4, 0, 1 << 20
    )
    plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_shuffled_shards_query_returns_metadata_for_every_document(spark, tiny_dir):
    docs = queries.read(spark, tiny_dir, "documents")
    result_df = queries.shuffled_shards(spark, tiny_dir)
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in docs[["doc_id", "text"]].collect()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert collect_sorted(result_df.drop("shard", "slot")) == sort_rows(expected)
    assert_balanced_and_contiguous(result_df, 8)
