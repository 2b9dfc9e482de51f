"""Tests for stored tables under batch replays, interrupted commits and arbitrary batching."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import ROWS, at, to_arrow
from tests.comparison import assert_same_rows, rows, run_sql
from tests.conditions import settings, stop_before_commit
from textmatrix.cluster import scratch
from textmatrix.jobs import stored_counts, stored_matrices
from textmatrix.jobs.stored_counts import COUNTS
from textmatrix.operators import ranges
from textmatrix.plans import inputs, matrices_sql, word_jobs_sql
from textmatrix.sources import store as store_module
from textmatrix.sources.store import Store
from textmatrix.sources.tables import SCHEMAS, read_table
from textmatrix.streaming import matrices as streamed
from textmatrix.streaming.matrices import RECEIVED_CELLS, ROW_PRODUCTS
from textmatrix.streaming.runner import read_file_stream


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_text_df(spark, text):
    return spark.createDataFrame([(text,)], "text string")


def make_batches_with_replay(spark, table):
    """Split the rows into two interleaved batches, then replay the first under a new batch ID."""
    batches = [
        spark.createDataFrame(to_arrow(table, ROWS[table][k::2])) for k in (1, 0, 1)
    ]
    return zip("abc", batches)


def test_batch_replay_is_idempotent(spark, store):
    for batch_id, text in [("one", "a b a"), ("two", "b c"), ("one", "a b a")]:
        stored_counts.merge_texts(store, batch_id, make_text_df(spark, text))
    reopened = Store(spark, store.path)
    assert reopened.version() == 2
    assert rows(reopened.read(COUNTS)) == [("a", 2), ("b", 2), ("c", 1)]
    assert rows(reopened.read(COUNTS, version=1)) == [("a", 2), ("b", 1)]


def test_interrupted_write_preserves_last_committed_version(spark, store):
    stored_counts.merge_texts(store, "one", make_text_df(spark, "a"))
    with stop_before_commit():
        stored_counts.merge_texts(store, "two", make_text_df(spark, "a b"))
    assert rows(store.read(COUNTS)) == [("a", 1)]
    stored_counts.merge_texts(store, "two", make_text_df(spark, "a b"))
    assert rows(store.read(COUNTS)) == [("a", 2), ("b", 1)]


def test_rejects_conflicting_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit("slow"):
        stored_counts.merge_texts(
            Store(spark, store.path), "fast", make_text_df(spark, "a")
        )
    assert store.has("fast") and not store.has("slow")


def test_compaction_limits_folder_count(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    for batch_id in range(5):
        stored_counts.merge_texts(
            store, str(batch_id), make_text_df(spark, f"a w{batch_id % 2}")
        )
    df = store.read(COUNTS)
    assert rows(df) == [("a", 5), ("w0", 3), ("w1", 2)]
    in_use = {
        file.removeprefix("file://").rpartition("/")[0] for file in df.inputFiles()
    }
    unused = store.unused_folders(COUNTS)
    assert len(in_use) == len(unused) == 3 and in_use.isdisjoint(unused)


def get_input_folders(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_log_compaction_limits_folder_count_without_rewriting_large_initial_batch(
    spark, store
):
    exprs = [
        "0L pair_id",
        "9L m",
        "9L n",
        "9L p",
        "0 tag",
        "id i",
        "id j",
        "rand(0) v",
        "id t",
    ]
    for batch_id, n_rows in enumerate([20_000, *[1] * 19]):
        with store.commit("cells", batch_id) as commit:
            commit.write(
                RECEIVED_CELLS, spark.range(n_rows, numPartitions=1).selectExpr(*exprs)
            )
    folders = [
        get_input_folders(store.read(RECEIVED_CELLS, version))
        for version in range(1, 21)
    ]
    assert (
        max(map(len, folders)) == store_module.MAX_FOLDERS and folders[0] < folders[-1]
    )
    assert store.read(RECEIVED_CELLS).count() == 20_019


def test_full_compaction_drops_tombstones(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    for revision, batch in enumerate([[(1, 1)], [(1, 0), (2, 3), (4, 5)], [(3, 1)]]):
        changed_rows = [(*row, 0.0, revision) for row in batch]
        with store.commit("rows", revision) as commit:
            commit.write(
                ROW_PRODUCTS, spark.createDataFrame(changed_rows, ROW_PRODUCTS.schema)
            )
    assert rows(store.read(ROW_PRODUCTS).select("i")) == [(2,), (3,), (4,)]


def test_refresh_materializes_only_required_rows_and_columns(spark, store):
    diagonals = spark.range(2000).selectExpr(
        "int(id % 2) tag", "id div 2 i", "id div 2 j", "2D v"
    )
    stored_matrices.initialize_product(store, diagonals)
    update = spark.createDataFrame(to_arrow("cell_updates", [(1, 0, 7, 9, 5.0, at(0))]))
    with mock.patch.object(
        scratch, "write_table", wraps=scratch.write_table
    ) as write_spy:
        stored_matrices.refresh_product(store, "update", update)
    assert (
        max(pq.read_table(call.args[1]).num_rows for call in write_spy.call_args_list)
        <= 3
    )
    assert rows(stored_matrices.get_product_changes(store, since=1)) == [
        (7, 9, 0.0, 10.0)
    ]


def test_small_delta_does_not_shuffle_large_table(spark, store):
    base = spark.range(50_000).selectExpr("string(id) AS word", "1L AS cnt")
    delta = spark.createDataFrame([("7", 4), ("8", -1), ("new", 2)], COUNTS.schema)
    stored_counts.merge_counts(store, "large", base)
    stored_counts.merge_counts(store, "few", delta)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        df = store.read(COUNTS)
    assert "LeftAnti" in df._jdf.queryExecution().analyzed().toString()
    assert (df.count(), rows(df.filter("cnt > 1"))) == (50_000, [("7", 5), ("new", 2)])


def test_batched_file_changes_match_full_recount(spark, awkward_dir, store):
    stored_counts.merge_texts(store, "start", inputs.corpus(spark, awkward_dir))
    files = read_table(spark, awkward_dir, "corpus_files")
    for batch_id, changes in make_batches_with_replay(spark, "file_changes"):
        stored_counts.apply_file_changes(store, batch_id, files, changes)
    recount_sql = (
        f"SELECT word, cnt FROM ({word_jobs_sql.REFRESH_WORD_COUNTS}) WHERE cnt > 0"
    )
    assert_same_rows(store.read(COUNTS).toArrow(), run_sql(recount_sql, awkward_dir))


def test_cell_upserts_are_independent_of_batching(spark, awkward_dir, store):
    stored_matrices.initialize_cells(
        store, read_table(spark, awkward_dir, "sparse_cells")
    )
    changelog = ROWS["cell_updates"]
    for batch_id, batch in enumerate([changelog[:3], changelog[11:], changelog[3:11]]):
        updates = spark.createDataFrame(to_arrow("cell_updates", batch))
        stored_matrices.upsert_cells(store, str(batch_id), updates)
    expected = run_sql(matrices_sql.UPSERT_MATRIX_CELLS, awkward_dir)
    assert_same_rows(stored_matrices.read_current_cells(store).toArrow(), expected)
    assert rows(
        store.read(stored_matrices.SKIPPED_UPDATES).select("update_id", "reason")
    ) == [
        (6, "not_finite"),
        (7, "unknown_tag"),
        (8, "unknown_tag"),
        (9, "missing_index"),
    ]


def test_incremental_product_refresh_matches_full_recompute(spark, awkward_dir, store):
    stored_matrices.initialize_product(
        store, read_table(spark, awkward_dir, "sparse_cells")
    )
    for batch_id, updates in make_batches_with_replay(spark, "cell_updates"):
        stored_matrices.refresh_product(store, batch_id, updates)
    changes = stored_matrices.get_product_changes(store, since=1)
    assert_same_rows(
        changes.toArrow(), run_sql(matrices_sql.REFRESH_PRODUCT, awkward_dir)
    )
    assert stored_matrices.get_product_changes(store, since=3).isEmpty()


def test_correcting_huge_value_leaves_no_rounding_error_and_preserves_other_cells(
    spark, store
):
    pair = [
        (0, 0, 0, 1e30),
        (0, 0, 1, 1.0),
        (0, 5, 1, 2.0),
        (1, 0, 0, 1.0),
        (1, 1, 0, 3.0),
    ]
    stored_matrices.initialize_product(
        store, spark.createDataFrame(to_arrow("sparse_cells", pair))
    )
    correction = to_arrow("cell_updates", [(1, 0, 0, 0, 0.5, at(0))])
    stored_matrices.refresh_product(
        store, "correction", spark.createDataFrame(correction)
    )
    assert rows(store.read(stored_matrices.PRODUCT)) == [(0, 0, 3.5, 2), (5, 0, 6.0, 1)]


@pytest.fixture
def rows_scanned(monkeypatch):
    """Record the number of Parquet rows scanned by each key lookup, using 500-row row groups."""
    counts = []
    original_merge_keys = store_module._merge_keys
    original_attach = store_module.attach

    def attach_spy(revisions, *args):
        revisions.collect()
        leaves = revisions._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = (
            leaves.apply(k).metrics().apply("numOutputRows")
            for k in range(leaves.size())
        )
        counts.append(sum(metric.value() for metric in metrics))
        return original_attach(revisions, *args)

    def merge_keys_spy(*args):
        with mock.patch.object(store_module, "attach", attach_spy):
            return original_merge_keys(*args)

    monkeypatch.setattr(store_module, "RANGE_ROWS", 500)
    monkeypatch.setattr(store_module, "_merge_keys", merge_keys_spy)
    return counts


def make_unsorted_pair(spark):
    """Build 40,000 unsorted cells where A[i, 7i] = B[i, 7i] = 1, with indices modulo 20,000."""
    cells = spark.range(40_000).selectExpr(
        "int(id div 20000) AS tag", "id * 7919 % 20000 AS i"
    )
    return cells.selectExpr("*", "i * 7 % 20000 AS j", "1D AS v")


def make_single_update(spark):
    return spark.createDataFrame([(1, 0, 5000, 3, 2.0, at(1))], SCHEMAS["cell_updates"])


def test_single_cell_update_prunes_stored_pair_scans(spark, store, rows_scanned):
    stored_matrices.initialize_product(store, make_unsorted_pair(spark))
    stored_matrices.refresh_product(store, "one", make_single_update(spark))
    assert len(rows_scanned) == 4 and 0 < sum(rows_scanned) <= 2000
    assert rows(stored_matrices.get_product_changes(store, since=1)) == [
        (5000, 21, 0, 2)
    ]
    assert len(rows_scanned) == 5 and 0 < rows_scanned[-1] <= 500


def test_streamed_cell_update_prunes_matrix_and_vector_scans(
    spark, store, tmp_path, rows_scanned
):
    make_single_update(spark).write.parquet(f"{tmp_path}/updates")
    updates = read_file_stream(spark, f"{tmp_path}/updates", SCHEMAS["cell_updates"])
    x = spark.range(20_000).selectExpr("id AS i", "double(id) AS v")
    query = streamed.follow_matrix_vector_product(
        updates, make_unsorted_pair(spark), x, store
    )
    query.awaitTermination()
    assert rows(streamed.current_row_products(store).filter("i = 5000")) == [
        (5000, 2, 15_006)
    ]
    assert rows_scanned[0] == 20_000 and 0 < sum(rows_scanned[1:]) <= 2000


@pytest.mark.parametrize(
    ("n_keys", "n_covered"), [(0, 0), (20, 20), (34, 36), (101, 4793)]
)
def test_pushdown_filter_excludes_largest_key_gaps(
    spark, monkeypatch, n_keys, n_covered
):
    monkeypatch.setattr(ranges, "MAX_LISTED_KEYS", 100)
    keys = spark.range(n_keys).selectExpr("id * id - 50 AS id")
    covered = rows(spark.range(-100, 20_000).filter(ranges.build_pushdown_filter(keys)))
    assert set(rows(keys)) <= set(covered) and len(covered) == n_covered


def test_pushdown_filter_excludes_gaps_between_large_key_clusters(spark):
    starts_expr = f"explode(array({-(2**63)}L, 0L, {2**63 - 20_000}L)) AS start"
    keys = (
        spark.range(20_000).selectExpr("id", starts_expr).selectExpr("start + id AS id")
    )
    predicate = ranges.build_pushdown_filter(keys)
    assert keys.filter(predicate).count() == 60_000
    assert spark.range(-50_000, 50_000).filter(predicate).count() == 20_000
