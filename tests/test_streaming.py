"""Tests for streaming jobs with out-of-order input, multiple micro-batches and crash recovery."""

import random

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import MARK, ROWS, at, to_arrow
from tests.brute_force import write_files
from tests.comparison import assert_same_rows, rows, run_sql
from tests.conditions import settings, stop_before_commit
from textmatrix.operators.text.counts import filter_valid_records
from textmatrix.plans import inputs, streams_sql
from textmatrix.sources.store import Store
from textmatrix.sources.tables import SCHEMAS, read_table
from textmatrix.streaming import deliveries, matrices, words
from textmatrix.streaming.runner import BATCH_NAME, read_file_stream, stream_file_paths


@pytest.fixture
def store(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield Store(spark, str(tmp_path / "store"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def rough_run(spark, store, inbox):
    """Stream a table's shuffled rows as three files, crashing in the second batch and restarting."""

    def run(job, table, *static_dfs):
        shuffled = random.Random(1).sample(ROWS[table], len(ROWS[table]))

        def write_and_process(*parts):
            for part in parts:
                pq.write_table(
                    to_arrow(table, shuffled[part::3]), inbox / f"{part}.parquet"
                )
            stream = read_file_stream(
                spark, str(inbox), SCHEMAS[table], maxFilesPerTrigger="1"
            )
            job(stream, *static_dfs, Store(spark, store.path)).awaitTermination()

        commits_before_crash = 2 if job is matrices.follow_matrix_vector_product else 1
        with stop_before_commit(after=commits_before_crash):
            write_and_process(0, 1)
        write_and_process(2)
        assert store.version() == commits_before_crash + 2

    return run


@pytest.fixture
def expect(awkward_dir):
    return lambda df, sql: assert_same_rows(df.toArrow(), run_sql(sql, awkward_dir))


def test_word_counts(rough_run, store, expect):
    rough_run(words.count_words, "feed_lines")
    expect(store.read(words.WORD_COUNTS), streams_sql.STREAM_WORD_COUNT)


def test_hourly_counts_and_quarantined_lines(rough_run, store, expect):
    rough_run(words.count_words_hourly, "feed_lines")
    expect(store.read(words.HOURLY_COUNTS), streams_sql.STREAM_HOURLY_WORD_COUNTS)
    quarantined = store.read(words.QUARANTINED_LINES).select("line_id", "reason")
    assert rows(quarantined) == [(2, "late"), (4, "undated")]


def test_rankings_are_revised_for_late_lines(rough_run, store, expect):
    rough_run(words.rank_words, "feed_lines")
    expect(store.read(words.TOP_WORDS).drop("revision"), streams_sql.STREAM_TOP_WORDS)


def test_new_words(spark, awkward_dir, rough_run, store, expect):
    known_words = filter_valid_records(read_table(spark, awkward_dir, "saved_counts"))
    rough_run(words.report_new_words, "feed_lines", known_words)
    expect(store.read(words.NEW_WORDS), streams_sql.STREAM_NEW_WORDS)


def test_tokens_per_offset(rough_run, store, expect):
    rough_run(words.count_tokens_per_offset, "corpus_files")
    expect(store.read(words.OFFSET_TOTALS), streams_sql.STREAM_TOKENS_PER_OFFSET)


def test_products_and_quarantine(spark, awkward_dir, rough_run, store, expect):
    pairs = read_table(spark, awkward_dir, "matrix_pairs")
    rough_run(matrices.multiply_arriving, "matrix_lines", pairs)
    expect(store.read(matrices.PRODUCTS), streams_sql.STREAM_MATMUL)
    row_counts = [
        store.read(table).count()
        for table in (matrices.RECEIVED_CELLS, matrices.QUARANTINE)
    ]
    assert sum(row_counts) == len(ROWS["matrix_lines"])


def test_readiness(spark, awkward_dir, rough_run, store, expect):
    pairs = read_table(spark, awkward_dir, "matrix_pairs")
    rough_run(matrices.track_readiness, "matrix_lines", pairs)
    expect(store.read(matrices.READINESS), streams_sql.STREAM_PAIR_READINESS)


def test_matrix_vector_product(spark, awkward_dir, rough_run, store, expect):
    static_dfs = read_table(spark, awkward_dir, "sparse_cells"), inputs.vector(
        spark, awkward_dir
    )
    rough_run(matrices.follow_matrix_vector_product, "cell_updates", *static_dfs)
    expect(matrices.current_row_products(store), streams_sql.STREAM_MATRIX_VECTOR)


def test_text_files_are_processed_on_arrival(spark, store, inbox):
    files = stream_file_paths(spark, str(inbox))
    query = words.count_tokens_in_files(files, store, interval="100 milliseconds")
    try:
        for name, content in {
            "a": f"{MARK}x y\nz",
            "b": "123456\nu v w",
            "_c=d": "x",
        }.items():
            write_files(inbox, {".arriving": content})
            (inbox / ".arriving").rename(inbox / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(words.OFFSET_TOTALS)) == [(0, 2, 3), (7, 2, 4)]


def test_large_input_file_is_read_line_by_line(spark, store, inbox):
    write_files(
        inbox, {"large, [1] *%": ("word " * 19 + "last\n") * 6000, "{small}": "x"}
    )
    words.count_tokens_in_files(
        stream_file_paths(spark, str(inbox)), store
    ).awaitTermination()
    remaining_totals = [(100 * line, 1, 20) for line in range(1, 6000)]
    assert rows(store.read(words.OFFSET_TOTALS)) == [(0, 2, 21), *remaining_totals]


def test_stored_word_is_updated_only_for_an_earlier_line(spark, store, inbox):
    known_words = spark.createDataFrame([("old",)], "word string")
    written = []
    for hour, line in [(5, "old a b"), (6, "a c"), (1, "b")]:
        batch = to_arrow("feed_lines", [(hour, "north", line, None, at(hour))])
        pq.write_table(batch, inbox / f"{hour}.parquet")
        stream = read_file_stream(spark, str(inbox), SCHEMAS["feed_lines"])
        words.report_new_words(stream, known_words, store).awaitTermination()
        written.append(
            rows(store.read_since(words.NEW_WORDS, store.version() - 1).select("word"))
        )
    assert written == [[("a",), ("b",)], [("c",)], [("b",)]]


def test_watermark_bounds_deduplication_state(spark, store, inbox):
    for day in range(3):
        line = (day, "north", "a", at(24 * day), at(24 * day))
        pq.write_table(to_arrow("feed_lines", [line, line]), inbox / f"{day}.parquet")
    stream = read_file_stream(spark, str(inbox), SCHEMAS["feed_lines"]).withWatermark(
        "received_at", "1 hour"
    )
    query = words.count_words(stream, store)
    query.awaitTermination()
    assert rows(store.read(words.WORD_COUNTS)) == [("a", 3, 3)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_store_with_missing_checkpoint_is_rejected(spark, store, inbox):
    with store.commit(BATCH_NAME):
        pass
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        words.count_words(
            read_file_stream(spark, str(inbox), SCHEMAS["feed_lines"]), store
        )


def test_replaying_a_committed_batch_is_idempotent(spark, store, inbox, tmp_path):
    def write_and_process(name, *ids):
        lines = [(line_id, "north", "a", at(0), at(0)) for line_id in ids]
        pq.write_table(to_arrow("feed_lines", lines), inbox / name)
        words.count_words(
            read_file_stream(spark, str(inbox), SCHEMAS["feed_lines"]), store
        ).awaitTermination()

    write_and_process("first.parquet", 1, 2)
    # Simulate a crash between the store commit and Spark's checkpoint commit.
    for commit_file in (tmp_path / "store" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_and_process("second.parquet", 2, 3)
    assert rows(store.read(words.WORD_COUNTS)) == [("a", 3, 3)]


def test_deduplicates_signed_ids_within_and_across_batches(spark, store, as_if_large):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    seen = set()
    for batch_id, line_ids in enumerate([ids[::3], [], ids[::2] * 2, ids]):
        batch = spark.createDataFrame(
            [(line_id,) for line_id in line_ids], "line_id long"
        )
        with store.commit(BATCH_NAME, batch_id) as commit:
            deduplicated = rows(deliveries.deduplicate_batch(batch, commit))
        assert sorted(deduplicated) == [
            (line_id,) for line_id in sorted(set(line_ids) - seen)
        ]
        seen.update(line_ids)


def test_deduplication_preaggregates_in_jvm_and_stores_one_bit_per_line(spark, store):
    batch = spark.range(96_000).selectExpr(
        "if(id < 64000, id, 7) AS line_id", "'a b' AS line"
    )
    with store.commit(BATCH_NAME) as commit:
        deduplicated = deliveries.deduplicate_batch(batch, commit)
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan.partition("Exchange")[2] and "Arrow" not in plan
    assert (
        deduplicated.count() == 64_000
        and store.read(deliveries.SEEN_LINES).count() == 1000
    )


def test_null_line_id_fails_query_without_committing(spark, store, inbox):
    pq.write_table(
        to_arrow("feed_lines", [(None, "north", "a", at(0), at(0))]), inbox / "lines"
    )
    with pytest.raises(Exception, match="no line_id"):
        words.count_words(
            read_file_stream(spark, str(inbox), SCHEMAS["feed_lines"]), store
        ).awaitTermination()
    assert store.version() == 0
