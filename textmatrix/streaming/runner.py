"""File stream sources and exactly-once processing of micro-batches into a store."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textmatrix.cluster.filesystem import exists, is_file
from textmatrix.cluster.partitioning import SHUFFLE_SETTING, get_shuffle_partitions
from textmatrix.cluster.scratch import temporary_scratch
from textmatrix.sources.positioned_lines import filter_hidden_files
from textmatrix.sources.store import Commit, Store

# A backlog is processed in micro-batches of at most this many bytes per core.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# Limit the text files per micro-batch so that their paths can be collected to the driver.
MAX_BATCH_FILES = 10_000
# Keep operator state on disk rather than on the heap, unless the session config overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCH_NAME = "stream"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream rows from existing and new files in a directory, or from a single file.

    Files must be added by atomic rename. Each is read once, regardless of its modification time.
    """
    if is_file(spark, path):
        # The file source only accepts directories and globs.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    reader = (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .options(**options)
    )
    if "maxFilesPerTrigger" not in options:
        max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(path, file_format)


def stream_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` of each existing or new non-hidden file, without reading its contents."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = read_file_stream(
        spark, path, schema, "binaryFile", maxFilesPerTrigger=str(MAX_BATCH_FILES)
    )
    return filter_hidden_files(files).select("path")


def start_incremental_query(
    stream: DataFrame,
    store: Store,
    update: Callable[[DataFrame, Commit], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``update(batch, commit)`` in one commit per micro-batch.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it stops
    after processing all available data. Spark replays an interrupted batch with the same batch id,
    so batches that are already committed are skipped. The checkpoint is kept inside the store
    directory so that the two stay in sync.
    """
    checkpoint = f"{store.path}/checkpoint"
    if store.has(BATCH_NAME) and not exists(store.spark, checkpoint):
        # Batch ids would restart from zero, and new batches would be mistaken for replays.
        raise FileNotFoundError(
            f"{store.path} holds streamed batches but no checkpoint"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has(BATCH_NAME, batch_id):
            # Stateful operators upstream save their state only if the batch is consumed.
            batch.count()
            return
        with temporary_scratch(store.spark), store.commit(
            BATCH_NAME, batch_id
        ) as commit:
            update(_ensure_parallelism(batch), commit)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    # Stateful partitions are never coalesced, and each needs its own state store.
    shuffle_settings = {SHUFFLE_SETTING: str(get_shuffle_partitions(store.spark))}
    with _temporary_conf_defaults(
        stream.sparkSession, STATE_SETTINGS | shuffle_settings
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def _ensure_parallelism(batch: DataFrame) -> DataFrame:
    """Repartition a batch with few partitions, such as one small file, to parse it on all cores."""
    n_cores = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch.repartition(n_cores)
        if 2 * batch.rdd.getNumPartitions() < n_cores
        else batch
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys; queries started in the block retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
