"""Feed deduplication, so that a job processes each line once despite repeated or late delivery.

Seen ids are tracked in a bitmap table in the job's store, with one bit per line. The table is
updated in the same commit as the job's results, and a batch reads only the id ranges it contains.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import StreamingQuery

from textmatrix.cluster.scratch import materialize
from textmatrix.operators.grouping import bits_by_key
from textmatrix.operators.joins import attach
from textmatrix.sources.store import Commit, Store, Table
from textmatrix.streaming.runner import start_incremental_query

# Each row is a bitmap of 64 consecutive ids.
SEEN_LINES = Table(
    "seen_lines",
    "stretch long, bits long",
    ["stretch"],
    bits_by_key,
    ["stretch"],
    ranged=True,
)
# Metadata key that Spark sets on a watermarked column.
WATERMARK_KEY = "spark.watermarkDelayMs"

_STRETCH = "shiftright(line_id, 6) AS stretch"
_BIT = "shiftleft(1L, int(line_id & 63))"


def start_deduplicated_query(
    feed: DataFrame,
    store: Store,
    update: Callable[[DataFrame, Commit], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an incremental query that passes ``update`` only the first row for each ``line_id``.

    By default, seen ids are retained indefinitely. If delays are known to be bounded, set a
    watermark on ``received_at``: Spark's state store then tracks the ids and evicts those older
    than the watermark. A line without an id cannot be deduplicated and fails the query.
    """
    feed = feed.withColumn(
        "line_id", coalesce("line_id", raise_error("a line has no line_id"))
    )
    if WATERMARK_KEY in feed.schema["received_at"].metadata:
        return start_incremental_query(
            _deduplicate_within_watermark(feed), store, update, interval
        )

    def deduplicate_and_update(batch: DataFrame, commit: Commit) -> None:
        update(deduplicate_batch(batch, commit), commit)

    return start_incremental_query(feed, store, deduplicate_and_update, interval)


def deduplicate_batch(batch: DataFrame, commit: Commit) -> DataFrame:
    """Return one row per ``line_id`` not yet in ``SEEN_LINES``, and record those ids as seen."""
    lines = batch.selectExpr("*", _STRETCH)
    batch_bitmaps = materialize(
        SEEN_LINES.merge(lines.selectExpr("stretch", f"{_BIT} AS bits"))
    )
    if commit.holds(SEEN_LINES):
        seen = materialize(
            commit.read_keys(SEEN_LINES, batch_bitmaps.select("stretch"))
        )
        lines = attach(lines, seen, ["stretch"], "left").filter(
            f"(zeroifnull(bits) & {_BIT}) = 0"
        )
    commit.write(SEEN_LINES, batch_bitmaps, merged=True)
    return lines.select(batch.columns).dropDuplicates(["line_id"])


def _deduplicate_within_watermark(feed: DataFrame) -> DataFrame:
    def deduplicate_arrow_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch["line_id"].to_numpy(), return_index=True)[1]
            )

    # Stateful deduplication has no map-side combine, so a heavily resent line would cause skew.
    locally_deduplicated = feed.mapInArrow(deduplicate_arrow_batches, feed.schema)
    return locally_deduplicated.dropDuplicates(["line_id", "received_at"])
