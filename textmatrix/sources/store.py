"""Versioned merge-on-read Parquet tables with exactly-once batch commits.

A batch appends one folder to each table it changes, so write cost scales with batch size rather
than table size. Reads merge a table's folders with a Spark aggregation. A small manifest per
version lists the folders and committed batches, and is published only after the data is complete:
a failure at any point leaves the previous version readable, and replayed batches are detected.

A store supports one writer at a time. Files are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from textmatrix.cluster import filesystem
from textmatrix.cluster.partitioning import fits_broadcast, estimate_stored_bytes
from textmatrix.cluster.scratch import (
    ROW_GROUP_VALUES,
    create_local_df,
    materialize,
    write_table,
)
from textmatrix.operators.joins import attach
from textmatrix.operators.ranges import build_pushdown_filter

# A table is compacted before it exceeds this many folders, which bounds read amplification.
MAX_FOLDERS = 16
# Rows per row group in a range-partitioned table, which sets the granularity of data skipping.
RANGE_ROWS = 1 << 16


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    ``reduce(rows, key)`` returns at most one row per ``key``, and must give the same result
    regardless of how the rows are batched. A table without a key is an append-only log.

    Files are sorted by ``order`` to enable data skipping on those columns. If ``ranged`` is set,
    each batch is also range-partitioned by them, which speeds up ``read_keys``. Rows that fail the
    SQL predicate ``live`` are tombstones: they mask earlier rows and are dropped during a full
    compaction.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    reduce: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    order: Sequence[str] = ()
    live: str = "true"
    ranged: bool = False

    def merge(self, rows: DataFrame) -> DataFrame:
        """Reduce rows to at most one per key, or return them unchanged if the table has no key."""
        return self.reduce(rows, self.key) if self.key else rows


class Commit:
    """Staged changes for one batch, invisible to readers until ``Store.commit`` publishes them."""

    def __init__(self, store: "Store", version: int, folders: dict[str, list[str]]):
        self.version = version
        self._store = store
        self._folders = folders

    def write(
        self,
        table: Table,
        rows: DataFrame,
        merged: bool = False,
        row_values: int | None = None,
    ) -> DataFrame:
        """Append rows to a table and return them as stored.

        Set ``merged`` if the keys are already unique. ``row_values`` is passed to ``write_table``,
        but is overridden for range-partitioned tables.
        """
        folders = self._folders.setdefault(table.name, [])
        if len(folders) >= MAX_FOLDERS:
            self._compact(table, folders, row_values)
        folder = f"{table.name}/{uuid.uuid4().hex}"
        rows = rows if merged else table.merge(rows)
        if table.ranged:
            rows = rows.repartitionByRange(*table.order)
            row_values = ROW_GROUP_VALUES // RANGE_ROWS
        rows = rows.sortWithinPartitions(*table.order) if table.order else rows
        written_rows = write_table(rows, f"{self._store.path}/{folder}", row_values)
        folders.append(folder)
        return written_rows

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this commit's staged writes."""
        return _merge_on_read(self._store, table, self._folders.get(table.name, []))

    def holds(self, table: Table) -> bool:
        """Return whether this or an earlier commit has written to the table."""
        return bool(self._folders.get(table.name))

    def read_keys(
        self, table: Table, keys: DataFrame, predicate: str = "true"
    ) -> DataFrame:
        """Read the rows that satisfy ``predicate`` and match one of the integer ``keys``.

        Both ``keys`` and ``predicate`` may only use the table's key columns. The predicate and a
        filter on the first column of ``keys`` are pushed down to the scan, so looking up a few keys
        reads only a few row groups of a range-partitioned table.
        """
        return _merge_keys(
            table, self.read(replace(table, key=())).filter(predicate), keys
        )

    def _compact(
        self, table: Table, folders: list[str], row_values: int | None
    ) -> None:
        """Compact the most recent folders into one.

        Start at the first folder that is no larger than all later folders combined, falling back
        to the last two. A large folder is therefore rewritten only once an equal amount of data
        has been appended, which limits write amplification.
        """
        sizes = [
            estimate_stored_bytes(_merge_on_read(self._store, table, [f]))
            for f in folders
        ]
        start_candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start_index = next(start_candidates, len(folders) - 2)
        rows = _merge_on_read(self._store, table, folders[start_index:])
        rows = rows if start_index else rows.filter(table.live)
        rows = rows.repartitionByRange(*table.order) if table.order else rows
        del folders[start_index:]
        self.write(table, rows, merged=True, row_values=row_values)


class Store:
    """A folder of tables that are updated together in atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known_version = 0

    def version(self) -> int:
        """Return the latest version, which equals the number of commits."""
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._version_path(self._known_version + step)
            ):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def has(self, batch: str, number: int = 0) -> bool:
        """Return whether a batch is committed. A stream uses one name with increasing numbers."""
        return self._state(self.version())["batches"].get(batch, -1) >= number

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read the latest snapshot of a table, or its snapshot as of ``version``."""
        return _merge_on_read(self, table, self._folders(table, version))

    def read_keys(
        self, table: Table, keys: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Read the rows matching ``keys``, with the same pushdown as ``Commit.read_keys``."""
        return _merge_keys(table, self.read(replace(table, key=()), version), keys)

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read rows written after ``version``, including any older rows rewritten by compaction."""
        old_folders = set(self._folders(table, version))
        return _merge_on_read(
            self, table, [f for f in self._folders(table) if f not in old_folders]
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List folders left over from earlier versions or failed commits, for a cleanup job.

        Call this only while no writer is running.
        """
        names = filesystem.list_names(self.spark, f"{self.path}/{table.name}")
        unused = {f"{table.name}/{name}" for name in names} - set(self._folders(table))
        return sorted(f"{self.path}/{folder}" for folder in unused)

    @contextmanager
    def commit(self, batch: str, number: int = 0) -> Iterator[Commit]:
        """Yield a ``Commit`` whose writes are published atomically when the block succeeds."""
        version = self.version()
        manifest = self._state(version)
        if manifest["batches"].get(batch, -1) >= number:
            raise ValueError(f"batch {batch!r} is already in {self.path}")
        yield Commit(self, version + 1, manifest["tables"])
        manifest["batches"][batch] = number
        with filesystem.publishing(
            self.spark, self._version_path(version + 1)
        ) as staging_path:
            filesystem.create_file(self.spark, staging_path, json.dumps(manifest))

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"batches": {}, "tables": {}}
        return json.loads(filesystem.read_file(self.spark, self._version_path(version)))

    def _folders(self, table: Table, version: int | None = None) -> list[str]:
        manifest = self._state(self.version() if version is None else version)
        return manifest["tables"].get(table.name, [])


def _merge_keys(table: Table, revisions: DataFrame, keys: DataFrame) -> DataFrame:
    keys = materialize(keys.distinct())
    return table.merge(
        attach(
            revisions.filter(build_pushdown_filter(keys)), keys, keys.columns, "semi"
        )
    )


def _merge_on_read(store: Store, table: Table, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return create_local_df(store.spark, table.schema)
    base_path, *change_paths = (f"{store.path}/{folder}" for folder in folders)
    base = store.spark.read.schema(table.schema).parquet(base_path)
    if not change_paths:
        return base
    changes = store.spark.read.schema(table.schema).parquet(*change_paths)
    if not table.key or fits_broadcast(base) or not fits_broadcast(changes):
        return table.merge(base.union(changes))
    # Large table with few changes: broadcast the changed keys to avoid shuffling unchanged rows.
    key_cols = list(table.key)
    changed_keys = broadcast(changes.select(*key_cols))
    merged = table.merge(changes.unionByName(base.join(changed_keys, key_cols, "semi")))
    return merged.unionByName(base.join(changed_keys, key_cols, "anti"))
