"""A sparse matrix cached on the executors for iterative multiplication by blocks of vectors.

Cells are shuffled once into cached partitions of bounded size. Each row and column has an owner
partition (``home``) that aggregates and stores its vector. A cell is co-located with the owner of
one of its indices, so a product only shuffles the other index's vectors, once per consuming
partition.

The matrix and vectors are co-partitioned pair RDDs. A DataFrame loses its partitioning after a
NumPy step, and would also shuffle vectors that are already in the right partition.
"""

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from textmatrix.cluster.scratch import materialize, ensure_materialized
from textmatrix.functions.arrow import from_matrix, to_matrix

ROWS, COLUMNS = "i", "j"
# Target range of cells per partition. Below the minimum, the overhead outweighs the parallelism.
MIN_PART_CELLS, MAX_PART_CELLS = 1 << 17, 1 << 20
# Skew handling tracks the cell counts of at most this many of the longest rows.
MAX_KNOWN_ROWS = 1 << 18
# Each step caches two or three RDDs. Past this limit the oldest are evicted and recomputed on use.
CACHED_RDDS = 6
BATCH_ROWS = 4096


class AxisIndex(NamedTuple):
    """Dictionary-encoded row or column indices of one partition.

    ``keys`` holds the distinct indices, ``homes`` their owner partition IDs, and ``places`` each
    cell's position in ``keys``.
    """

    keys: pa.Array
    homes: np.ndarray
    places: np.ndarray


class MatrixPartition(NamedTuple):
    """The cells of one partition."""

    i: AxisIndex
    j: AxisIndex
    v: np.ndarray


class DistributedVectors(NamedTuple):
    """One vector per ``ROWS`` or ``COLUMNS`` index, in one ``_VectorPartition`` per partition."""

    axis: str
    homes: RDD

    def total(self, agg_fn: Callable[[np.ndarray], np.ndarray], zero=0.0) -> np.ndarray:
        """Apply ``agg_fn`` to each partition's vectors and sum the results, which must be small."""
        return (
            self.homes.values()
            .map(lambda partition: agg_fn(partition.vectors))
            .fold(zero, operator.add)
        )


class _VectorMessage(NamedTuple):
    """Partial ``vectors`` to sum by ``keys``. The sums are sent back to partition ``sender``."""

    sender: int | None
    keys: pa.Array
    vectors: np.ndarray | None


class _VectorPartition(NamedTuple):
    keys: pa.Array
    vectors: np.ndarray
    places_by_user: dict[int, np.ndarray]


class ResidentMatrix:
    """A sparse matrix cached on the executors. See ``resident_matrix``."""

    def __init__(self, cells: DataFrame, symmetric: bool, whole_rows: bool):
        cells = ensure_materialized(
            cells.selectExpr("i", "j", "coalesce(double(v), 0D) AS v")
        )
        self._spark = cells.sparkSession
        self._kinds = dict(cells.dtypes)
        self._symmetric = symmetric
        n_cells = cells.count()
        n_cores = self._spark.sparkContext.defaultParallelism
        target_parallelism = min(n_cores, n_cells // MIN_PART_CELLS)
        self._n_parts = max(1, target_parallelism, math.ceil(n_cells / MAX_PART_CELLS))

        if whole_rows or self._n_parts == 1:
            cells = cells.withColumn("part", self._home_of(ROWS))
        else:
            row_owner = self._home_of(ROWS)
            column_owner = self._home_of(COLUMNS)
            cells = _flag_skewed_cells(cells, symmetric)
            cells = cells.withColumn(
                "part", when(cells.crowded, column_owner).otherwise(row_owner)
            )
        partitioned_df = cells.select("part", "i", "j", "v").repartitionById(
            self._n_parts, "part"
        )
        partitioned_df = partitioned_df.withColumns(
            {f"{axis}_home": self._home_of(axis) for axis in (ROWS, COLUMNS)}
        )
        packed = self._by_part(
            partitioned_df, partial(_pack_cells, symmetric=symmetric)
        )
        self._parts = packed.mapValues(_build_partition).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._cached: list[RDD] = []

    def load(self, axis: str, rows: DataFrame) -> DistributedVectors:
        """Distribute ``(index, vector)`` rows, one per index of ``axis``, to their owners."""
        rows = rows.toDF("key", "vector").withColumn("part", self._home_of("key"))
        packed = self._by_part(
            rows.repartitionById(self._n_parts, "part"),
            lambda t: [t["key"], t["vector"]],
        )
        initial_messages = packed.mapValues(
            lambda arrays: _VectorMessage(None, arrays[0], to_matrix(arrays[1]))
        )
        requests = self._parts.flatMap(
            lambda x: _route_to_owners(x[0], getattr(x[1], axis), None)
        )
        return self._add_up(axis, initial_messages.union(self._shuffle(requests)))

    def times(
        self, vectors: DistributedVectors, transform: np.ndarray | None = None
    ) -> DistributedVectors:
        """Compute ``M @ X @ T`` for column-indexed X, or ``M.T @ X @ T`` for row-indexed X."""
        source, target = (ROWS, COLUMNS) if vectors.axis == ROWS else (COLUMNS, ROWS)
        symmetric = self._symmetric

        def multiply(partition: MatrixPartition, x: np.ndarray) -> list[np.ndarray]:
            sums = _multiply_local(
                getattr(partition, target), partition.v, getattr(partition, source), x
            )
            if symmetric:
                off_diagonal = np.where(
                    partition.i.places != partition.j.places, partition.v, 0
                )
                sums += _multiply_local(
                    getattr(partition, source),
                    off_diagonal,
                    getattr(partition, target),
                    x,
                )
            return [sums if transform is None else sums @ transform]

        return self.apply(multiply, vectors, [target])[0]

    def apply(
        self,
        partition_fn: Callable[[MatrixPartition, np.ndarray], Sequence[np.ndarray]],
        vectors: DistributedVectors,
        axes: Sequence[str],
    ) -> list[DistributedVectors]:
        """Call ``partition_fn`` on each partition and its vectors, and sum the results by key.

        It must return one matrix per entry of ``axes``. Its input and output matrices have one row
        for each of the partition's keys on the corresponding axis.
        """
        source = vectors.axis

        def process_partition(records: Iterable[tuple]) -> Iterator[tuple]:
            if not (records := list(records)):
                return
            ((partition_id, partition),) = (
                record for record in records if isinstance(record[1], MatrixPartition)
            )
            keys, input_vectors = zip(
                *(value for _, value in records if value is not partition)
            )
            positions = pc.index_in(
                getattr(partition, source).keys, pa.concat_arrays(keys)
            ).to_numpy()
            for axis, sums in zip(
                axes, partition_fn(partition, np.concatenate(input_vectors)[positions])
            ):
                for owner_id, message in _route_to_owners(
                    partition_id, getattr(partition, axis), sums
                ):
                    yield owner_id, (axis, message)

        routed_vectors = self._deliver(
            vectors.homes, lambda _, partition: _route_to_consumers(partition)
        )
        results = self._cache(
            self._parts.union(routed_vectors).mapPartitions(process_partition, True)
        )
        return [
            self._add_up(x, self._deliver(results, partial(_filter_by_axis, x)))
            for x in axes
        ]

    def table(
        self,
        vectors: DistributedVectors,
        transform_fn: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Apply ``transform_fn`` to the vectors and materialize them as ``(index, vector)`` rows."""

        def pack(home: _VectorPartition) -> Iterator[tuple]:
            transformed = from_matrix(transform_fn(home.vectors))
            for start in range(0, len(transformed), BATCH_ROWS):
                yield (
                    _serialize_arrays(
                        [x.slice(start, BATCH_ROWS) for x in (home.keys, transformed)]
                    ),
                )

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for arrays in batch["arrays"]:
                    yield pa.record_batch(
                        _deserialize_arrays(arrays.as_py()), [axis, "vector"]
                    )

        axis = vectors.axis
        packed = self._spark.createDataFrame(
            vectors.homes.values().flatMap(pack), "arrays binary"
        )
        schema = f"{axis} {self._kinds[axis]}, vector array<double>"
        return materialize(packed.mapInArrow(unpack, schema))

    def release(self) -> None:
        """Unpersist the cached matrix partitions and vectors."""
        for rdd in (self._parts, *self._cached):
            rdd.unpersist()

    def _home_of(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self._n_parts)).cast("int")

    def _by_part(
        self, partitioned_df: DataFrame, pack: Callable[[pa.Table], list]
    ) -> RDD:
        """Convert each partition to arrays with ``pack``. Its rows must share one ``part`` value."""

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                arrays = _serialize_arrays(pack(pa.Table.from_batches(batches)))
                yield pa.record_batch(
                    {"part": batches[0]["part"][:1], "arrays": [arrays]}
                )
            del batches
            pa.default_memory_pool().release_unused()

        packed = partitioned_df.mapInArrow(pack_partition, "part int, arrays binary")
        return self._shuffle(packed.rdd.map(tuple)).mapValues(_deserialize_arrays)

    def _shuffle(self, records: RDD) -> RDD:
        return records.partitionBy(self._n_parts, int)

    def _deliver(self, rdd: RDD, route_fn: Callable[..., Iterable[tuple]]) -> RDD:
        """Route the ``(partition_id, value)`` pairs from ``route_fn``, shuffling only remote ones."""

        def route_messages(is_local: bool) -> RDD:
            def filter_messages(
                partition_id: int, records: Iterable[tuple]
            ) -> Iterator[tuple]:
                pairs = (pair for record in records for pair in route_fn(*record))
                return (pair for pair in pairs if (pair[0] == partition_id) == is_local)

            return rdd.mapPartitionsWithIndex(
                filter_messages, preservesPartitioning=is_local
            )

        return (
            route_messages(True)
            if self._n_parts == 1
            else route_messages(True).union(self._shuffle(route_messages(False)))
        )

    def _add_up(self, axis: str, messages: RDD) -> DistributedVectors:
        return DistributedVectors(
            axis, self._cache(messages.mapPartitions(_aggregate_messages, True))
        )

    def _cache(self, rdd: RDD) -> RDD:
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        if len(self._cached) > CACHED_RDDS:
            self._cached.pop(0).unpersist()
        return rdd


@contextmanager
def resident_matrix(
    cells: DataFrame, symmetric: bool = False, whole_rows: bool = False
) -> Iterator[ResidentMatrix]:
    """Cache the cells ``(i, j, v)`` for the duration of a ``with`` block.

    Indices may be of any type. For a ``symmetric`` matrix, pass only one triangle. With
    ``whole_rows``, rows are never split across partitions, regardless of length. Partitions lost
    to executor failure are recomputed.
    """
    matrix = ResidentMatrix(cells, symmetric, whole_rows)
    try:
        yield matrix
    finally:
        matrix.release()


def _flag_skewed_cells(cells: DataFrame, symmetric: bool) -> DataFrame:
    """Add a ``crowded`` flag for cells that should be partitioned by column instead of by row.

    Cells of very long rows are flagged. A symmetric matrix uses degree-based hashing (Xie et al.,
    2014): each cell is partitioned by its lower-degree index, so the many low-degree indices are
    used by only one or a few partitions.
    """
    rows = cells.selectExpr("explode(array(i, j)) AS i") if symmetric else cells
    degrees = (
        rows.groupBy("i")
        .count()
        .filter(col("count") > (1 if symmetric else MIN_PART_CELLS))
    )
    top_degrees = materialize(degrees.orderBy(desc("count"), "i").limit(MAX_KNOWN_ROWS))
    cells = cells.join(broadcast(top_degrees.toDF("i", "in_row")), "i", "left")
    if not symmetric:
        return cells.withColumn("crowded", isnotnull("in_row"))
    cells = cells.join(broadcast(top_degrees.toDF("j", "in_column")), "j", "left")
    return cells.withColumn("crowded", zeroifnull("in_row") > zeroifnull("in_column"))


def _pack_cells(cells: pa.Table, symmetric: bool) -> list:
    """Return the index arrays of both axes, then the values. Axes share keys if ``symmetric``."""

    def encode_axes(*names: str) -> Iterator[pa.Array]:
        keys = pa.chunked_array(
            [chunk for name in names for chunk in cells[name].chunks]
        ).unique()
        axis_positions = [
            pc.index_in(cells[name], keys).combine_chunks() for name in names
        ]
        owner_ids = np.empty(len(keys), np.int32)
        for name, positions in zip(names, axis_positions):
            owner_ids[positions.to_numpy()] = cells[f"{name}_home"].to_numpy()
        for positions in axis_positions:
            yield from (keys, pa.array(owner_ids), positions)

    axis_arrays = (
        encode_axes(ROWS, COLUMNS)
        if symmetric
        else [*encode_axes(ROWS), *encode_axes(COLUMNS)]
    )
    return [*axis_arrays, cells["v"]]


def _build_partition(arrays: list[pa.Array]) -> MatrixPartition:
    i, j = (
        AxisIndex(keys, *(x.to_numpy() for x in rest))
        for keys, *rest in (arrays[:3], arrays[3:6])
    )
    return MatrixPartition(i, j, arrays[6].to_numpy())


def _multiply_local(
    target: AxisIndex, v: np.ndarray, source: AxisIndex, x: np.ndarray
) -> np.ndarray:
    target_positions = target.places.astype(np.intp)
    source_positions = source.places.astype(np.intp)
    sums = [
        np.bincount(
            target_positions, column.take(source_positions) * v, len(target.keys)
        )
        for column in x.T.copy()
    ]
    return np.column_stack(sums)


def _route_to_owners(
    sender: int, axis: AxisIndex, vectors: np.ndarray | None
) -> Iterator[tuple[int, _VectorMessage]]:
    order = np.argsort(axis.homes)
    for positions in np.split(order, np.flatnonzero(np.diff(axis.homes[order])) + 1):
        message = _VectorMessage(
            sender,
            axis.keys.take(positions),
            None if vectors is None else vectors[positions],
        )
        yield int(axis.homes[positions[0]]), message


def _route_to_consumers(home: _VectorPartition) -> Iterator[tuple]:
    for consumer_id, positions in home.places_by_user.items():
        yield consumer_id, (home.keys.take(positions), home.vectors[positions])


def _filter_by_axis(
    axis: str, home: int, result: tuple[str, _VectorMessage]
) -> list[tuple[int, _VectorMessage]]:
    return [(home, result[1])] if result[0] == axis else []


def _aggregate_messages(
    records: Iterable[tuple[int, _VectorMessage]],
) -> Iterator[tuple[int, _VectorPartition]]:
    if not (records := list(records)):
        return
    (partition_id, *_), messages = zip(*records)
    encoded_keys = pa.concat_arrays(
        [message.keys for message in messages]
    ).dictionary_encode("encode")
    end_offsets = np.cumsum([len(message.keys) for message in messages])
    width = next(
        message.vectors.shape[1] for message in messages if message.vectors is not None
    )
    partition = _VectorPartition(
        encoded_keys.dictionary, np.zeros((len(encoded_keys.dictionary), width)), {}
    )
    for message, positions in zip(
        messages, np.split(encoded_keys.indices.to_numpy(), end_offsets[:-1])
    ):
        if message.vectors is not None:
            partition.vectors[positions] += message.vectors
        if message.sender is not None:
            partition.places_by_user[message.sender] = positions
    yield partition_id, partition


def _serialize_arrays(arrays: Sequence[pa.Array | pa.ChunkedArray]) -> bytes:
    """Serialize arrays of any length as one row of list columns in Arrow IPC stream format."""
    contiguous_arrays = (
        x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in arrays
    )
    list_columns = {
        str(k): pa.ListArray.from_arrays([0, len(x)], x)
        for k, x in enumerate(contiguous_arrays)
    }
    batch = pa.record_batch(list_columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(packed: bytes) -> list[pa.Array]:
    return [
        column.flatten()
        for column in pa.ipc.open_stream(packed).read_next_batch().columns
    ]
