"""Moving numbers between Arrow batches and NumPy inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# As a dict, a row takes about a kilobyte however little it holds.
MAX_PENDING_ROWS = 4096


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_binary_array(arrays: pa.ListArray) -> pa.BinaryArray:
    """Each array of numbers as its raw bytes, which ``numpy.frombuffer`` reads back.

    The JVM moves a byte string with one copy, but an array element by element.
    """
    numbers = arrays.flatten().to_numpy()
    offsets = arrays.offsets.to_numpy()
    buffers = [
        None,
        pa.py_buffer((offsets - offsets[0]) * numbers.itemsize),
        pa.py_buffer(numbers),
    ]
    return pa.Array.from_buffers(pa.binary(), len(arrays), buffers)


def split_arrays(arrays: pa.ListArray, length: int) -> tuple[np.ndarray, pa.ListArray]:
    """The row of each piece, and the pieces, of arrays cut after every ``length`` elements."""
    offsets = arrays.offsets.to_numpy() - arrays.offsets[0].as_py()
    n_pieces = -(-np.diff(offsets) // length)
    rows = np.repeat(np.arange(len(arrays)), n_pieces)
    starts = offsets[rows] + length * (
        np.arange(len(rows)) - (n_pieces.cumsum() - n_pieces)[rows]
    )
    cuts = np.append(starts, offsets[-1]).astype(np.int32)
    return rows, pa.ListArray.from_arrays(cuts, arrays.flatten())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Gather consecutive batches until they hold at least ``n_rows`` rows."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += batch.num_rows
        if size >= n_rows:
            yield pa.Table.from_batches(pending)
            pending, size = [], 0
    if size:
        yield pa.Table.from_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of a few large records as dicts, with arrays as NumPy views of the batch."""
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_python_values, batch.columns)):
            yield dict(zip(names, values))


def _python_values(column: pa.Array) -> Iterable:
    if pa.types.is_binary(column.type):
        # Copying them one at a time keeps the batch from being held twice.
        return (value.as_py() for value in column)
    if pa.types.is_integer(column.type) and not column.null_count:
        return column.to_numpy().tolist()
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return [flat[start:end] for start, end in zip(offsets, offsets[1:])]


def iter_runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[dict]:
    """A dict for each run of rows within a batch that agree in the integer columns ``keys``.

    A run's byte strings come joined, as one view of the batch. Its other values are those of its
    first row. So an array that travels in many short rows is read as cheaply as a whole one.
    """
    for batch in batches:
        begins = np.arange(batch.num_rows) == 0
        for key in keys:
            numbers = batch[key].to_numpy()
            begins[1:] |= numbers[1:] != numbers[:-1]
        starts, names = np.flatnonzero(begins), batch.schema.names
        for values in zip(*(_run_values(column, starts) for column in batch.columns)):
            yield dict(zip(names, values))


def _run_values(column: pa.Array, starts: np.ndarray) -> Iterable:
    if column.type not in (pa.binary(), pa.large_binary()) or not len(column):
        return column.take(starts).to_pylist()
    column = column.cast(pa.large_binary())
    _, offsets, content = column.buffers()
    cuts = np.frombuffer(offsets, np.int64)[
        column.offset + np.append(starts, len(column))
    ].tolist()
    view = memoryview(content)
    return (view[start:end] for start, end in zip(cuts, cuts[1:]))


def to_batches(
    rows: Iterable[dict], max_bytes: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """The reverse of ``iter_rows``. A batch ends at ``max_bytes`` or ``MAX_PENDING_ROWS``."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(
            len(x) if type(x) is bytes else getattr(x, "nbytes", 8)
            for x in row.values()
        )
        if size >= max_bytes or len(pending) >= MAX_PENDING_ROWS:
            yield pa.RecordBatch.from_pylist(pending)
            pending, size = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending)
