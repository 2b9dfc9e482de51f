"""Helpers for hashing, grouping and slicing NumPy and Arrow arrays within a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
# Small enough for a chunk to stay in the CPU cache across all mixing steps.
_MIX_CHUNK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    for start in range(0, len(mixed), _MIX_CHUNK_SIZE):
        chunk = mixed[start : start + _MIX_CHUNK_SIZE]
        chunk += GOLDEN_RATIO_64
        chunk ^= chunk >> np.uint64(30)
        chunk *= _MIX_FIRST
        chunk ^= chunk >> np.uint64(27)
        chunk *= _MIX_SECOND
        chunk ^= chunk >> np.uint64(31)
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of the equal-length integer columns."""
    first, *rest = columns
    hashes = mix64(first)
    for column in rest:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_weight``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_text_bytes`` to its ``text`` column."""
    for batch in batches:
        # Workers are reused, and Arrow would retain memory freed by earlier batches and tasks.
        pa.default_memory_pool().release_unused()
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches sorted by integer ``keys`` so that no key spans multiple output tables."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        starts, _ = find_runs(*(pending[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield pending[: starts[-1]]
            pending = pending[starts[-1] :]
    if pending:
        yield pending


def list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named, equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
