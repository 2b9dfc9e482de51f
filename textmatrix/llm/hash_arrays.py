"""A read-only map from 64-bit hashes to integer rows, stored as sorted, memory-mapped arrays.

A hash's leading bits select a shard file, the next bits select a bucket of about eight entries, and
only the bits after those are stored. Rows are dictionary-encoded. Each entry takes about six bytes,
and the false positive rate is about 2 per billion lookups.
"""

from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa

from textmatrix.llm.arrays import list_array, mix64, lengths_to_offsets
from textmatrix.llm.task_files import AtomicFileWriter

BUCKET_ENTRIES = 8


def leading_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the ``n_bits`` most significant bits of each hash as an integer."""
    return (hashes >> np.uint64(1) >> np.uint64(63 - n_bits)).view(np.int64)


class Shard(NamedTuple):
    """The arrays of one shard file. ``keys[k]`` maps to the row ``rows[codes[k]]``."""

    shard_bits: int
    buckets: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if missing. Hashes must belong to this shard."""
        rows = np.zeros((len(hashes), self.rows.shape[1]), self.rows.dtype)
        if len(self.keys):
            found, positions = _search(hashes, self.shard_bits, self.buckets, self.keys)
            rows[found] = self.rows.take(self.codes[positions], axis=0)
        return rows


@dataclass(frozen=True)
class HashArrays:
    """A handle to the table ``name`` under the ``folder`` URI, stored as one file per shard.

    Tasks need only this handle, regardless of the shard count. With 64-bit keys the full hash is
    preserved, so lookups have no false positives.
    """

    folder: str
    name: str
    shard_bits: int
    n_fields: int
    key_type: str = "uint32"
    field_type: str = "int64"

    @property
    def is_mounted(self) -> bool:
        """Whether workers can memory-map the files in place."""
        return urlparse(self.folder).scheme == "file"

    def write_shard(self, shard: int, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Write a shard. ``hashes`` must be sorted ascending. Empty shards must be written too."""
        bucket_bits = (len(hashes) // (2 * BUCKET_ENTRIES)).bit_length()
        bucket_ids, keys = _split_hashes(
            hashes, self.shard_bits, bucket_bits, np.dtype(self.key_type)
        )
        weights = mix64(np.arange(self.n_fields)).view(np.int64) | 1
        encoded = pa.array(rows @ weights).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_index_by_code = np.empty(len(encoded.dictionary), np.int64)
        row_index_by_code[codes] = np.arange(len(codes))
        distinct_rows = rows[row_index_by_code].astype(self.field_type)
        arrays = {
            "buckets": lengths_to_offsets(
                np.bincount(bucket_ids, minlength=1 << bucket_bits)
            ).astype(np.int32),
            "keys": keys,
            "codes": codes.astype(np.min_scalar_type(len(distinct_rows))),
            "rows": distinct_rows.ravel(),
        }
        batch = pa.record_batch(
            {name: list_array([len(a)], a) for name, a in arrays.items()}
        )
        content = pa.BufferOutputStream()
        with pa.ipc.new_file(content, batch.schema) as writer:
            writer.write(batch)
        file = AtomicFileWriter(self.folder)
        file.write(content.getvalue())
        file.publish(".arrow", f"{self.name}-{shard}")

    def open_shard(self, shard: int, content: pa.Buffer | None = None) -> Shard:
        """Load a shard from ``content`` if given; otherwise memory-map its mounted file."""
        if content is None:
            folder = unquote(urlparse(self.folder).path)
            with pa.memory_map(f"{folder}/{self.name}-{shard}.arrow") as file:
                content = file.read_buffer()
        batch = pa.ipc.open_file(content).get_batch(0)
        *arrays, rows = (column.values.to_numpy() for column in batch.columns)
        return Shard(self.shard_bits, *arrays, rows.reshape(-1, self.n_fields))


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, bucket_bits: int, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    remaining_bits = hashes << np.uint64(shard_bits)
    keys = (
        remaining_bits
        << np.uint64(bucket_bits)
        >> np.uint64(64 - 8 * key_type.itemsize)
    )
    return leading_bits(remaining_bits, bucket_bits), keys.astype(key_type)


def _search(
    hashes: np.ndarray, shard_bits: int, buckets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search each hash's bucket. Return the match indices into ``hashes`` and ``keys``."""
    bucket_ids, query_keys = _split_hashes(
        hashes, shard_bits, (len(buckets) - 1).bit_length() - 1, keys.dtype
    )
    positions = buckets[bucket_ids]
    last = buckets[bucket_ids + 1] - 1
    for power in reversed(range(int((last - positions).max(initial=0)).bit_length())):
        probes = positions + (1 << power)
        should_advance = (probes <= last) & (
            keys.take(probes, mode="clip") <= query_keys
        )
        positions += should_advance * np.int32(1 << power)
    found = np.flatnonzero(
        (positions <= last) & (keys.take(positions, mode="clip") == query_keys)
    )
    return found, positions[found]
