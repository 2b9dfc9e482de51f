"""Serialize many small integer records into a few binary blobs for shuffling.

Spark's per-row shuffle overhead far exceeds the payload of three or four integers. Each task
therefore sends one row per target partition, and the receiver decodes the rows into one matrix.
"""

import numpy as np
import pyarrow as pa

from textmatrix.functions.arrow import to_binary_array
from textmatrix.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

BLOBS_SCHEMA = "part long, n_bytes long, packed boolean, blob binary"
# Below this average size, blobs are sliced uncompressed from one array to avoid per-partition calls.
MIN_COMPRESS_BYTES = 2048
_CODEC, _SIZE_BYTES = "zstd", 8


def encode_blobs(
    records: np.ndarray, partition_ids: np.ndarray, compress: bool = True
) -> pa.RecordBatch:
    """Encode records, one per matrix row, as ``BLOBS_SCHEMA`` rows by ascending ``partition_ids``."""
    starts, lengths = find_runs(partition_ids)
    raw = np.ascontiguousarray(records).view(np.uint8)
    sizes = lengths * raw.shape[1]
    is_compressed = compress and raw.size >= MIN_COMPRESS_BYTES * len(starts)
    if is_compressed:
        blobs = pa.array(
            [
                compress_ints(raw[start : start + n])
                for start, n in zip(starts, lengths)
            ],
            pa.binary(),
        )
    else:
        blobs = to_binary_array(list_array(sizes, raw.ravel()))
    columns = [
        partition_ids[starts].astype(np.int64),
        sizes,
        np.full(len(sizes), is_compressed),
        blobs,
    ]
    return pa.record_batch(columns, names=["part", "n_bytes", "packed", "blob"])


def decode_blobs(
    blobs: pa.Table | pa.RecordBatch, dtype: type, n_fields: int
) -> np.ndarray:
    """Decode ``BLOBS_SCHEMA`` rows into one record matrix, preserving order and skipping nulls."""
    blobs = blobs.select(["n_bytes", "packed", "blob"]).drop_null()
    width = n_fields * np.dtype(dtype).itemsize
    is_compressed = np.array(blobs["packed"], bool)
    lengths = blobs["n_bytes"].to_numpy() // width
    uncompressed = b"".join(
        blobs["blob"].filter(~is_compressed).to_numpy(zero_copy_only=False)
    )
    if not is_compressed.any():
        return np.frombuffer(uncompressed, dtype).reshape(-1, n_fields)
    offsets = lengths_to_offsets(lengths)
    raw = np.empty((offsets[-1], width), np.uint8)
    uncompressed_idx = concat_ranges(
        offsets[:-1][~is_compressed], lengths[~is_compressed]
    )
    raw[uncompressed_idx] = np.frombuffer(uncompressed, np.uint8).reshape(-1, width)
    for k, blob in zip(
        np.flatnonzero(is_compressed), blobs["blob"].filter(is_compressed)
    ):
        raw[offsets[k] : offsets[k + 1]] = _decompress_byte_planes(
            blob.as_buffer(), width
        ).T
    return raw.view(dtype)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress a non-empty 1-D or 2-D integer array."""
    # Transpose into byte planes so the high bytes of small values form long runs of zeros.
    planes = values.view(np.uint8).reshape(len(values), -1).T.copy().ravel()
    return len(planes).to_bytes(_SIZE_BYTES, "little") + pa.compress(
        planes, _CODEC, asbytes=True
    )


def decompress_ints(blob: bytes, dtype: type) -> np.ndarray:
    """Decompress integers encoded by ``compress_ints``."""
    return (
        _decompress_byte_planes(blob, np.dtype(dtype).itemsize)
        .T.copy()
        .view(dtype)
        .ravel()
    )


def _decompress_byte_planes(blob: bytes | pa.Buffer, width: int) -> np.ndarray:
    content = memoryview(blob)
    size = int.from_bytes(content[:_SIZE_BYTES], "little")
    planes = pa.decompress(content[_SIZE_BYTES:], size, _CODEC)
    return np.frombuffer(planes, np.uint8).reshape(width, -1)
