"""Build the trie for one shard of conversations within a task, using padded turn id matrices.

Each row is a conversation and each column a depth. Once the rows are sorted, those under any node
are contiguous, and a node starts wherever a row differs from the previous one in this or an earlier
column. The matrix is built in column bands containing only the rows long enough to reach them, so
one long conversation does not force padding on all the others.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from textmatrix.llm.arrays import list_array, lengths_to_offsets, concat_ranges

# A conversation's path is the concatenation of its turn digests.
DIGEST_BYTES = 16
NARROWEST_BAND, WIDEST_BAND = 8, 1024
_PADDING = 0

PARTIAL_NODES_SCHEMA = (
    "shard long, node string, parent string, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, n_tokens long, "
    "ending array<long>, leg long"
)


class _TurnRows(NamedTuple):
    """Row ``r`` is ``turn_ids[starts[r]:starts[r] + lengths[r]]``. Ids preserve digest order."""

    turn_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def bands(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each band's start column, the rows that reach it, and their padded matrix."""
        rows, start_col = np.arange(len(self.lengths)), 0
        while len(rows := rows[self.lengths[rows] > start_col]):
            columns = start_col + np.arange(
                np.clip(start_col, NARROWEST_BAND, WIDEST_BAND)
            )
            ids = self.turn_ids.take(self.starts[rows, None] + columns, mode="clip")
            yield start_col, rows, np.where(
                columns < self.lengths[rows, None], ids, _PADDING
            )
            start_col += len(columns)


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Build the local trie nodes (``PARTIAL_NODES_SCHEMA``) for a shard of conversation segments.

    Only nodes containing the first or last row can span shards. Their ``node`` column holds a hash
    of their turns, which their children reference as ``parent``.
    """
    rows = _to_turn_rows(shard)
    order = _lexical_order(rows, shard["conv_id"].to_numpy())
    shard = shard.take(order)
    rows = _TurnRows(rows.turn_ids, rows.starts[order], rows.lengths[order])
    conv_ids = shard["conv_id"].to_numpy()
    lengths = rows.lengths
    depth, row, is_node_start = _filled_cells(rows)
    starts = np.flatnonzero(is_node_start)

    # `flat_index` is in row-major order, where each cell directly follows its parent.
    offsets = lengths_to_offsets(lengths + 1)
    flat_index = offsets[row] + depth
    cell_to_node = np.empty(len(row), np.int64)
    cell_to_node[flat_index] = np.cumsum(is_node_start) - 1
    parent = pa.array(cell_to_node[flat_index[starts] - 1], mask=depth[starts] == 0)
    sizes = np.zeros(len(row), np.int64)
    sizes[concat_ranges(offsets[:-1] + 1, lengths)] = pc.list_flatten(
        shard["sizes"]
    ).to_numpy()
    token_offsets = lengths_to_offsets(sizes)

    # A row's saved tokens are those in the prefix it shares with the previous row.
    n_shared = np.bincount(row[~is_node_start], minlength=len(conv_ids))
    saved_tokens = (
        token_offsets[(offsets[:-1] + n_shared)[row]] - token_offsets[flat_index]
    )
    is_terminal = depth == lengths[row]
    is_leaf = np.append(n_shared[1:], 0) <= lengths

    def sum_by_node(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, dtype=np.int64)

    hashes = np.full(len(starts), None)
    for boundary in (0, len(conv_ids) - 1):
        hashes[cell_to_node[offsets[boundary] : offsets[boundary + 1]]] = (
            _prefix_digests(shard["path"][boundary].as_py())
        )
    hashes = pa.array(hashes, pa.string())
    min_conv_ids = pa.array(np.minimum.reduceat(conv_ids[row], starts))
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(starts)),
            "node": hashes,
            "parent": hashes.take(parent),
            "conv_id": min_conv_ids,
            "depth": depth[starts],
            "parent_conv_id": min_conv_ids.take(parent),
            "n_convs": np.diff(starts, append=len(row)),
            "n_children": sum_by_node(~is_terminal & (depth + 1 >= n_shared[row])),
            "n_leaves": sum_by_node((is_leaf + shard["leaves_below"].to_numpy())[row]),
            "saved_tokens": sum_by_node(
                saved_tokens.clip(0) + shard["saved_below"].to_numpy()[row]
            ),
            "n_tokens": sizes[flat_index[starts]],
            "ending": list_array(sum_by_node(is_terminal), conv_ids[row[is_terminal]]),
            "leg": shard["leg"].take(row[starts]),
        }
    )


def _to_turn_rows(shard: pa.Table) -> _TurnRows:
    lengths = pc.list_value_length(shard["sizes"]).to_numpy().astype(np.int64)
    buffer = pa.py_buffer(b"".join(shard["path"].to_pylist()))
    digests = pa.Array.from_buffers(
        pa.binary(DIGEST_BYTES), lengths.sum(), [None, buffer]
    )
    turn_ids = pc.rank(digests, tiebreaker="dense").to_numpy().astype(np.int64)
    return _TurnRows(turn_ids, lengths_to_offsets(lengths)[:-1], lengths)


def _lexical_order(rows: _TurnRows, conv_ids: np.ndarray) -> np.ndarray:
    """Return row indices sorted by turns, then by id. Each band breaks ties in the previous one."""
    rank = np.argsort(np.argsort(conv_ids))
    for _, band_rows, matrix in reversed(list(rows.bands())):
        order = np.lexsort([rank[band_rows], *matrix.T[::-1]])
        rank[band_rows[order]] = len(rank) + np.arange(len(order))
    return np.argsort(rank)


def _filled_cells(rows: _TurnRows) -> tuple[np.ndarray, ...]:
    """Return ``(depth, row, is_node_start)`` for non-padding cells of sorted rows, by depth."""
    all_rows = np.arange(len(rows.lengths))
    cells = [(0 * all_rows, all_rows, all_rows == 0)]
    prefix_ids = 0 * all_rows
    for start_col, band_rows, matrix in rows.bands():
        changes = (
            np.diff(
                np.column_stack([prefix_ids[band_rows], matrix]), axis=0, prepend=-1
            )
            != 0
        )
        is_node_start = np.logical_or.accumulate(changes, axis=1)[:, 1:]
        prefix_ids[band_rows] = np.cumsum(is_node_start[:, -1])
        column, row = np.nonzero(matrix.T != _PADDING)
        cells.append(
            (start_col + column + 1, band_rows[row], is_node_start[row, column])
        )
    return tuple(map(np.concatenate, zip(*cells)))


def _prefix_digests(path: bytes) -> list[str]:
    """Return a 128-bit digest for every prefix of a path, starting with the empty prefix."""
    hasher = xxhash.xxh3_128()
    digests = [hasher.hexdigest()]
    for start in range(0, len(path), DIGEST_BYTES):
        hasher.update(path[start : start + DIGEST_BYTES])
        digests.append(hasher.hexdigest())
    return digests
