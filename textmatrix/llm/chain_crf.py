"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Long sequences are split into chunks processed in parallel. Each chunk's *transfer matrix* sums the
path weights for every pair of first and last labels, giving exact messages at chunk boundaries.
"""

import numpy as np

from textmatrix.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Lower bound on a log potential, relative to the maximum, to prevent underflow in products.
MIN_LOG_POTENTIAL = -25.0
CHUNK_PLACES = 1024
# Above this many labels, a transfer matrix costs more than the steps saved by chunking.
MAX_CHUNKED_LABELS = 48


def potentials(scores: np.ndarray, axis: int | None = 0) -> np.ndarray:
    """Convert scores to positive potentials, scaled so the maximum along ``axis`` is 1."""
    shifted = scores - scores.max(axis=axis, keepdims=True, initial=-np.inf)
    return np.exp(np.maximum(shifted, MIN_LOG_POTENTIAL), dtype=np.float32)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected count of each transition.

    ``emissions[label, position]`` and ``transitions[prev, next]`` are ``potentials``. Positions
    form consecutive sequences of the given ``lengths``. They are reordered time-major, longest
    sequence first, so that one matrix multiplication advances all active sequences.
    """
    n_active = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    offsets = lengths_to_offsets(n_active)
    packed_idx = offsets[concat_ranges(0, lengths)] + rank[segment_ids(lengths)]
    source_idx = np.empty_like(packed_idx)
    source_idx[packed_idx] = np.arange(len(packed_idx))
    offsets = offsets.tolist()
    steps = [
        (slice(prev, prev + end - start), slice(start, end))
        for prev, start, end in zip(offsets, offsets[1:], offsets[2:])
    ]

    # `forward` includes a position's own emission; `backward` is the message from later positions.
    emissions = emissions.take(source_idx, axis=1)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    transitions_t = transitions.T.copy()
    for prev, curr in steps:
        belief = forward[:, curr]
        belief *= transitions_t @ forward[:, prev]
        belief /= belief.sum(axis=0)
    for prev, curr in reversed(steps):
        belief = emissions[:, curr]
        belief *= backward[:, curr]
        belief /= belief.sum(axis=0)
        backward[:, prev] = transitions @ belief

    marginals = forward * backward
    totals = marginals.sum(axis=0)
    marginals /= totals
    prev_idx = concat_ranges(np.array(offsets[:-2], np.int64), n_active[1:])
    next_beliefs = emissions[:, len(packed_idx) - len(prev_idx) :]
    expected_counts = transitions * (
        (forward.take(prev_idx, axis=1) / totals[prev_idx]) @ next_beliefs.T
    )
    return marginals.take(packed_idx, axis=1), expected_counts


def chunked_marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the ``forward_backward`` marginals in chunks of at most ``CHUNK_PLACES`` steps."""
    if len(transitions) > MAX_CHUNKED_LABELS:
        return forward_backward(emissions, transitions, lengths)[0]
    n_chunks, sizes = _chunk_layout(lengths)
    first_pos = lengths_to_offsets(sizes)[:-1]
    last_pos = lengths_to_offsets(sizes)[1:] - 1
    split_chunks = np.flatnonzero(np.repeat(n_chunks > 1, n_chunks))
    transfers = _chunk_transfer_matrices(
        emissions, transitions, first_pos[split_chunks], sizes[split_chunks]
    )
    emissions = emissions.copy()
    for seq_chunks in np.split(
        np.arange(len(split_chunks)), lengths_to_offsets(n_chunks[n_chunks > 1])[1:-1]
    ):
        forward, backward = boundary_messages(transfers[seq_chunks], transitions)
        emissions[:, first_pos[split_chunks[seq_chunks]]] *= forward.T
        emissions[:, last_pos[split_chunks[seq_chunks]]] *= backward.T
    return forward_backward(emissions, transitions, sizes)[0]


def transfer_matrix(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the relative path weights of a non-empty sequence by ``[first_label, last_label]``."""
    _, sizes = _chunk_layout(np.array([emissions.shape[1]]))
    product, *rest = _chunk_transfer_matrices(
        emissions, transitions, lengths_to_offsets(sizes)[:-1], sizes
    )
    for transfer in rest:
        product = product @ transitions @ transfer
        product /= product.max()
    return product


def boundary_messages(transfers: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the incoming messages at the first and last positions of consecutive chunks."""
    forward, backward = messages = np.ones((2, len(transfers), len(transitions)))
    for k in range(1, len(transfers)):
        fwd_msg = forward[k - 1] @ transfers[k - 1] @ transitions
        bwd_msg = transitions @ (transfers[-k] @ backward[-k])
        forward[k], backward[-k - 1] = fwd_msg / fwd_msg.max(), bwd_msg / bwd_msg.max()
    return messages


def _chunk_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of chunks per sequence and the size of each chunk."""
    n_chunks = -(-lengths // CHUNK_PLACES)
    remaining = np.repeat(lengths, n_chunks) - CHUNK_PLACES * concat_ranges(0, n_chunks)
    return n_chunks, np.minimum(remaining, CHUNK_PLACES)


def _chunk_transfer_matrices(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return ``[chunk, first_label, last_label]`` weights, batching active chunks at each step."""
    k = len(transitions)
    order = np.argsort(-sizes, kind="stable")
    starts = starts[order]
    transitions_f64 = transitions.astype(float)
    transfers = np.eye(k) * emissions.T[starts, None]
    for step in range(1, sizes.max(initial=0)):
        n = np.count_nonzero(sizes > step)
        propagated = (transfers[:n].reshape(-1, k) @ transitions_f64).reshape(n, k, k)
        scale = propagated.reshape(n, -1) @ np.ones((k * k, 1))
        transfers[:n] = propagated * (emissions.T[starts[:n] + step] / scale)[:, None]
    return transfers[np.argsort(order)]


class Adagrad:
    """In-place gradient ascent with a per-element adaptive learning rate."""

    def __init__(self, weights: np.ndarray, learning_rate: float, damping: float = 1.0):
        self._weights, self._rate = weights, learning_rate
        self._squares = np.full_like(weights, damping)

    def step(self, gradient: np.ndarray, where=...) -> None:
        """Apply one gradient ascent update to ``weights[where]``."""
        self._squares[where] += gradient**2
        self._weights[where] += self._rate * gradient / np.sqrt(self._squares[where])
