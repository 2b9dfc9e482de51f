"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain, skip edges connect similar distant tokens. The resulting graph has
cycles, so inference uses loopy belief propagation.

Repeated tokens are not independent evidence. A token with several edges of one type therefore
receives the mean of their messages, not the sum, so frequency alone cannot determine a label.
"""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from textmatrix.llm.chain_crf import Adagrad, potentials

# Messages have converged when every update is below the tolerance. Cycles may prevent
# convergence, in which case the beliefs from the last sweep are returned.
TOLERANCE, MAX_SWEEPS = 0.02, 30
# Message updates smaller than this do not mark the receiving token as updated.
MIN_MESSAGE_DELTA = TOLERANCE / 10
# From this sweep on, updates are damped by half, which suppresses most oscillations.
DAMPING_START_SWEEP = 8
LEARNING_RATE, WEIGHT_DECAY = 0.6, 0.005

Edges = Sequence[tuple[np.ndarray, np.ndarray]]
_ALL = slice(None)


class Beliefs(NamedTuple):
    """``marginals[label, token]`` and the expected counts of label ``pairs`` per edge type.

    ``moving`` lists the tokens whose messages had not converged by the last sweep.
    """

    marginals: np.ndarray
    pairs: np.ndarray
    moving: np.ndarray


@dataclass(frozen=True)
class SkipChain:
    """Log-potentials: ``weights[feature, label]`` and ``couplings[edge type, label, label]``."""

    weights: np.ndarray
    couplings: np.ndarray

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute ``scores[label, token]`` from arrays that each hold one feature per token."""
        return sum(self.weights.take(feature, axis=0) for feature in features).T.copy()

    def beliefs(
        self, scores: np.ndarray, edges: Edges, with_pairs: bool = True
    ) -> Beliefs:
        """Run belief propagation until convergence, for at most ``MAX_SWEEPS`` sweeps.

        After the first sweep, a message is recomputed only if an endpoint of its edge has been
        updated, so a few oscillating cycles are cheap regardless of graph size. ``pairs`` is only
        needed for training and is empty unless ``with_pairs`` is set.
        """
        edge_potentials = [potentials(coupling, None) for coupling in self.couplings]
        # messages[edge_type][side] holds the incoming log-messages at that endpoint of each edge.
        messages = [np.zeros((2, len(scores), len(a)), np.float32) for a, _ in edges]
        inv_degrees = [
            [np.float32(1 / np.bincount(nodes)[nodes]) for nodes in ends]
            for ends in edges
        ]
        log_beliefs = scores.copy()

        def cavity_beliefs(
            edge_type: int, side: int, indices: np.ndarray | slice = _ALL
        ) -> np.ndarray:
            incoming = _take_columns(messages[edge_type][side], indices)
            return potentials(
                log_beliefs.take(edges[edge_type][side][indices], axis=1) - incoming
            )

        schedule = list(itertools.product(range(len(edge_potentials)), (0, 1)))
        last_updated = np.full(scores.shape[1], -1, np.int32)
        for sweep in range(MAX_SWEEPS):
            unconverged = []
            for step, (edge_type, side) in enumerate(schedule, sweep * len(schedule)):
                active = (
                    _incident_edges(
                        last_updated >= step - len(schedule), *edges[edge_type]
                    )
                    if sweep
                    else _ALL
                )
                receivers = edges[edge_type][side][active]
                inv_degree = inv_degrees[edge_type][side][active]
                transition = (
                    edge_potentials[edge_type].T if side else edge_potentials[edge_type]
                )
                new_messages = np.log(
                    transition @ cavity_beliefs(edge_type, 1 - side, active)
                )
                old_messages = _take_columns(messages[edge_type][side], active)
                delta = inv_degree * (new_messages - new_messages[0]) - old_messages
                delta *= 1 if sweep < DAMPING_START_SWEEP else 0.5
                # Messages are normalized relative to label 0, so its entry never changes.
                for label in range(1, len(scores)):
                    messages[edge_type][side][label][active] = (
                        old_messages[label] + delta[label]
                    )
                    np.add.at(log_beliefs[label], receivers, delta[label])
                residual = np.abs(delta).max(axis=0)
                last_updated[receivers[residual >= MIN_MESSAGE_DELTA * inv_degree]] = (
                    step
                )
                unconverged.append(receivers[residual >= TOLERANCE])
            if not any(map(len, unconverged)):
                break

        pairs = []
        for edge_type, potential in enumerate(edge_potentials if with_pairs else ()):
            cavity_a = cavity_beliefs(edge_type, 0)
            cavity_b = cavity_beliefs(edge_type, 1)
            pairs.append(
                potential
                * (
                    cavity_a
                    / (cavity_a * (potential @ cavity_b)).sum(axis=0)
                    @ cavity_b.T
                )
            )
        marginals = potentials(log_beliefs)
        return Beliefs(
            marginals / marginals.sum(axis=0),
            np.array(pairs),
            np.concatenate(unconverged),
        )

    def fit(
        self, batches: Iterable[tuple[list[np.ndarray], Edges, np.ndarray]]
    ) -> None:
        """Take one log-likelihood gradient ascent step per ``(features, edges, labels)`` batch."""
        n_features, k = self.weights.shape
        weight_opt, coupling_opt = (
            Adagrad(a, LEARNING_RATE) for a in (self.weights, self.couplings)
        )
        for features, edges, labels in batches:
            marginals, expected, _ = self.beliefs(self.scores(features), edges)
            errors = np.tile(
                (labels == np.arange(k)[:, None]) - marginals, len(features)
            )
            gradient = [
                np.bincount(np.concatenate(features), row, n_features) for row in errors
            ]
            weight_opt.step(np.transpose(gradient) - WEIGHT_DECAY * self.weights)
            observed = [
                np.bincount(labels[a] * k + labels[b], minlength=k * k)
                for a, b in edges
            ]
            coupling_opt.step(np.reshape(observed, expected.shape) - expected)


def _incident_edges(token_mask: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the indices of edges ``a``-``b`` with at least one endpoint in ``token_mask``."""
    return np.flatnonzero(token_mask.take(a) | token_mask.take(b))


def _take_columns(values: np.ndarray, indices: np.ndarray | slice) -> np.ndarray:
    return (
        values[:, indices]
        if isinstance(indices, slice)
        else values.take(indices, axis=1)
    )
