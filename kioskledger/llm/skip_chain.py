"""Skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

The score of a labelling sums one weight per token label and feature, and one per edge for the
labels at its endpoints. Edges connect adjacent tokens, and *skip* edges connect distant mentions
of the same word, which introduces cycles. Label 0 means no entity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

MAX_SWEEPS = 200
TOLERANCE = 0.01


@dataclass(frozen=True)
class FactorGraph:
    """Token features and edges. ``features`` has one row per template and one column per token.

    ``edges`` holds the earlier and later token indices for each edge kind. Within a kind, a token
    appears at most once on each side.
    """

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Weights:
    """CRF weights: a row per feature, then per (edge kind, earlier label); a column per label."""

    table: np.ndarray
    edge_kinds: int

    @classmethod
    def zeros(cls, features: int, edge_kinds: int, labels: int) -> "Weights":
        """Create all-zero weights, under which every labelling is equally likely."""
        return cls(
            np.zeros((features + edge_kinds * labels, labels), np.float32), edge_kinds
        )

    @property
    def of_edges(self) -> np.ndarray:
        """A view of the edge weights, indexed by edge kind, earlier label and later label."""
        num_labels = self.table.shape[1]
        return self.table[-self.edge_kinds * num_labels :].reshape(
            -1, num_labels, num_labels
        )


@dataclass(frozen=True)
class Beliefs:
    """Log-``scores`` per token and label, and the ``messages`` from each edge to its endpoints."""

    scores: np.ndarray
    messages: list[np.ndarray]

    def probabilities(self) -> np.ndarray:
        """Return each token's marginal distribution over the labels."""
        odds = _scores_to_odds(self.scores)
        return odds / odds.sum(axis=1, keepdims=True)


def propagate_beliefs(
    graph: FactorGraph, weights: Weights, tolerance: float = TOLERANCE
) -> Beliefs:
    """Pass messages until they converge, or for ``MAX_SWEEPS`` sweeps if they oscillate.

    Messages are initialized as if every token had label 0. All tokens are active in the first
    sweep, and afterwards only those whose incoming messages changed. Most therefore become inactive
    immediately, and disconnected components, such as different texts, do not affect each other.
    """
    scores = weights.table.take(graph.features[0], axis=0)
    for feature_ids in graph.features[1:]:
        scores += weights.table.take(feature_ids, axis=0)
    messages = []
    potentials = np.exp(weights.of_edges)
    for endpoints, edge_weights in zip(graph.edges, weights.of_edges):
        initial_messages = (
            np.stack([edge_weights[:, 0], edge_weights[0]]) - edge_weights[0, 0]
        )
        messages.append(initial_messages[:, None].repeat(len(endpoints[0]), axis=1))
        for targets, message in zip(endpoints, initial_messages):
            scores[targets] = scores.take(targets, axis=0) + message

    is_active = np.ones(len(scores), bool)
    for _ in range(MAX_SWEEPS):
        has_changed = np.zeros(len(scores), bool)
        for endpoints, incoming, potential in zip(graph.edges, messages, potentials):
            for sender, receiver, transition in (
                (0, 1, potential),
                (1, 0, potential.T),
            ):
                edge_ids = np.flatnonzero(is_active.take(endpoints[sender]))
                if not len(edge_ids):
                    continue
                cavity = scores.take(
                    endpoints[sender].take(edge_ids), axis=0
                ) - incoming[sender].take(edge_ids, axis=0)
                message = np.log(_scores_to_odds(cavity) @ transition)
                message -= message[:, :1].copy()
                delta = message - incoming[receiver].take(edge_ids, 0)
                targets = endpoints[receiver].take(edge_ids)
                incoming[receiver][edge_ids] = message
                scores[targets] = scores.take(targets, axis=0) + delta
                has_changed[targets[_row_maxima(np.abs(delta)) > tolerance]] = True
        is_active = has_changed
        if not is_active.any():
            break
    return Beliefs(scores, messages)


def log_likelihood_gradient(
    graph: FactorGraph, labels: np.ndarray, weights: Weights, beliefs: Beliefs
) -> np.ndarray:
    """Compute the gradient of the labels' log-likelihood: observed minus expected feature counts."""
    gradient = Weights(np.zeros_like(weights.table), weights.edge_kinds)
    num_rows, num_labels = gradient.table.shape
    observed = np.eye(num_labels, dtype=np.float32).take(labels, axis=0)
    for label, residuals in enumerate((observed - beliefs.probabilities()).T):
        feature_residuals = np.tile(residuals, len(graph.features))
        gradient.table[:, label] = np.bincount(
            graph.features.ravel(), feature_residuals, num_rows
        )

    potentials = np.exp(weights.of_edges)
    for kind, (endpoints, incoming) in enumerate(zip(graph.edges, beliefs.messages)):
        left, right = (
            _scores_to_odds(beliefs.scores.take(tokens, axis=0) - m)
            for tokens, m in zip(endpoints, incoming)
        )
        normalizers = np.einsum("ea,ea->e", left @ potentials[kind], right)
        expected = potentials[kind] * (left.T @ (right / normalizers[:, None]))
        gradient.of_edges[kind] = (
            observed[endpoints[0]].T @ observed[endpoints[1]] - expected
        )
    return gradient.table


def _scores_to_odds(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores relative to the row maximum, clamping to avoid slow subnormal floats."""
    return np.exp(np.maximum(scores - _row_maxima(scores)[:, None], -30))


def _row_maxima(values: np.ndarray) -> np.ndarray:
    return reduce(np.maximum, values.T)
