"""A conditional random field (CRF) over an arbitrary token graph, using loopy belief propagation.

With edges between adjacent tokens and between distant mentions of an entity, this is the skip-chain
CRF of Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities" (2004).
Score arrays have one row per label and one column per token or edge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lastro.llm.descent import optimize_adam

MAX_SWEEPS = 60

_TOLERANCE = 0.01
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.25
_PRIOR_PRECISION = 0.05


@dataclass(frozen=True)
class Edges:
    """Edges that share a potential table. Token indices must be unique within each side."""

    table: str
    first: np.ndarray
    second: np.ndarray


@dataclass(frozen=True)
class Graph:
    """A token graph with per-token feature ids (one row per feature template) and edge sets."""

    features: np.ndarray
    edges: list[Edges]

    def part(self, mask: np.ndarray) -> Graph:
        """Return the subgraph selected by ``mask``. No edge may link it to unselected tokens."""
        new_indices = np.cumsum(mask) - 1
        edges = [
            Edges(
                e.table,
                new_indices[e.first[mask[e.first]]],
                new_indices[e.second[mask[e.second]]],
            )
            for e in self.edges
        ]
        return Graph(self.features[:, mask], edges)


class ConditionalRandomField:
    def __init__(self, weights: dict[str, np.ndarray]):
        """``weights`` contains the ``features`` matrix and each table of edge log potentials."""
        self.weights = weights

    @classmethod
    def fit(
        cls, graph: Graph, labels: np.ndarray, label_count: int, feature_count: int
    ) -> ConditionalRandomField:
        """Fit by maximum likelihood, estimating expectations with belief propagation."""
        tables = {
            edges.table: np.zeros((label_count, label_count)) for edges in graph.edges
        }
        model = cls({"features": np.zeros((label_count, feature_count)), **tables})
        targets = np.eye(label_count)[:, labels]
        messages = model._silence(graph)

        def compute_gradients() -> dict[str, np.ndarray]:
            return model._gradients(graph, targets, messages)

        optimize_adam(
            model.weights,
            compute_gradients,
            _TRAINING_STEPS,
            _LEARNING_RATE,
            _PRIOR_PRECISION,
        )
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _softmax(self._propagate(graph, self._silence(graph), MAX_SWEEPS))

    def _silence(self, graph: Graph) -> list[np.ndarray]:
        """Return uniform initial log messages to the first and second tokens of each edge set."""
        return [
            np.zeros((2, len(self.weights["features"]), len(e.first)))
            for e in graph.edges
        ]

    def _propagate(
        self, graph: Graph, messages: list[np.ndarray], max_sweeps: int
    ) -> np.ndarray:
        """Update messages in place and return log beliefs. Tokens resend only on belief changes."""
        beliefs = sum(
            self.weights["features"][:, feature_ids] for feature_ids in graph.features
        )
        for edges, (to_first, to_second) in zip(graph.edges, messages, strict=True):
            beliefs[:, edges.first] += to_first
            beliefs[:, edges.second] += to_second

        last_updated = np.zeros(beliefs.shape[1], int)
        for sweep in range(1, max_sweeps + 1):
            for edges, (to_first, to_second) in zip(graph.edges, messages, strict=True):
                potentials = np.exp(self.weights[edges.table])
                forward = edges.first, edges.second, to_second, to_first, potentials.T
                backward = edges.second, edges.first, to_first, to_second, potentials
                for senders, receivers, outgoing, incoming, table in (
                    forward,
                    backward,
                ):
                    active = np.flatnonzero(last_updated[senders] >= sweep - 1)
                    message = table @ _softmax(
                        beliefs[:, senders[active]] - incoming[:, active]
                    )
                    delta = np.log(message / message.sum(axis=0)) - outgoing[:, active]
                    outgoing[:, active] += delta
                    beliefs[:, receivers[active]] += delta
                    last_updated[
                        receivers[active[np.ptp(delta, axis=0) > _TOLERANCE]]
                    ] = sweep
            if not (last_updated == sweep).any():
                break
        return beliefs

    def _gradients(
        self, graph: Graph, targets: np.ndarray, messages: list[np.ndarray]
    ) -> dict:
        # Messages are warm-started from the previous step, so a few sweeps are enough.
        beliefs = self._propagate(graph, messages, 3)
        gradients = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        for row, errors in zip(
            gradients["features"], _softmax(beliefs) - targets, strict=True
        ):
            row += sum(
                np.bincount(feature_ids, errors, len(row))
                for feature_ids in graph.features
            )
        for edges, (to_first, to_second) in zip(graph.edges, messages, strict=True):
            potentials = np.exp(self.weights[edges.table])
            first_probs = _softmax(beliefs[:, edges.first] - to_first)
            second_probs = _softmax(beliefs[:, edges.second] - to_second)
            normalizers = (first_probs * (potentials @ second_probs)).sum(axis=0)
            expected = potentials * ((first_probs / normalizers) @ second_probs.T)
            gradients[edges.table] += (
                expected - targets[:, edges.first] @ targets[:, edges.second].T
            )
        return gradients


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
