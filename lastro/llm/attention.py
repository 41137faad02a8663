"""A gated-attention network for multiple instance learning, trained on bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Instances
are the rows of a feature matrix, and ``offsets`` splits them into non-empty bags.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lastro.llm import arrays
from lastro.llm.descent import optimize_adam

_ENCODING_SIZE = 16
_ATTENTION_SIZE = 8
_TRAINING_STEPS = 600
_BAGS_PER_STEP = 256
_LEARNING_RATE = 0.02
_PRIOR_PRECISION = 1.0
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class Activations:
    """Per-instance and per-bag activations from a forward pass."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention:
    """A bag classifier that encodes instances, applies attention pooling and scores the result."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        """Fit the network to bags labelled 0 or 1. Training is deterministic."""
        rng = np.random.default_rng(0)
        self._centre = features.mean(axis=0, dtype=np.float64)
        self._scale = features.std(axis=0, dtype=np.float64) + _MIN_SCALE
        shapes = {
            "encoder": (features.shape[1] + 1, _ENCODING_SIZE),
            "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
            "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
            "attention": (_ATTENTION_SIZE,),
            "output": (_ENCODING_SIZE + 1,),
        }
        self.weights = {
            k: rng.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()
        }

        def compute_minibatch_gradients() -> dict[str, np.ndarray]:
            bag_ids = rng.permutation(len(labels))[:_BAGS_PER_STEP]
            sizes = offsets[bag_ids + 1] - offsets[bag_ids]
            instances = features[arrays.concat_ranges(offsets[bag_ids], sizes)]
            return self.gradients(
                instances, arrays.lengths_to_offsets(sizes), labels[bag_ids]
            )

        weight_decay = _PRIOR_PRECISION / len(labels)
        optimize_adam(
            self.weights,
            compute_minibatch_gradients,
            _TRAINING_STEPS,
            _LEARNING_RATE,
            weight_decay,
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_ids = arrays.segment_ids(offsets)
        inputs = _add_bias_column((features - self._centre) / self._scale)
        encodings = np.tanh(inputs @ weights["encoder"])
        content = np.tanh(encodings @ weights["content"])
        gates = _sigmoid(encodings @ weights["gate"])
        attn_logits = (content * gates) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = _add_bias_column(
            np.add.reduceat(attention[:, None] * encodings, bag_starts)
        )
        scores = _sigmoid(pooled @ weights["output"])
        return Activations(inputs, encodings, content, gates, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean bag-level cross-entropy for each weight array."""
        weights = self.weights
        bag_ids = arrays.segment_ids(offsets)
        acts = self.forward(features, offsets)
        d_logits = (acts.scores - labels) / len(labels)
        d_pooled = np.outer(d_logits, weights["output"][:-1])[bag_ids]
        d_attn_logits = acts.attention * (
            d_pooled * (acts.encodings - acts.pooled[bag_ids, :-1])
        ).sum(axis=1)
        d_gated = np.outer(d_attn_logits, weights["attention"]) * acts.gates
        d_content = d_gated * (1 - acts.content**2)
        d_gates = d_gated * acts.content * (1 - acts.gates)
        d_encodings = acts.attention[:, None] * d_pooled
        d_encodings += d_content @ weights["content"].T + d_gates @ weights["gate"].T
        return {
            "encoder": acts.inputs.T @ (d_encodings * (1 - acts.encodings**2)),
            "content": acts.encodings.T @ d_content,
            "gate": acts.encodings.T @ d_gates,
            "attention": (acts.content * acts.gates).T @ d_attn_logits,
            "output": acts.pooled.T @ d_logits,
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])
