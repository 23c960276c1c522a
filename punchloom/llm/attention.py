"""A multiple-instance classifier with gated attention pooling.

Follows Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018). An instance ``x``
is encoded as ``h = tanh(E x + b)`` and weighted, within its bag, by the softmax of
``w . (tanh(V h) * sigmoid(U h))``. A logistic layer scores the weighted sum of the encodings. Only
bags have labels; the importance of each instance is learned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from punchloom.llm.training import sigmoid

_ENCODING, _ATTENTION = 24, 12
_STEPS, _BAGS_PER_STEP = 1500, 48
_LEARNING_RATE, _DECAY = 0.02, 1e-4


class _ForwardPass(NamedTuple):
    """Forward pass values. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    inputs: np.ndarray
    bag: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention classifier. Each bag is a non-empty matrix with one row per instance."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, features: int, seed: int = 0) -> "GatedAttention":
        """Return a newly initialised model that scores every bag 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            {
                "encoder": init_weights(features, _ENCODING),
                "encoder_bias": np.zeros(_ENCODING),
                "content": init_weights(_ENCODING, _ATTENTION),
                "gate": init_weights(_ENCODING, _ATTENTION),
                "attention": init_weights(_ATTENTION),
                "head": np.zeros(_ENCODING),
                "head_bias": np.zeros(1),
            }
        )

    @classmethod
    def fit(
        cls,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        features: int,
        seed: int = 0,
    ) -> "GatedAttention":
        """Train with Adam on random mini-batches to minimise bag-level cross-entropy."""
        model = cls.untrained(features, seed)
        rng = np.random.default_rng(seed)
        first_moment, second_moment = (
            dict.fromkeys(model.weights, 0.0) for _ in range(2)
        )
        for step in range(1, _STEPS + 1) if bags else ():
            batch = rng.integers(len(bags), size=_BAGS_PER_STEP)
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(
                [bags[i] for i in batch], labels[batch]
            ).items():
                grad = grad + _DECAY * model.weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
                model.weights[name] -= (
                    lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def scores(self, bags: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each bag."""
        return self._forward(bags).scores

    def attention(self, bag: np.ndarray) -> np.ndarray:
        """Return the attention weight of each instance in ``bag``. The weights sum to 1."""
        return self._forward([bag]).attention

    def _forward(self, bags: Sequence[np.ndarray]) -> _ForwardPass:
        weights = self.weights
        sizes = np.array([len(bag) for bag in bags])
        offsets = np.cumsum(sizes) - sizes
        bag = np.repeat(np.arange(len(bags)), sizes)
        inputs = np.concatenate(bags)
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, offsets)[bag]
        )
        attention /= np.add.reduceat(attention, offsets)[bag]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = sigmoid(pooled @ weights["head"] + weights["head_bias"])
        return _ForwardPass(
            inputs, bag, encoded, content, gate, attention, pooled, scores
        )

    def gradients(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each weight."""
        weights, fwd = self.weights, self._forward(bags)
        d_logits = (fwd.scores - labels) / len(bags)
        d_instances = d_logits[fwd.bag] * fwd.attention
        d_attention_logits = d_instances * (
            (fwd.encoded - fwd.pooled[fwd.bag]) @ weights["head"]
        )
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_content = d_gated * fwd.gate * (1 - fwd.content**2)
        d_gate = d_gated * fwd.content * fwd.gate * (1 - fwd.gate)
        d_encoded = np.outer(d_instances, weights["head"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoder = d_encoded * (1 - fwd.encoded**2)
        return {
            "encoder": fwd.inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": fwd.encoded.T @ d_content,
            "gate": fwd.encoded.T @ d_gate,
            "attention": d_attention_logits @ (fwd.content * fwd.gate),
            "head": d_logits @ fwd.pooled,
            "head_bias": d_logits.sum(keepdims=True),
        }
