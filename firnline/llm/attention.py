"""A small gated attention network that classifies bags of instances.

Follows Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018). Bags are stored
contiguously in an instance matrix, with a separate array of bag sizes. Bags must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from firnline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_N_HIDDEN, _N_ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
# Adam's moment decay rates (beta1 and beta2), and the epsilon that prevents division by zero.
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.999, 1e-8


class _Activations(NamedTuple):
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """A network that encodes instances, applies attention pooling within each bag and scores the result."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> GatedAttention:
        """Initialise a network that predicts probability 0.5 for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        attention_params = (
            init_weights(_N_HIDDEN, _N_ATTENTION),
            init_weights(_N_HIDDEN, _N_ATTENTION),
            init_weights(_N_ATTENTION),
        )
        return cls(
            init_weights(n_features, _N_HIDDEN),
            np.zeros(_N_HIDDEN),
            *attention_params,
            np.zeros(_N_HIDDEN),
            np.zeros(1),
        )

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        seed: int,
    ) -> GatedAttention:
        """Train with Adam to minimise bag-level cross-entropy with L2 regularisation (a standard normal prior)."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(instances.shape[1], rng)
        if not len(labels):
            return network
        offsets = lengths_to_offsets(bag_sizes)
        feature_means = instances.mean(axis=0, dtype=np.float64)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch = rng.choice(
                len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
            )
            grads = network.gradient(
                instances[concat_ranges(offsets[batch], bag_sizes[batch])]
                - feature_means,
                bag_sizes[batch],
                labels[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (n_steps + 1))
                * np.sqrt(1 - _SMOOTHING**step)
                / (1 - _MOMENTUM**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                grad += weights / max(len(labels), _BAGS_PER_STEP)
                first_moment += (1 - _MOMENTUM) * (grad - first_moment)
                second_moment += (1 - _SMOOTHING) * (grad**2 - second_moment)
                weights -= (
                    step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
                )
        return network._replace(
            encoder_bias=network.encoder_bias - feature_means @ network.encoder
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> _Activations:
        """Return all layer activations, including `attention` per instance and `probability` per bag."""
        offsets = lengths_to_offsets(bag_sizes)[:-1]
        bag_indices = parent_indices(bag_sizes)
        hidden = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        relevance = (content * gate) @ self.relevance
        exp_relevance = np.exp(
            relevance - np.maximum.reduceat(relevance, offsets)[bag_indices]
        )
        attention = exp_relevance / np.add.reduceat(exp_relevance, offsets)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
        return _Activations(
            hidden,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.scorer + self.scorer_bias),
        )

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean bag-level cross-entropy with respect to each parameter."""
        hidden, content, gate, attention, pooled, probability = self.forward(
            instances, bag_sizes
        )
        bag_indices = parent_indices(bag_sizes)
        grad_logit = (probability - labels) / len(labels)
        grad_instance_logit = attention * grad_logit[bag_indices]
        grad_relevance = grad_instance_logit * (
            (hidden - pooled[bag_indices]) @ self.scorer
        )
        grad_gated = np.outer(grad_relevance, self.relevance)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_hidden = (
            np.outer(grad_instance_logit, self.scorer)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoded = grad_hidden * (1 - hidden**2)
        return GatedAttention(
            encoder=instances.T @ grad_encoded,
            encoder_bias=grad_encoded.sum(axis=0),
            content=hidden.T @ grad_content,
            gate=hidden.T @ grad_gate,
            relevance=grad_relevance @ (content * gate),
            scorer=grad_logit @ pooled,
            scorer_bias=grad_logit.sum(keepdims=True),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
