"""Linear-chain conditional random fields, vectorized over a batch of sequences.

``emissions`` has shape (position, label, sequence), and ``transitions[a, b]`` is the score of a
transition from label ``a`` to label ``b``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring label paths with shape (position, sequence). Ties resolve to the lower label."""
    scores = emissions.copy()
    for position in range(1, len(scores)):
        scores[position] += (
            scores[position - 1, :, None] + transitions[:, :, None]
        ).max(axis=0)
    labels = np.zeros((len(scores), scores.shape[2]), np.int64)
    labels[-1] = scores[-1].argmax(axis=0)
    for position in reversed(range(len(scores) - 1)):
        labels[position] = (
            scores[position] + transitions.take(labels[position + 1], axis=1)
        ).argmax(axis=0)
    return labels


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the negative log-likelihood with respect to emissions and transitions.

    Each gradient is the expected counts from the forward-backward algorithm minus the observed counts.
    """
    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=float
    )
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for position in range(1, len(exp_emissions)):
        forward[position] *= exp_transitions.T @ _normalize(forward[position - 1])
        backward[-position - 1] *= exp_transitions @ _normalize(backward[-position])
    beta = np.concatenate([exp_transitions @ backward[1:], np.ones_like(backward[:1])])
    normalizer = (forward * beta).sum(axis=1, keepdims=True)
    expected_transitions = exp_transitions * np.tensordot(
        (forward / normalizer)[:-1], backward[1:], ([0, 2], [0, 2])
    )

    one_hot = (labels[:, None, :] == np.arange(len(transitions))[:, None]).astype(float)
    observed_transitions = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
    return (
        forward * beta / normalizer - one_hot,
        expected_transitions - observed_transitions,
    )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._n_steps = 0

    def step(self, grads: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected update to each parameter."""
        self._n_steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for (param, first_moment, second_moment), grad in zip(
            self._state, grads, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
