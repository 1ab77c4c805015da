"""A linear-chain conditional random field with two labels, 0 and 1.

A label sequence's score is the sum of the unary scores of items labelled 1, plus a coupling weight for each adjacent
pair with the same label. An item's unary score is linear in its own features and those of the previous and next items.
Sequences are concatenated in one feature matrix, and ``lengths`` defines their boundaries.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from claimspark.llm.ragged import iter_indices_by_position, lengths_to_offsets

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-6


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _get_neighbour_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each item's previous, own and next index as three rows, clamped at sequence boundaries."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    first = np.repeat(offsets[:-1], lengths)
    last = np.repeat(offsets[1:] - 1, lengths)
    return np.stack(
        [np.maximum(indices - 1, first), indices, np.minimum(indices + 1, last)]
    )


def _forward(unary: np.ndarray, lengths: np.ndarray, coupling: float) -> np.ndarray:
    """Compute the log odds of each item's label, given the unary scores up to and including its own."""
    log_odds = np.empty_like(unary)
    messages = np.zeros(len(lengths))
    coupling_strength = np.tanh(coupling / 2) * (1 - np.finfo(float).eps)
    for indices in iter_indices_by_position(lengths):
        log_odds[indices] = step_log_odds = unary[indices] + messages[: len(indices)]
        messages = 2 * np.arctanh(coupling_strength * np.tanh(step_log_odds / 2))
    return log_odds


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS. ``objective`` must return its value and gradient."""
    value, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, improvement, (value, gradient) = x + direction, value - trial[0], trial
        if improvement <= _TOLERANCE * value:
            break
    return x


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``parameters`` holds the coupling, a bias, and weights for the previous, own and next features."""

    parameters: np.ndarray

    def _forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        coupling, bias = self.parameters[:2]
        context_scores = self.parameters[2:].reshape(3, -1) @ features.T
        unary = bias + np.take_along_axis(
            context_scores, _get_neighbour_indices(lengths), axis=1
        ).sum(axis=0)
        return (
            unary,
            _forward(unary, lengths, coupling),
            _forward(unary[::-1], lengths[::-1], coupling)[::-1],
        )

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        unary, forward, backward = self._forward_backward(features, lengths)
        return _sigmoid(forward + backward - unary)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient."""
        coupling = self.parameters[0]
        neighbours = _get_neighbour_indices(lengths)
        unary, forward, backward = self._forward_backward(features, lengths)
        has_next = neighbours[2] > neighbours[1]
        left_idx = np.flatnonzero(has_next)
        agreements = np.count_nonzero(labels[left_idx] == labels[left_idx + 1])
        log_partition = np.logaddexp(forward, coupling * has_next).sum()

        p_left = _sigmoid(forward[left_idx])
        p_right = _sigmoid(backward[left_idx + 1])
        p_agree = p_left * p_right + (1 - p_left) * (1 - p_right)
        p_prior = _sigmoid(coupling)
        expected_agreements = (
            p_agree * p_prior / (p_agree * p_prior + (1 - p_agree) * (1 - p_prior))
        ).sum()
        errors = _sigmoid(forward + backward - unary) - labels
        score_grads = np.stack(
            [np.bincount(indices, errors, len(labels)) for indices in neighbours]
        )
        gradient = np.concatenate(
            [
                [expected_agreements - agreements, errors.sum()],
                (score_grads @ features).ravel(),
            ]
        )
        return log_partition - unary @ labels - coupling * agreements, gradient

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Minimize the mean loss per item plus ``penalty`` times half the squared L2 norm of the parameters.

        Empty input gives all-zero parameters.
        """
        num_items = max(len(labels), 1)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(parameters).loss(features, lengths, labels)
            return (
                loss / num_items + penalty * parameters @ parameters / 2,
                gradient / num_items + penalty * parameters,
            )

        return cls(_minimize_lbfgs(objective, np.zeros(2 + 3 * features.shape[1])))
