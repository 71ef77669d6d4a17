"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as the weighted feature sum of items labelled 1, minus a cost per label change.

    Attributes:
        weights: One weight per feature.
        switch_cost: Transition penalty for adjacent items with different labels.
    """

    weights: tuple[float, ...]
    switch_cost: float

    def decode(self, emissions: Sequence[float]) -> list[bool]:
        """Viterbi-decode the best label sequence from emission scores (weighted features). Ties resolve to 1."""
        score_0 = score_1 = 0.0
        backpointers = []
        for position, emission in enumerate(emissions):
            cost = self.switch_cost if position else 0.0
            backpointers.append((score_1 - cost >= score_0, score_1 >= score_0 - cost))
            score_0, score_1 = (
                max(score_0, score_1 - cost),
                max(score_1, score_0 - cost) + emission,
            )
        label, labels = score_1 >= score_0, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]

    def refined(
        self, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> LinearChainCRF:
        """Fit a maximum a posteriori (MAP) model with a Gaussian prior centred on this model's parameters.

        ``labels`` has one row per sequence, and ``features`` has one vector per entry of ``labels``.
        """
        prior = np.array([*self.weights, self.switch_cost])
        observed = np.append(
            np.tensordot(labels, features, 2), -np.count_nonzero(np.diff(labels))
        )

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            log_partition, expected = _forward_backward(
                features, parameters[:-1], parameters[-1]
            )
            delta = parameters - prior
            loss = log_partition - parameters @ observed + penalty / 2 * delta @ delta
            return (
                loss / labels.size,
                (expected - observed + penalty * delta) / labels.size,
            )

        *weights, switch_cost = _minimize(compute_loss_and_gradient, prior).tolist()
        return LinearChainCRF(tuple(weights), switch_cost)


def _forward_backward(
    features: np.ndarray, weights: np.ndarray, switch_cost: float
) -> tuple[float, np.ndarray]:
    """Compute the summed log partition function and its gradient with the forward-backward algorithm."""
    emissions = (features @ weights).T
    unary_scores = np.stack([np.zeros_like(emissions), emissions], axis=1)
    forward = unary_scores.copy()
    backward = np.zeros_like(unary_scores)

    def apply_transition(scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(scores, scores[::-1] - switch_cost)

    for step in range(1, len(unary_scores)):
        forward[step] += apply_transition(forward[step - 1])
        backward[-1 - step] = apply_transition(backward[-step] + unary_scores[-step])
    log_partition = np.logaddexp(*forward[-1])
    positive_marginals = np.exp(forward[:, 1] + backward[:, 1] - log_partition)
    expected_switches = np.exp(
        forward[:-1, ::-1]
        - switch_cost
        + unary_scores[1:]
        + backward[1:]
        - log_partition
    ).sum()
    return log_partition.sum(), np.append(
        np.tensordot(positive_marginals.T, features, 2), -expected_switches
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    (value, gradient), identity = objective(point), np.eye(len(point))
    inverse_hessian = identity
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[
            0
        ] > value + 0.1 * gradient @ step and -gradient @ step > _TOLERANCE**2:
            step /= 2
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta < _TOLERANCE**2 or gradient @ gradient < _TOLERANCE**2:
            break
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        point, (value, gradient) = point + step, trial
    return point
