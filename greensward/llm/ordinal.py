"""Cumulative-link ordinal regression on sparse features (McCullagh, JRSS B 1980).

``P(grade <= k) = logistic(thresholds[k] - weights . x)``: all grades share one weight vector and
differ only in their ordered thresholds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_RIDGE = 0.01
_MIN_THRESHOLD_GAP = 1e-3
_TOLERANCE = 1e-6
_PATIENCE = 20


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row of probabilities, lowest grade first, for each score ``weights . x``."""
    return np.diff(_sigmoid(thresholds - scores[:, None]), prepend=0, append=1)


def fit_ordinal(
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative weights and the thresholds that maximise the penalised likelihood.

    ``labels`` encodes each row's grade as consecutive integers from 0, ``sample_weights`` holds
    each row's frequency weight, and ``l1_penalties`` holds each feature's L1 penalty.
    """
    n_features = features.shape[1]
    grade_counts = np.bincount(labels, sample_weights)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(params[n_features:]), [np.inf]]
        )
        scores = features.times(weights)
        lower = cutpoints[labels] - scores
        upper = cutpoints[labels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        grad_lower = sample_weights * (1 / gap_factor - _sigmoid(-lower))
        grad_upper = sample_weights * (_sigmoid(upper) - 1 / gap_factor)
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_weights = (
            l1_penalties
            + _RIDGE * weights
            - features.transposed_times(grad_lower + grad_upper)
        )
        loss = sample_weights @ losses + weights @ (l1_penalties + _RIDGE / 2 * weights)
        return loss, np.concatenate(
            [grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]]
        )

    # The thresholds are the cumulative sum of an unconstrained first value and positive gaps.
    cum_probs = np.cumsum(grade_counts)[:-1] / grade_counts.sum()
    gaps = np.diff(np.log(cum_probs / (1 - cum_probs)), prepend=0)
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(len(gaps) - 1, _MIN_THRESHOLD_GAP)]
    )
    preconditioner = np.append(
        features.transposed_times(sample_weights),
        np.full(len(gaps), grade_counts.min()),
    )
    solution = _minimize(
        objective,
        np.append(np.zeros(n_features), gaps),
        lower_bounds,
        preconditioner + 1,
    )
    return solution[:n_features], np.cumsum(solution[n_features:])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    lower_bounds: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Run projected gradient descent with Barzilai-Borwein steps until the loss converges."""
    loss, grad = objective(params)
    history, step_size = [loss], 1.0
    while len(history) <= _PATIENCE or history[-_PATIENCE] - loss > _TOLERANCE * (
        1 + loss
    ):
        delta = (
            np.maximum(params - step_size * grad / preconditioner, lower_bounds)
            - params
        )
        new_loss, new_grad = objective(params + delta)
        if new_loss > loss + 1e-4 * grad @ delta:
            step_size /= 4
            continue
        curvature = delta @ (new_grad - grad)
        step_size = (
            delta @ (preconditioner * delta) / curvature if curvature > 0 else 1.0
        )
        params = params + delta
        loss = new_loss
        grad = new_grad
        history.append(loss)
    return params


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
