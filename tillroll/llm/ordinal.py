"""Ordinal regression with a cumulative logit link, on sparse features.

All grades share one weight vector and differ only in their thresholds:
``P(grade > k) = logistic(weights . features - thresholds[k])``.
See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import logistic


class SparseRows(NamedTuple):
    """A sparse COO matrix with ``count`` rows, storing the ``row``, ``column`` and ``value`` of each nonzero entry."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.count)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and grade ``k``, with a trailing column of zeros."""
    return logistic(scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    n_features: int,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by penalised maximum likelihood, for grades 0 to ``n_grades - 1``."""
    initial_params = np.zeros(n_features + n_grades - 1)
    fitted_params = _minimize_lbfgs(
        lambda params: penalised_loss(params, features, grades, n_features, ridge),
        initial_params,
    )
    return fitted_params[:n_features], _gaps_to_thresholds(fitted_params[n_features:])


def penalised_loss(
    params: np.ndarray,
    features: SparseRows,
    grades: np.ndarray,
    n_features: int,
    ridge: float,
) -> tuple[float, np.ndarray]:
    """Return the ridge-penalised negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold and the log gaps between consecutive thresholds.
    """
    weights = params[:n_features]
    gaps = params[n_features:]
    tail_probs = tail_probabilities(features.times(weights), _gaps_to_thresholds(gaps))
    p_at_least, p_above = (
        tail_probs[np.arange(features.count), grades + offset] for offset in (0, 1)
    )
    likelihood = np.maximum(p_at_least - p_above, 1e-300)
    d_lower = p_at_least * (1 - p_at_least) / likelihood
    d_upper = -p_above * (1 - p_above) / likelihood

    d_weights = np.bincount(
        features.column,
        features.value * (p_at_least + p_above - 1)[features.row],
        n_features,
    )
    d_thresholds = np.bincount(grades, d_lower, len(gaps) + 2) + np.bincount(
        grades + 1, d_upper, len(gaps) + 2
    )
    d_gaps = d_thresholds[-2:0:-1].cumsum()[::-1] * np.concatenate(
        [[1], np.exp(gaps[1:])]
    )
    loss = ridge / 2 * params @ params - np.log(likelihood).sum()
    return float(loss), np.concatenate([d_weights, d_gaps]) + ridge * params


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.concatenate([gaps[:1], np.exp(gaps[1:])]).cumsum()


def _minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
    history_size: int = 6,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the relative loss improvement is at most ``tolerance``."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=history_size)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step

        new_loss, new_gradient = loss_and_gradient(params + direction)
        while not new_loss <= loss + 1e-4 * gradient @ direction:
            direction /= 2
            new_loss, new_gradient = loss_and_gradient(params + direction)
        params = params + direction
        grad_diff = new_gradient - gradient
        if loss - new_loss <= tolerance * loss:
            return params
        if (curvature := direction @ grad_diff) > 0:
            history.append((direction, grad_diff, curvature))
            scale = curvature / (grad_diff @ grad_diff)
        loss, gradient = new_loss, new_gradient
