"""Cumulative-link ordinal regression on sparse features.

All grades share one linear predictor: ``P(grade > k) = logistic(weights @ features - thresholds[k])``,
with increasing thresholds. See McCullagh, "Regression models for ordinal data" (1980).
"""

from typing import NamedTuple

import numpy as np

from rungwise.llm.additive import logistic

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.2
# Adam decay rates (beta1, beta2) for the moving averages of the gradient and its square.
_MOMENTUM, _MEMORY = 0.9, 0.99


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def loss_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    p_below = logistic(lower - scores)
    p_above = logistic(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_terms = np.bincount(grades, p_below + gap_term, len(cutpoints))
    upper_terms = np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    return p_above - p_below, (lower_terms - upper_terms)[1:-1]


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, levels: int, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights with per-weight L1 penalties, and the ``levels - 1`` thresholds.

    Uses full-batch projected Adam. Gaps between thresholds are parameterized with softplus, so they
    stay positive even for a grade with no examples.
    """
    n_features = len(penalties)
    parameters = np.zeros(n_features + levels - 1)
    weights = parameters[:n_features]
    raw_thresholds = parameters[n_features:]
    raw_thresholds[0] = np.log((np.sum(grades == 0) + 2) / (np.sum(grades > 0) + 1))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(
            np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:]) + 1e-6)
        )

    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1):
        score_grad, threshold_grad = loss_gradients(
            features.times(weights), grades, compute_thresholds()
        )
        weight_grad = np.bincount(
            features.columns, features.values * score_grad[features.rows], n_features
        )
        raw_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, logistic(raw_thresholds[1:])
        )
        gradient = np.append(weight_grad + penalties, raw_grad)
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _MEMORY) * (gradient**2 - moment2)
        direction = (
            moment1
            / (1 - _MOMENTUM**step)
            / (np.sqrt(moment2 / (1 - _MEMORY**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, compute_thresholds()
