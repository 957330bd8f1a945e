"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Features are discretized into quantile bins. Shallow trees are boosted on one feature at a time,
round-robin, and summed into one lookup table per feature. The feature pairs that best explain the
residuals then get two-dimensional tables in the same way. See Lou, Caruana, Gehrke and Hooker,
"Accurate intelligible models with pairwise interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularization: added to each leaf's Hessian sum to shrink small leaves toward zero.
_L2_PENALTY = 1.0
_TREE_DEPTH = 2


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass
class AdditiveModel:
    """A fitted model. ``tables`` maps one or two feature indices to log odds, indexed by bin."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges at quantiles and in the widest value gaps, which quantiles can miss."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins) / n_bins * len(values)
    )
    split_indices = np.union1d(quantiles, np.argsort(np.diff(distinct))[-n_bins // 8 :])
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, max_depth: int) -> np.ndarray:
    """Fit a greedy tree to the histograms and return the Newton step for each bin."""
    g_sum, h_sum = gradient.sum(), hessian.sum()
    best_gain = g_sum**2 / (h_sum + _L2_PENALTY)
    split = None
    for axis in range(gradient.ndim if max_depth else 0):
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        g_left, h_left = (
            hist.sum(other_axes).cumsum()[:-1] for hist in (gradient, hessian)
        )
        gains = g_left**2 / (h_left + _L2_PENALTY) + (g_sum - g_left) ** 2 / (
            h_sum - h_left + _L2_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            split = ([gains.argmax() + 1], axis)
    if split is None:
        return np.full(gradient.shape, g_sum / (h_sum + _L2_PENALTY))
    children = zip(np.split(gradient, *split), np.split(hessian, *split))
    return np.concatenate(
        [_fit_tree(*child, max_depth - 1) for child in children], split[1]
    )


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and Newton step of the best tree with one split on each of two features.

    The splits are chosen jointly because, in a pure interaction, neither has any gain on its own.
    """

    def sum_quadrants(hist: np.ndarray) -> np.ndarray:
        corner = hist.cumsum(0).cumsum(1)
        top, left = corner[:, -1:], corner[-1:]
        return np.stack(
            [corner, top - corner, left - corner, corner[-1, -1] - top - left + corner]
        )

    gradient_sums = sum_quadrants(gradient)
    leaf_values = gradient_sums / (sum_quadrants(hessian) + _L2_PENALTY)
    gains = (gradient_sums * leaf_values).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return gains.max(), leaf_values[2 * (rows > row) + (columns > column), row, column]


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 32,
    n_rounds: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the model to a feature matrix and binary labels. With no rows, it always predicts 0.5."""
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = AdditiveModel(
        [_compute_bin_edges(values, n_bins) for values in features.T], prior, {}
    )
    binned = model.bins(features)
    log_odds = np.full(len(labels), prior)

    def build_histograms(term: tuple[int, ...]) -> list[np.ndarray]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        bin_ids = np.ravel_multi_index([binned[feature] for feature in term], shape)
        probs = logistic(log_odds)
        derivatives = labels - probs, probs * (1 - probs)
        return [
            np.bincount(bin_ids, deriv, np.prod(shape)).reshape(shape)
            for deriv in derivatives
        ]

    def boost(terms: list[tuple[int, ...]], fit_fn) -> None:
        for term in terms * n_rounds:
            step = learning_rate * fit_fn(*build_histograms(term))
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[tuple(binned[feature] for feature in term)]

    feature_ids = range(features.shape[1])
    boost(
        [(feature,) for feature in feature_ids],
        lambda *hists: _fit_tree(*hists, _TREE_DEPTH),
    )
    ranked_pairs = sorted(
        combinations(feature_ids, 2),
        key=lambda pair: -_fit_interaction_tree(*build_histograms(pair))[0],
    )
    boost(ranked_pairs[:pairs], lambda *hists: _fit_interaction_tree(*hists)[1])
    return model
