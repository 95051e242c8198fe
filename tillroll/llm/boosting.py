"""Gradient-boosted trees with isotonic calibration, for a bounded sample with a few dense features.

See Friedman, "Greedy Function Approximation" (2001), and Zadrozny and Elkan, "Transforming Classifier Scores
into Accurate Multiclass Probability Estimates" (2002).
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import logistic

_NUM_BINS = 32
_RIDGE_PENALTY = 1.0
_NUM_FOLDS = 3

# Weight of the uncalibrated probability, blended in to preserve the ranking where the calibration curve is flat.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored as ``[tree, node]`` arrays. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        tree_idx = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        node_idx = np.zeros((len(samples), len(tree_idx)), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return self.base + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(
            axis=1
        )


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble and the breakpoints of the isotonic curve mapping its log-odds to observed frequencies."""

    trees: TreeEnsemble
    log_odds: np.ndarray
    frequencies: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        log_odds = self.trees.log_odds(samples)
        return (1 - _TIE_BREAK) * np.interp(
            log_odds, self.log_odds, self.frequencies
        ) + _TIE_BREAK * logistic(log_odds)


def fit_calibrated(samples: np.ndarray, labels: np.ndarray) -> CalibratedTrees:
    """Fit trees to 0/1 labels and calibrate them on out-of-fold scores."""
    fold_ids = np.arange(len(samples)) % _NUM_FOLDS
    oof_scores = np.zeros(len(samples))
    for fold in range(_NUM_FOLDS):
        oof_scores[fold_ids == fold] = fit_trees(
            samples[fold_ids != fold], labels[fold_ids != fold]
        ).log_odds(samples[fold_ids == fold])
    return CalibratedTrees(
        fit_trees(samples, labels), *fit_isotonic(oof_scores, labels)
    )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> TreeEnsemble:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from per-feature quantile histograms."""
    n_features = samples.shape[1]
    bin_edges = np.stack([_split_thresholds(column) for column in samples.T])
    bin_idx = (
        np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1)
        + np.arange(n_features) * _NUM_BINS
    )
    base_score = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    features = np.zeros((n_trees, 2**depth - 1), int)
    thresholds = np.zeros((n_trees, 2**depth - 1))
    leaves = np.zeros((n_trees, 2**depth))
    log_odds = np.full(len(samples), base_score)

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _RIDGE_PENALTY)

    for tree_idx in range(n_trees):
        probability = logistic(log_odds)
        residual, hessian = labels - probability, probability * (1 - probability)
        node_idx = np.zeros(len(samples), int)
        for n_nodes in 2 ** np.arange(depth):
            histogram_idx = (
                bin_idx + (node_idx * n_features * _NUM_BINS)[:, None]
            ).ravel()
            histograms = [
                np.bincount(
                    histogram_idx,
                    weights.repeat(n_features),
                    n_nodes * n_features * _NUM_BINS,
                )
                for weights in (residual, hessian)
            ]
            left_sums = np.reshape(
                histograms, (2, n_nodes, n_features, _NUM_BINS)
            ).cumsum(axis=-1)
            best_split = (
                (leaf_gain(left_sums) + leaf_gain(left_sums[..., -1:] - left_sums))
                .reshape(n_nodes, -1)
                .argmax(axis=1)
            )
            feature = best_split // _NUM_BINS
            threshold = bin_edges.ravel()[best_split]
            (
                features[tree_idx, n_nodes - 1 : 2 * n_nodes - 1],
                thresholds[tree_idx, n_nodes - 1 : 2 * n_nodes - 1],
            ) = (feature, threshold)
            node_idx = 2 * node_idx + (
                samples[np.arange(len(samples)), feature[node_idx]]
                > threshold[node_idx]
            )
        leaves[tree_idx] = (
            learning_rate
            * np.bincount(node_idx, residual, 2**depth)
            / (np.bincount(node_idx, hessian, 2**depth) + _RIDGE_PENALTY)
        )
        log_odds += leaves[tree_idx, node_idx]
    return TreeEnsemble(base_score, features, thresholds, leaves)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return isotonic regression breakpoints using pool adjacent violators (PAVA). The curve is 0 for empty input."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for high, positives, size in zip(
        unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= positives / size:
            low, _, prev_positives, prev_size = pools.pop()
            positives = positives + prev_positives
            size = size + prev_size
        pools.append((low, high, positives, size))
    pool_stats = np.array(pools or [(0, 0, 0, 1)], float)
    return pool_stats[:, :2].ravel(), (pool_stats[:, 2] / pool_stats[:, 3]).repeat(2)


def _split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate thresholds midway between distinct values. The last is infinity, meaning no split."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    thresholds = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _NUM_BINS - 1)).astype(
            int
        )
    ]
    return np.pad(thresholds, (0, _NUM_BINS - len(thresholds)), constant_values=np.inf)
