"""Histogram-based gradient-boosted trees for the logistic loss, grown level by level.

Friedman, "Greedy Function Approximation" (2001), with the Newton steps of Chen and Guestrin (KDD 2016). Unlike
MLlib's trees, these support monotonic constraints, so that a text outside the training range is not misclassified.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64


class BoostedTrees(NamedTuple):
    """An ensemble of full binary trees, one per row. Node n has the children 2n and 2n + 1, and the root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of feature values."""
        total = np.full(len(values), self.bias)
        rows = np.arange(len(values))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(values), int)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (values[rows, features[node]] > thresholds[node])
            total += leaves[node - len(leaves)]
        return total


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    is_increasing: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    ridge: float = 2.0,
) -> BoostedTrees:
    """Fit an ensemble to labels in [0, 1]. The margin is non-decreasing in each feature flagged ``is_increasing``."""
    bin_edges = np.array([_compute_bin_edges(column) for column in values.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, values.T)]
    )
    shape = (trees, 1 << depth)
    bias = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    model = BoostedTrees(np.zeros(shape, int), np.zeros(shape), np.zeros(shape), bias)
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    for tree in range(trees):
        predicted = 1 / (1 + np.exp(-margins))
        derivatives = labels - predicted, predicted * (1 - predicted)
        node_index = np.zeros(len(labels), int)
        bounds = np.array([[-np.inf, np.inf]])
        for width in (1 << level for level in range(depth)):
            bin_ids = node_index * _NUM_BINS + binned
            histograms = np.array(
                [
                    [np.bincount(ids, weights, width * _NUM_BINS) for ids in bin_ids]
                    for weights in derivatives
                ]
            )
            histograms = histograms.reshape(2, len(binned), width, _NUM_BINS).swapaxes(
                1, 2
            )
            feature, split_bin, steps, bounds = _find_best_splits(
                histograms, bounds, is_increasing, ridge
            )
            model.features[tree, width : 2 * width] = feature
            model.thresholds[tree, width : 2 * width] = bin_edges[feature, split_bin]
            node_index = 2 * node_index + (
                binned[feature[node_index], rows] > split_bin[node_index]
            )
        model.leaves[tree] = rate * steps
        margins += model.leaves[tree][node_index]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints of distinct values, evenly spaced by rank. The last is infinite, so a node need not split."""
    distinct = np.unique(column)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).round().astype(int)]


def _find_best_splits(
    histograms: np.ndarray, bounds: np.ndarray, is_increasing: np.ndarray, ridge: float
) -> tuple[np.ndarray, ...]:
    """Return each node's split feature and last left bin, given derivative histograms by node, feature and bin.

    Also return each child's Newton step, and the bounds on later steps that enforce the monotonic constraints.
    """
    left_sums = histograms.cumsum(axis=3)
    (residuals, hessians), (low, high) = (
        np.stack([left_sums, left_sums[..., -1:] - left_sums], axis=1),
        bounds.T,
    )
    steps = np.clip(
        residuals / (hessians + ridge), low[:, None, None], high[:, None, None]
    )
    gains = (steps * (2 * residuals - (hessians + ridge) * steps)).sum(axis=0)
    gains[is_increasing[:, None] & (steps[0] > steps[1]) & (hessians[1] > 0)] = -np.inf
    feature, split_bin = np.divmod(
        gains.reshape(len(bounds), -1).argmax(axis=1), _NUM_BINS
    )
    best_steps = steps[:, np.arange(len(bounds)), feature, split_bin]
    is_constrained = is_increasing[feature] & (
        hessians[:, np.arange(len(bounds)), feature, split_bin] > 0
    ).all(axis=0)
    midpoint = best_steps.mean(axis=0)
    child_bounds = np.column_stack(
        [
            low,
            np.where(is_constrained, midpoint, high),
            np.where(is_constrained, midpoint, low),
            high,
        ]
    )
    return feature, split_bin, best_steps.T.ravel(), child_bounds.reshape(-1, 2)
