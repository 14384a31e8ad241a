"""A small binary classification tree, fitted greedily by minimising Gini impurity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows with `feature` <= `threshold` go to `low`, the rest to `high`. Leaves are booleans."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Split | bool:
    """Fit a tree to boolean `labels`. Tied splits use the lowest feature index, and tied leaves predict True."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority_label
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0).T
    low_positives = np.cumsum(labels[order], axis=0).T[:, :-1]
    n_low = np.arange(1, len(labels))
    n_high = len(labels) - n_low
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / n_low) + high_positives * (
        1 - high_positives / n_high
    )
    impurity[
        (values[:, 1:] == values[:, :-1])
        | (np.minimum(n_low, n_high) < min_samples_leaf)
    ] = np.inf
    feature_idx, split_idx = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[feature_idx, split_idx]):
        return majority_label

    threshold = float(values[feature_idx, split_idx : split_idx + 2].mean())
    is_low = features[:, feature_idx] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(int(feature_idx), threshold, low, high)


def classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    predictions = np.empty(len(features), bool)
    is_low = features[:, tree.feature] <= tree.threshold
    predictions[is_low], predictions[~is_low] = classify(
        tree.low, features[is_low]
    ), classify(tree.high, features[~is_low])
    return predictions
