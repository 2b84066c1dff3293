"""A binary decision tree classifier, trained in memory using Gini impurity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SplitNode(NamedTuple):
    """An internal node: rows whose `feature` is at most `threshold` go to `low`. Leaves are bool."""

    feature: int
    threshold: float
    low: SplitNode | bool
    high: SplitNode | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> SplitNode | bool:
    """Fit a tree to boolean labels. Ties between splits go to the lowest feature index."""
    majority = bool(2 * labels.sum() > len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority
    splits = [_find_best_split(column, labels, min_leaf) for column in features.T]
    feature = int(np.argmin([impurity for impurity, _ in splits]))
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority
    low_mask = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (low_mask, ~low_mask)
    )
    return low if low == high else SplitNode(feature, threshold, low, high)


def _find_best_split(
    column: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(column, kind="stable")
    values = column[order]
    n_low = np.arange(1, len(values))
    n_pos_low = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[(values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_idx = np.argmin(impurity)
    return float(impurity[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2


def predict_label(tree: SplitNode | bool, features: Sequence[float]) -> bool:
    while isinstance(tree, SplitNode):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree
