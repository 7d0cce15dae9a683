"""A binary decision tree for a few thousand labelled rows, trained using Gini impurity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A node that routes rows with ``feature <= threshold`` to ``low``. Leaves are predictions."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int) -> Tree:
    """Fit a tree. Ties go to the first feature and lowest threshold; tied leaves predict True."""
    n_rows = len(labels)
    n_positives = int(labels.sum())
    majority_label = 2 * n_positives >= n_rows
    if depth == 0 or n_positives in (0, n_rows):
        return majority_label

    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    low_size = np.arange(1, n_rows)[:, None]
    low_positives = np.cumsum(labels[order], axis=0)[:-1]
    high_size = n_rows - low_size
    high_positives = n_positives - low_positives
    purity = low_positives**2 / low_size + high_positives**2 / high_size
    is_valid_split = (
        (values[1:] > values[:-1]) & (low_size >= min_leaf) & (high_size >= min_leaf)
    )
    if not is_valid_split.any():
        return majority_label

    feature, split_index = divmod(
        int(np.where(is_valid_split, purity, -1).T.argmax()), n_rows - 1
    )
    threshold = float(values[split_index : split_index + 2, feature].mean())
    is_low = rows[:, feature] <= threshold
    low, high = (
        fit_tree(rows[mask], labels[mask], depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, row: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree
