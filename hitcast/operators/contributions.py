"""How much each feature raises or lowers a tree model's prediction (Shapley values along tree paths).

A leaf is reached from a set K of known features with a weight that is a product
over the features on its path: one factor if the feature is in K (1 if the row
takes the path at all of its splits, else 0), another if it isn't (the share of
training weight that takes it). The mean over all orders of adding features then has
a closed form per leaf, from the coefficients of a small polynomial, so no subset is
ever tried.
"""

from __future__ import annotations

from math import factorial

import numpy as np

from hitcast.sources.model_store import Tree, TreeEnsemble


def leaf_paths(tree: Tree) -> list[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Per leaf its value and, per feature on its path, the range (low, high] that leads there and its share of weight."""
    paths, waiting = [], [(0, {})]
    while waiting:
        node_id, path = waiting.pop()
        node = tree.nodes[node_id]
        if node.is_leaf:
            paths.append((node.prediction, path))
            continue
        weights = [tree.nodes[child].impurity_stats[0] for child in (node.left, node.right)]
        low, high, share = path.get(node.feature, (-np.inf, np.inf, 1.0))
        for child, weight, span in ((node.left, weights[0], (low, min(high, node.threshold))), (node.right, weights[1], (max(low, node.threshold), high))):
            waiting.append((child, path | {node.feature: (*span, share * weight / sum(weights))}))
    return paths


def _path_values(inside: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shapley values of a product game: factor ``inside[:, i]`` (0 or 1) with feature i, ``shares[i]`` without it."""
    size = len(shares)
    orders = np.array([factorial(k) * factorial(size - k - 1) / factorial(size) for k in range(size)])
    values = np.empty(inside.shape)
    for i in range(size):
        # of the other features, the summed products over all subsets of each size
        sums = np.zeros((len(inside), size))
        sums[:, 0] = 1
        for j in range(size):
            if j != i:
                sums[:, 1:] = sums[:, 1:] * shares[j] + sums[:, :-1] * inside[:, j, None]
                sums[:, 0] *= shares[j]
        values[:, i] = (inside[:, i] - shares[i]) * (sums @ orders)
    return values


class Explainer:
    """Contributions of all features to the log-scale predictions of one tree model."""

    def __init__(self, model: TreeEnsemble):
        self.size = len(model.feature_cols)
        scale = 1 / len(model.trees) if model.averaged else 1.0
        self.leaves = []
        for tree in model.trees:
            weight = scale if model.averaged else tree.weight
            for value, path in leaf_paths(tree):
                if path:
                    features = list(path)
                    low, high, shares = (np.array(c) for c in zip(*path.values()))
                    self.leaves.append((weight * value, features, low, high, shares))

    def explain(self, rows: np.ndarray) -> np.ndarray:
        """One row of contributions per row of feature values."""
        total = np.zeros((len(rows), self.size))
        for value, features, low, high, shares in self.leaves:
            own = rows[:, features]
            inside = (own > low) & (own <= high)
            # rows that meet the same conditions have the same contributions
            kinds, kind = np.unique(inside @ (1 << np.arange(len(features), dtype=np.int64)), return_inverse=True)
            patterns = (kinds[:, None] >> np.arange(len(features)) & 1).astype(float)
            total[:, features] += value * _path_values(patterns, shares)[kind]
        return total
