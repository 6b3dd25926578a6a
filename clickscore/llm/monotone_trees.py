"""Gradient-boosted trees for binary classification with monotonic constraints.

A split on a constrained feature must order its child values in the required direction. Their
midpoint then bounds all leaves under each child, so each tree, and the ensemble, is monotonic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. Rows go left when feature value <= threshold.

    Both children of a leaf point to the leaf itself, so all rows take the same number of steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base_margin: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized across all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.base_margin + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. With no training rows, all predictions are 0.5.

    A constraint of 1 makes predictions non-decreasing in a feature; -1 makes them non-increasing.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, constraints, learning_rate, base_margin)
    roots = [builder.add_tree(labels, max_depth) for _ in range(n_trees)]
    node_arrays = map(np.array, zip(*builder.nodes))
    return BoostedTrees(np.array(roots), *node_arrays, max_depth, base_margin)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


class _Split(NamedTuple):
    gain: float
    feature: int
    last_left_bin: int
    midpoint: float


Bounds = tuple[float, float]


class _TreeBuilder:
    def __init__(
        self,
        features: np.ndarray,
        constraints: Sequence[int],
        learning_rate: float,
        base_margin: float,
    ):
        self.nodes: list[_Node] = []
        self._columns = features.T
        self._bins = [_assign_bins(column) for column in self._columns]
        self._directions = constraints
        self._rate = learning_rate
        self._margins = np.full(len(features), base_margin)

    def add_tree(self, labels: np.ndarray, max_depth: int) -> int:
        probs = _sigmoid(self._margins)
        grad_hess = np.stack([probs - labels, probs * (1 - probs)])
        return self._grow(
            np.arange(len(labels)), grad_hess, max_depth, (-np.inf, np.inf)
        )

    def _grow(
        self, rows: np.ndarray, grad_hess: np.ndarray, depth: int, bounds: Bounds
    ) -> int:
        """Append the subtree for these rows in post-order and return the index of its root."""
        value, leaf_gain = _best_leaf_value(*grad_hess.sum(axis=1), bounds)
        features = range(len(self._bins) if depth and len(rows) > 1 else 0)
        splits = (
            self._best_split(feature, rows, grad_hess, bounds) for feature in features
        )
        split = max(splits, default=None)
        if split is None or split.gain < leaf_gain + _MIN_GAIN:
            self._margins[rows] += self._rate * value
            leaf_index = len(self.nodes)
            self.nodes.append(_Node(0, 0.0, leaf_index, leaf_index, self._rate * value))
            return leaf_index

        left_mask = self._bins[split.feature][rows] <= split.last_left_bin
        values = self._columns[split.feature][rows]
        threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
        lower = (bounds[0], split.midpoint)
        upper = (split.midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
        children = zip(
            (left_mask, ~left_mask), child_bounds[self._directions[split.feature]]
        )
        left, right = [
            self._grow(rows[mask], grad_hess[:, mask], depth - 1, b)
            for mask, b in children
        ]
        self.nodes.append(_Node(split.feature, threshold, left, right, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, feature: int, rows: np.ndarray, grad_hess: np.ndarray, bounds: Bounds
    ) -> _Split:
        bins = self._bins[feature][rows]
        left_sums = np.cumsum(
            [np.bincount(bins, weights) for weights in grad_hess], axis=1
        )
        left_value, left_gain = _best_leaf_value(*left_sums, bounds)
        right_value, right_gain = _best_leaf_value(
            *(left_sums[:, -1:] - left_sums), bounds
        )
        split_bins = np.arange(left_sums.shape[1])
        is_monotonic = self._directions[feature] * (right_value - left_value) >= 0
        is_valid = (
            is_monotonic & (split_bins >= bins.min()) & (split_bins < split_bins[-1])
        )
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        best = int(gains.argmax())
        return _Split(
            gains[best], feature, best, (left_value[best] + right_value[best]) / 2
        )


def _best_leaf_value(gradient, hessian, bounds: Bounds):
    """Return the optimal leaf value within ``bounds`` and its loss reduction."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), *bounds)
    return value, -value * (gradient + value * (hessian + _L2_PENALTY) / 2)


def _assign_bins(column: np.ndarray) -> np.ndarray:
    """Bin values by quantile, adding equal-width edges so no bin spans a large gap in the data."""
    if not len(column):
        return np.zeros(0, np.intp)
    fractions = np.linspace(0, 1, _BINS)
    edges = np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )
    return np.searchsorted(edges, column)
