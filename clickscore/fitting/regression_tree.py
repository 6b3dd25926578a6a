"""Build a depth-3 regression tree from the feature-pair histograms aggregated in one pass.

A *histogram* has three axes: statistic (weight or weighted target), feature and bin. ``pairs``
holds one histogram for the cells in each bin of each feature, on each side of the root split.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clickscore.fitting.pair_histograms import BitmaskTrees

DEPTH = 3

# Leaf indices in heap order, where node n has children 2n + 1 and 2n + 2.
_LEAVES = range(2**DEPTH - 1, 2 ** (DEPTH + 1) - 1)

# Variance reductions below this threshold are treated as rounding error.
_MIN_GAIN = 1e-20


class Split(NamedTuple):
    """A feature and the mask of its bins that go ``left``; all go left if no split has any gain."""

    feature_no: int
    left: np.ndarray

    def children(self, node_no: int) -> list[tuple[int, np.ndarray]]:
        """Return the node index and bin mask of each child of ``node_no``."""
        return [(2 * node_no + 1, self.left), (2 * node_no + 2, ~self.left)]

    def same_as(self, other: "Split") -> bool:
        return self.feature_no == other.feature_no and np.array_equal(
            self.left, other.left
        )


def find_best_split(histogram: np.ndarray, categorical: np.ndarray) -> Split:
    """Return the split with the largest variance reduction."""
    weights, targets = histogram
    means = np.divide(
        targets, weights, out=np.full(weights.shape, np.inf), where=weights > 0
    )
    # The optimal subset of categories is a prefix when they are sorted by mean target.
    order = np.where(
        categorical[:, None], means.argsort(stable=True), np.arange(means.shape[1])
    )
    left_weight, left_sum = np.take_along_axis(histogram, order[None], axis=2).cumsum(
        axis=2
    )
    total_weight = left_weight[:, -1:]
    total_sum = left_sum[:, -1:]
    denominator = left_weight * (total_weight - left_weight) * total_weight**2
    gains = _safe_divide(
        (left_sum * total_weight - total_sum * left_weight) ** 2, denominator
    )
    feature_no, split_index = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature_no, split_index] < _MIN_GAIN:
        return Split(0, np.ones(means.shape[1], bool))
    return Split(int(feature_no), order[feature_no].argsort() <= split_index)


def marginal_histogram(pairs: np.ndarray) -> np.ndarray:
    """Return the histogram of all cells by summing over root sides and the first feature's bins.

    Each cell falls in exactly one of those bins, so none is counted twice.
    """
    return pairs[:, 0].sum(axis=(0, 1))


@dataclass(frozen=True)
class Tree:
    """A fitted regression tree.

    ``means`` holds each leaf's mean target; ``fitted`` estimates the sum of predictions per bin.
    """

    weight: float
    splits: dict[int, Split]
    means: dict[int, float]
    fitted: np.ndarray

    @classmethod
    def grow(
        cls, weight: float, root: Split, pairs: np.ndarray, categorical: np.ndarray
    ) -> "Tree":
        """Grow a tree greedily from the root split that was used to aggregate ``pairs``."""
        splits = {0: root}
        means = {}
        fitted = np.zeros(pairs.shape[-2:])
        for parent_no, side_pairs in enumerate(pairs, 1):
            parent_hist = side_pairs[0].sum(axis=0)
            splits[parent_no] = parent_split = find_best_split(parent_hist, categorical)
            for child_no, child_bins in parent_split.children(parent_no):
                child_hist = side_pairs[parent_split.feature_no, child_bins].sum(axis=0)
                splits[child_no] = child_split = find_best_split(
                    child_hist, categorical
                )
                for leaf, leaf_bins in child_split.children(child_no):
                    weight_sum, target_sum = (
                        child_hist[:, child_split.feature_no] @ leaf_bins
                    )
                    means[leaf] = float(_safe_divide(target_sum, weight_sum))
                    # An exact leaf histogram would require feature triples. Approximate it by
                    # assuming that the two splits are independent within each bin.
                    split_weights = side_pairs[
                        child_split.feature_no, leaf_bins, 0
                    ].sum(axis=0)
                    leaf_hist = split_weights * _safe_divide(
                        child_hist[0], parent_hist[0]
                    )
                    fitted += target_sum * _safe_divide(
                        leaf_hist, leaf_hist.sum(axis=1, keepdims=True)
                    )
        return cls(weight, splits, means, fitted)

    def node_rows(
        self, edges: Sequence[Sequence[float]], node_no: int = 0
    ) -> Iterator[tuple]:
        """Yield a subtree as ``schema.TREE_NODES_SCHEMA`` rows, omitting ``tree_no``.

        ``edges`` holds the upper bin edges of each numeric feature; categorical features have none.
        """
        split = self.splits.get(node_no)
        if split is None or split.left.all():
            yield self.weight, node_no, -1, 0.0, 0, -1, -1, self.means[
                _descendant_leaves(node_no)[0]
            ]
            return
        left_bins = np.flatnonzero(split.left)
        if edges[split.feature_no]:
            threshold = edges[split.feature_no][left_bins[-1]]
            categories = 0
        else:
            threshold = 0.0
            categories = int(np.sum(1 << left_bins))
        children = [child for child, _ in split.children(node_no)]
        yield self.weight, node_no, split.feature_no, threshold, categories, *children, 0.0
        for child in children:
            yield from self.node_rows(edges, child)


def to_bitmask_trees(
    trees: Sequence[Tree], bins_per_feature: Sequence[int]
) -> BitmaskTrees:
    """Convert trees to the bitmask representation evaluated on executors."""
    reachable = np.full(
        (len(bins_per_feature), max(bins_per_feature), len(trees)), 0xFF, np.uint8
    )
    outputs = np.zeros((len(trees), _leaf_bitmask(_LEAVES[-1]) + 1))
    for tree_no, tree in enumerate(trees):
        for node_no, split in tree.splits.items():
            for child, bin_mask in split.children(node_no):
                reachable[split.feature_no, ~bin_mask, tree_no] &= 0xFF - _leaf_bitmask(
                    child
                )
        for leaf, mean in tree.means.items():
            outputs[tree_no, _leaf_bitmask(leaf)] = tree.weight * mean
    return BitmaskTrees(reachable, outputs)


def _descendant_leaves(node_no: int) -> list[int]:
    if node_no in _LEAVES:
        return [node_no]
    return _descendant_leaves(2 * node_no + 1) + _descendant_leaves(2 * node_no + 2)


def _leaf_bitmask(node_no: int) -> int:
    return sum(1 << _LEAVES.index(leaf) for leaf in _descendant_leaves(node_no))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0."""
    return numerator / np.where(denominator, denominator, np.inf)
