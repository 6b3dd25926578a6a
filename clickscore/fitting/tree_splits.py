"""Histogram-based selection of Gini splits. This code runs on Spark executors.

Each input row (a cell) has ``bins``, its feature bin indices packed into one integer, a ``label``
and a bootstrap ``weight``. Node n's children are 2n + 1 and 2n + 2, so each task can number its
subtree independently.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_BITS = 6
BIN_MASK = 2**BIN_BITS - 1

SPLIT_SCHEMA = (
    "tree_no int, node_no int, feature_no int, threshold double, left_categories bigint, "
    "majority double, left_bins bigint"
)
SIZED_SPLIT_SCHEMA = f"{SPLIT_SCHEMA}, left_cells bigint, right_cells bigint"

# The modulus and two multipliers of the Lehmer random number generator.
_MODULUS = 2**31 - 1
_MULTIPLIERS = (48271, 69621)

# Subtrees with at most this many cells fit in the CPU cache, so whole levels are split at once.
_LEVEL_CELLS = 60_000

Level = dict[str, np.ndarray]


class Cells(NamedTuple):
    """The cells of a batch of nodes; ``place`` is the index of each cell's node in the batch."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    place: np.ndarray

    def of_node(self, values: np.ndarray) -> np.ndarray:
        """Look up each cell's value in an array of per-node values."""
        return values[0] if len(values) == 1 else values.take(self.place)

    def bin_of(self, feature_nos: np.ndarray) -> np.ndarray:
        return self.bins >> self.of_node(feature_nos * np.int64(BIN_BITS)) & BIN_MASK

    def where(self, mask: np.ndarray) -> "Cells":
        indices = np.flatnonzero(mask)
        return Cells(*(column.take(indices) for column in self))


@dataclass(frozen=True)
class Splitter:
    """Finds splits from per-feature upper bin ``edges`` and candidate feature ``subsets``."""

    edges: np.ndarray
    categorical: np.ndarray
    subsets: np.ndarray
    max_depth: int
    seed: int

    def subset_no(self, tree_no, node_no):
        """Return the index of a node's sampled feature subset. Accepts bigint Columns or arrays."""
        state = (
            node_no * _MULTIPLIERS[0] + tree_no * _MULTIPLIERS[1] + self.seed % _MODULUS
        )
        for increment in _MULTIPLIERS:
            state = state % _MODULUS
            state = state * state + increment
        return state % _MODULUS % len(self.subsets)

    def split_node(self, counts: pa.Table) -> pa.Table:
        """Split one node, given its weight and cell count per label, candidate feature and bin."""
        tree_no = counts["tree_no"][0].as_py()
        node_nos = np.array([counts["node_no"][0].as_py()])
        label, candidate, bin_no = (
            counts[n].to_numpy() for n in ("label", "candidate", "bin")
        )
        histogram = np.zeros((2, 1, self.subsets.shape[1], self.edges.shape[1]))
        histogram[label, 0, candidate, bin_no] = counts["weight"].to_numpy()
        level = self._split(tree_no, node_nos, histogram)

        feature_no = self.subsets[self.subset_no(tree_no, node_nos), candidate]
        cell_counts = counts["cells"].to_numpy() * (feature_no == level["feature_no"])
        num_left = cell_counts @ (level["left_bins"] >> bin_no & 1)
        return pa.table(
            level
            | {"left_cells": [num_left], "right_cells": [cell_counts.sum() - num_left]}
        )

    def grow_subtree(self, table: pa.Table) -> pa.Table:
        """Grow the subtree rooted at one node, given all the cells in that node."""
        tree_no = table["tree_no"][0].as_py()
        node_nos = np.array([table["node_no"][0].as_py()])
        bins, label, weight = (
            table[name].to_numpy() for name in ("bins", "label", "weight")
        )
        cells = Cells(bins, label, weight.astype(float), np.zeros(len(table), np.intp))
        pending, levels = [(node_nos, cells)], []
        while pending:
            node_nos, cells = pending.pop()
            level = self._split(
                tree_no, node_nos, self._histogram(tree_no, node_nos, cells)
            )
            levels.append(level)
            pending += _batch_child_nodes(level, cells)
        return pa.table(
            {name: np.concatenate([level[name] for level in levels]) for name in level}
        )

    def _histogram(
        self, tree_no: int, node_nos: np.ndarray, cells: Cells
    ) -> np.ndarray:
        num_nodes = len(node_nos)
        num_bins = self.edges.shape[1]
        offsets = (cells.label * np.intp(num_nodes) + cells.place) * num_bins
        histograms = [
            np.bincount(
                offsets + cells.bin_of(feature_nos),
                cells.weight,
                2 * num_nodes * num_bins,
            )
            for feature_nos in self.subsets[self.subset_no(tree_no, node_nos)].T
        ]
        return np.stack(
            [counts.reshape(2, num_nodes, num_bins) for counts in histograms], axis=2
        )

    def _split(
        self, tree_no: int, node_nos: np.ndarray, histogram: np.ndarray
    ) -> Level:
        """Find each node's best split. The histogram's axes are label, node, candidate and bin."""
        node_idx = np.arange(len(node_nos))
        candidates = self.subsets[self.subset_no(tree_no, node_nos)]
        order = np.broadcast_to(np.arange(histogram.shape[3]), histogram.shape[1:])
        if self.categorical.any():
            # With binary labels, the best category subset is a prefix when sorted by positive rate.
            size = histogram.sum(axis=0)
            rate = np.divide(
                histogram[1], size, out=np.full(size.shape, np.inf), where=size > 0
            )
            order = np.where(
                self.categorical[candidates, None], rate.argsort(stable=True), order
            )
            histogram = np.take_along_axis(histogram, order[None], axis=3)

        left = histogram.cumsum(axis=3)
        totals = left[:, :, 0, -1]
        impurity = _weighted_gini(left) + _weighted_gini(
            totals[:, :, None, None] - left
        )
        best_candidate, split_idx = np.divmod(
            impurity.reshape(len(node_idx), -1).argmin(axis=1), order.shape[2]
        )
        has_gain = impurity[node_idx, best_candidate, split_idx] < _weighted_gini(
            totals
        ) * (1 - 1e-12)
        is_split = has_gain & (node_nos < 2**self.max_depth - 1)

        feature = candidates[node_idx, best_candidate]
        is_categorical_split = is_split & self.categorical[feature]
        left_bins = (1 << order[node_idx, best_candidate]).cumsum(axis=1)[
            node_idx, split_idx
        ]
        return {
            "tree_no": np.full(len(node_idx), tree_no, np.int32),
            "node_no": node_nos.astype(np.int32),
            "feature_no": np.where(is_split, feature, -1).astype(np.int32),
            "threshold": np.where(
                is_split & ~is_categorical_split, self.edges[feature, split_idx], 0.0
            ),
            "left_categories": np.where(is_categorical_split, left_bins, 0),
            "majority": (totals[1] > totals[0]).astype(float),
            "left_bins": left_bins,
        }


def _batch_child_nodes(level: Level, cells: Cells) -> list[tuple[np.ndarray, Cells]]:
    """Group a level's child nodes and their cells into batches to split together."""
    is_split = level["feature_no"] >= 0
    if not is_split.any():
        return []
    node_nos = (2 * level["node_no"][is_split, None].astype(np.int64) + [1, 2]).ravel()
    if not is_split.all():
        cells = cells.where(cells.of_node(is_split))
    goes_left = (
        cells.of_node(level["left_bins"]) >> cells.bin_of(level["feature_no"]) & 1
    )
    if len(goes_left) > _LEVEL_CELLS:
        return [(node_nos[[side]], cells.where(goes_left != side)) for side in (0, 1)]
    return [
        (
            node_nos,
            cells._replace(place=cells.of_node(2 * is_split.cumsum() - 1) - goes_left),
        )
    ]


def _weighted_gini(counts: np.ndarray) -> np.ndarray:
    """Return half the Gini impurity times the total weight, given the two class weights."""
    return counts[0] * counts[1] / np.maximum(counts[0] + counts[1], 1)
