"""Executor-side computation of the feature-pair histograms for one boosting pass.

Cells are stored in blocks. Each block is one row of binary columns, which avoids per-value
conversion when it is passed to Python. A block holds its cells' bins and labels, plus their weights
and current margins for every fit.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from clickscore.fitting.tree_splits import BIN_BITS, BIN_MASK

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "bins binary, signs binary, weights binary, margins binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BitmaskTrees:
    """Trees of up to eight leaves, encoded as bitmask lookup tables (Lucchese et al., 2015).

    ``reachable`` holds a bitmask of the reachable leaves per feature, bin and tree. ANDing the masks
    of a cell's features leaves exactly one bit set, which ``outputs`` maps to that tree's output.
    """

    reachable: np.ndarray
    outputs: np.ndarray

    def margins(self, bins: np.ndarray) -> np.ndarray:
        leaf_masks = np.full((bins.shape[1], len(self.outputs)), 0xFF, np.uint8)
        for feature_masks, feature_bins in zip(self.reachable, bins, strict=True):
            leaf_masks &= feature_masks.take(feature_bins, axis=0)
        return sum(map(np.take, self.outputs, leaf_masks.T), np.zeros(len(leaf_masks)))


@dataclass(frozen=True)
class HistogramRequest:
    """Parameters for computing one fit's histograms in a pass.

    ``new_trees`` are the trees not yet included in the blocks' margins. ``root_sides`` maps each
    bin of ``root_feature`` to a side of the root split. If ``loss`` is None, the labels are used as
    the targets.
    """

    fit_no: int
    loss: str | None
    new_trees: BitmaskTrees
    root_feature: int
    root_sides: np.ndarray

    def targets(self, signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return the pseudo-residuals (negative loss gradient) for the next tree to fit."""
        if self.loss == "leastSquaresError":
            return 2 * (signs - margins)
        if self.loss == "leastAbsoluteError":
            return np.where(signs < margins, -1.0, 1.0)
        if self.loss == "logLoss":
            return 2 * (signs - np.tanh(margins))
        return signs


def pack_blocks(
    features: int, trees: Sequence[BitmaskTrees], cells: Batches
) -> Batches:
    """Yield one block per input batch of packed bins, labels and one weight column per fit."""
    shifts = np.arange(features)[:, None] * BIN_BITS
    for batch in cells:
        packed_bins, labels, *weights = (column.to_numpy() for column in batch.columns)
        bins = packed_bins >> shifts & BIN_MASK
        arrays = {
            "bins": bins.astype(np.uint8),
            "signs": (2 * labels - 1).astype(np.int8),
            "weights": np.array(weights, float),
            "margins": np.array([ensemble.margins(bins) for ensemble in trees]),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def measure(
    sizes: Sequence[int], requests: Sequence[HistogramRequest], batch: pa.RecordBatch
) -> np.ndarray:
    """Sum weights and weighted targets by root side and bins, per request and feature pair."""
    return sum(
        _compute_block_histograms(sizes, requests, block)
        for block in batch.to_struct_array()
    )


def _compute_block_histograms(
    sizes: Sequence[int], requests: Sequence[HistogramRequest], block: pa.StructScalar
) -> np.ndarray:
    signs = np.frombuffer(block["signs"].as_buffer(), np.int8)

    def read_matrix(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(block[name].as_buffer(), dtype).reshape(-1, len(signs))

    bins = read_matrix("bins", np.uint8).astype(np.intp)
    weights = read_matrix("weights", float)
    margins = read_matrix("margins", float)
    histograms = []
    for request in requests:
        weight = weights[request.fit_no]
        margin = margins[request.fit_no] + request.new_trees.margins(bins)
        stats = weight, weight * request.targets(signs, margin)
        bins_with_side = 2 * bins + request.root_sides.take(bins[request.root_feature])
        for i, j in combinations(range(len(sizes)), 2):
            flat_indices = bins_with_side[i] * sizes[j] + bins[j]
            histograms += [
                np.bincount(flat_indices, s, 2 * sizes[i] * sizes[j]) for s in stats
            ]
    return np.concatenate(histograms)


def unpack_histograms(sizes: Sequence[int], sums: np.ndarray) -> np.ndarray:
    """Unpack one request's sums to the axes (side, feature, bin, weight/target, feature, bin)."""
    num_features, max_bins = len(sizes), max(sizes)
    pairs = np.zeros((2, num_features, max_bins, 2, num_features, max_bins))
    offset = 0
    for i, j in combinations(range(num_features), 2):
        num_rows, num_cols = sizes[i], sizes[j]
        hist = sums[offset : offset + 4 * num_rows * num_cols].reshape(
            2, num_rows, 2, num_cols
        )
        pairs[:, i, :num_rows, :, j, :num_cols] = hist.transpose(2, 1, 0, 3)
        pairs[:, j, :num_cols, :, i, :num_rows] = hist.transpose(2, 3, 0, 1)
        offset += hist.size
    for feature_no in range(num_features):
        marginal = pairs[:, feature_no, :, :, feature_no - 1].sum(
            axis=-1, keepdims=True
        )
        pairs[:, feature_no, :, :, feature_no] = marginal * np.eye(max_bins)[:, None]
    return pairs
