"""Executor-side routing of cell blocks through the tree splits chosen so far.

A block is a serialised batch of cells sorted by their bins, with one weight per cell and tree. Each
tree's sample is derived from the blocks on demand, so samples are never materialised separately.
"""

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from clickscore.fitting.tree_splits import BIN_BITS, BIN_MASK, Splitter
from clickscore.functions.parcels import (
    deserialize_records,
    rebatch,
    build_records,
    serialize_records,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Node = tuple[int, int]

BLOCK_SCHEMA = "parcel binary, in_sample array<bigint>"
COUNT_SCHEMA = "tree_no int, node_no int, label int, candidate int, bin int, weight bigint, cells bigint"
ROW_SCHEMA = "tree_no int, node_no int, bins bigint, label tinyint, weight bigint"
PACKED_CELL_SCHEMA = "tree_no int, node_no int, parcel binary"

# Packed bins are delta-encoded: ``step`` is the difference from the previous cell's value.
_CELL_DTYPE = np.dtype([("step", "i8"), ("label", "i1"), ("weight", "i8")])


def _block_dtype(num_trees: int, weight_bytes: int) -> np.dtype:
    return np.dtype(
        [("step", "i8"), ("label", "i1"), ("weights", f"u{weight_bytes}", (num_trees,))]
    )


def pack_blocks(size: int, batches: Batches) -> Batches:
    """Pack the ``bins``, ``label`` and ``weights`` columns into ``BLOCK_SCHEMA`` rows.

    The first byte of each payload stores the size of a weight in bytes.
    """
    for cells in rebatch(batches, size):
        bins = cells["bins"].to_numpy()
        label = cells["label"].to_numpy()
        weights = (
            cells["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(cells), -1)
        )
        weights = weights.astype(np.min_scalar_type(weights.max()))
        order = bins.argsort()
        dtype = _block_dtype(weights.shape[1], weights.itemsize)
        records = build_records(
            dtype, np.diff(bins[order], prepend=0), label[order], weights[order]
        )
        payload = bytes([weights.itemsize]) + serialize_records(records)
        yield pa.record_batch(
            {"parcel": [payload], "in_sample": [(weights > 0).sum(axis=0)]}
        )


def unpack_cells(packed: pa.Table) -> pa.Table:
    """Deserialise one node's ``PACKED_CELL_SCHEMA`` rows into ``ROW_SCHEMA`` rows."""
    chunks = [
        deserialize_records(payload, _CELL_DTYPE)
        for payload in packed["parcel"].to_pylist()
    ]
    columns = {"bins": np.concatenate([chunk["step"].cumsum() for chunk in chunks])}
    columns |= {
        name: np.concatenate([c[name] for c in chunks]) for name in ("label", "weight")
    }
    node = packed["tree_no"][0].as_py(), packed["node_no"][0].as_py()
    return pa.Table.from_batches([_make_node_batch(node, **columns)])


@dataclass(frozen=True)
class TopSplits:
    """The splits chosen so far; ``rules`` maps each split node to ``(feature_no, left_bins)``."""

    trees: int
    rules: dict[Node, tuple[int, int]]

    def counts(
        self, nodes: Collection[Node], splitter: Splitter, blocks: Batches
    ) -> Batches:
        """Yield each node's candidate feature histograms over all blocks, as ``COUNT_SCHEMA``."""
        shape = splitter.subsets.shape[1], 2, BIN_MASK + 1
        histograms = defaultdict(lambda: np.zeros((2, *shape), np.int64))
        for node, bins, label, weight in self._cells_of(nodes, blocks):
            label_offset = label * np.intp(shape[2])
            for candidate, feature_no in enumerate(
                splitter.subsets[splitter.subset_no(*node)]
            ):
                flat_indices = label_offset + (bins >> feature_no * BIN_BITS & BIN_MASK)
                for histogram, cell_weights in zip(
                    histograms[node], (weight, None), strict=True
                ):
                    bin_counts = np.bincount(
                        flat_indices, cell_weights, histogram[candidate].size
                    )
                    histogram[candidate] += bin_counts.astype(np.int64).reshape(
                        shape[1:]
                    )
        for node, (weights, cell_counts) in histograms.items():
            nonzero_indices = cell_counts.nonzero()
            candidate, label, bin_no = np.array(nonzero_indices, np.int32)
            sums = {
                "weight": weights[nonzero_indices],
                "cells": cell_counts[nonzero_indices],
            }
            yield _make_node_batch(
                node, label=label, candidate=candidate, bin=bin_no, **sums
            )

    def rows(self, nodes: Collection[Node], blocks: Batches) -> Batches:
        """Yield the nodes' cells as ``ROW_SCHEMA`` batches, one row per cell."""
        for node, bins, label, weight in self._cells_of(nodes, blocks):
            yield _make_node_batch(
                node, bins=bins, label=label, weight=weight.astype(np.int64)
            )

    def parcels(self, nodes: Collection[Node], blocks: Batches) -> Batches:
        """Yield the nodes' cells as ``PACKED_CELL_SCHEMA`` batches, one row per node and block."""
        for node, bins, label, weight in self._cells_of(nodes, blocks):
            records = build_records(
                _CELL_DTYPE, np.diff(bins, prepend=0), label, weight
            )
            yield _make_node_batch(node, parcel=[serialize_records(records)])

    def _cells_of(self, nodes: Collection[Node], blocks: Batches) -> Iterator[tuple]:
        """Yield ``(node, bins, labels, weights)`` per block for each non-empty requested node."""
        path_nodes = set()
        for tree_no, node_no in nodes:
            depth = (node_no + 1).bit_length()
            path_nodes.update(
                (tree_no, (node_no + 1 >> shift) - 1) for shift in range(depth)
            )
        for payload in (value.as_py() for batch in blocks for value in batch["parcel"]):
            block = deserialize_records(
                payload[1:], _block_dtype(self.trees, payload[0])
            )
            all_bins = block["step"].cumsum()
            labels = block["label"].copy()
            for tree_no in (i for i in range(self.trees) if (i, 0) in path_nodes):
                weights = block["weights"][:, tree_no].copy()
                stack = [((tree_no, 0), np.flatnonzero(weights > 0))]
                while stack:
                    node, cell_indices = stack.pop()
                    if not len(cell_indices):
                        continue
                    bins = all_bins.take(cell_indices)
                    if node in nodes:
                        yield node, bins, labels.take(cell_indices), weights.take(
                            cell_indices
                        )
                        continue
                    feature_no, left_bins = self.rules[node]
                    goes_left = (
                        left_bins >> (bins >> feature_no * BIN_BITS & BIN_MASK) & 1
                    )
                    for is_left in (0, 1):
                        if (
                            child := (tree_no, 2 * node[1] + 2 - is_left)
                        ) in path_nodes:
                            stack.append(
                                (child, cell_indices.compress(goes_left == is_left))
                            )


def _make_node_batch(node: Node, **columns) -> pa.RecordBatch:
    tree_nos, node_nos = (
        np.full(len(next(iter(columns.values()))), i, np.int32) for i in node
    )
    return pa.record_batch({"tree_no": tree_nos, "node_no": node_nos, **columns})
