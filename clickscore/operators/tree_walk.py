"""Vectorised tree traversal over batches of rows. Runs inside Spark tasks."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Trees = dict[str, np.ndarray]

# Sized so that one block of features fits in the CPU cache.
_CACHE_BLOCK_ROWS = 12_000

_TOP_LEVELS = 3
_TOP_SPLITS = 2**_TOP_LEVELS - 1


def pack_trees(nodes: pa.Table) -> Trees:
    """Pack a node table of whole trees into flat arrays."""
    trees = _flatten(_sort_nodes(nodes))
    return trees | _build_top_level_tables(trees, np.flatnonzero(trees["node_no"] == 0))


def traverse_subtrees(
    nodes: np.ndarray, start_nodes: np.ndarray, points: np.ndarray, field: str
) -> np.ndarray:
    """Return ``field`` of the leaf that each feature record reaches from its subtree root.

    ``nodes`` and ``start_nodes`` are structured arrays with ``tree_no`` and ``place`` (heap index).
    """

    def heap_keys(records: np.ndarray) -> np.ndarray:
        return (records["tree_no"].astype(np.int64) << 32) + records["place"]

    nodes = nodes.take(heap_keys(nodes).argsort())
    heap_index = nodes["place"].astype(np.int64)
    node_ids = {
        "node_no": heap_index,
        "left_no": 2 * heap_index + 1,
        "right_no": 2 * heap_index + 2,
    }
    columns = {name: nodes[name].copy() for name in nodes.dtype.names}
    subtrees = _flatten(pa.table(columns | node_ids))
    subtrees["node_no"] = heap_index + nodes["renumbered"]
    roots = np.searchsorted(heap_keys(nodes), heap_keys(start_nodes))
    leaf_indices = [
        _descend(subtrees, features, roots[block])
        for block, features in _iter_feature_blocks(points)
    ]
    return subtrees[field].take(np.concatenate(leaf_indices))


def find_record_leaves(trees: Trees, points: np.ndarray) -> np.ndarray:
    """Return the leaf indices for the feature records, with shape (trees, records)."""
    return np.hstack(
        [list(leaves(trees, features)) for _, features in _iter_feature_blocks(points)]
    )


def _iter_feature_blocks(points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(points), _CACHE_BLOCK_ROWS):
        block = slice(start, start + _CACHE_BLOCK_ROWS)
        yield block, np.array(
            [points[name][block] for name in points.dtype.names], dtype=float
        )


def _sort_nodes(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])


def _keys(table: pa.Table, id_column: str) -> np.ndarray:
    return (table["tree_no"].to_numpy().astype(np.int64) << 32) + table[
        id_column
    ].to_numpy()


def _flatten(nodes: pa.Table) -> Trees:
    """Convert sorted node rows to arrays, in which a leaf is its own left and right child."""
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    node_key = _keys(nodes, "node_no")
    is_leaf = columns["feature_no"] < 0
    children = [
        np.searchsorted(
            node_key, np.where(is_leaf, node_key, _keys(nodes, child_column))
        )
        for child_column in ("left_no", "right_no")
    ]
    trees = {
        "node_no": columns["node_no"],
        "is_leaf": is_leaf,
        "feature": np.maximum(columns["feature_no"], 0).astype(np.int8),
        "threshold": columns["threshold"],
        "children": np.stack(children, axis=1).astype(np.int32),
        "output": columns["output"],
    }
    if columns["left_categories"].any():
        trees["left_categories"] = columns["left_categories"]
    return trees


def _build_top_level_tables(trees: Trees, roots: np.ndarray) -> Trees:
    """Return each tree's top splits in level order and a lookup from outcome bitmask to node."""
    levels = [roots[:, None]]
    for _ in range(_TOP_LEVELS):
        levels.append(trees["children"][levels[-1]].reshape(len(roots), -1))
    top_nodes = np.hstack(levels)
    outcome_masks = np.arange(2**_TOP_SPLITS)
    heap_index = np.zeros_like(outcome_masks)
    for _ in range(_TOP_LEVELS):
        heap_index = 2 * heap_index + 1 + (outcome_masks >> heap_index & 1)
    return {
        "top_splits": top_nodes[:, :_TOP_SPLITS],
        "below_top": top_nodes[:, heap_index],
    }


def _goes_right(
    trees: Trees, nodes: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    above_threshold = values > trees["threshold"][nodes]
    if "left_categories" not in trees:
        return above_threshold
    mask = trees["left_categories"][nodes]
    is_left_category = (values >= 0) & (
        mask >> values.clip(0, 63).astype(np.int64) & 1 == 1
    )
    return np.where(mask != 0, ~is_left_category, above_threshold)


def leaves(trees: Trees, features: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each tree, the leaf index of every input row (a column of ``features``).

    The top splits are evaluated for all rows at once, which fully traverses a boosted tree. Rows
    that have not reached a leaf then descend one level at a time.
    """
    for top_splits, below_top in zip(
        trees["top_splits"], trees["below_top"], strict=True
    ):
        outcome_masks = np.zeros(features.shape[1], np.uint8)
        for bit, node in enumerate(top_splits):
            goes_right = _goes_right(trees, node, features[trees["feature"][node]])
            outcome_masks += goes_right.view(np.uint8) * np.uint8(1 << bit)
        nodes = below_top.take(outcome_masks)
        yield (
            nodes
            if trees["is_leaf"][below_top].all()
            else _descend(trees, features, nodes)
        )


def _descend(trees: Trees, features: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
    num_rows = len(start_nodes)
    flat_features = features.ravel()
    children = trees["children"].ravel()
    rows = np.arange(num_rows)
    nodes = start_nodes
    leaf_indices = start_nodes.copy()
    while (active := np.flatnonzero(~trees["is_leaf"].take(nodes))).size:
        rows = rows.take(active)
        nodes = nodes.take(active)
        values = flat_features.take(
            trees["feature"].take(nodes).astype(np.intp) * num_rows + rows
        )
        nodes = children.take(2 * nodes + _goes_right(trees, nodes, values)).astype(
            np.intp
        )
        leaf_indices[rows] = nodes
    return leaf_indices


def summed(values_by_tree: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(sum(values_by_tree))


def running_sums(values_by_tree: Iterable[np.ndarray]) -> pa.Array:
    return _to_list_array(np.cumsum(list(values_by_tree), axis=0))


def listed(values_by_tree: Iterable[np.ndarray]) -> pa.Array:
    return _to_list_array(np.array(list(values_by_tree)))


def _to_list_array(values_by_tree: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values_by_tree.size + 1, len(values_by_tree), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values_by_tree.T.ravel())
