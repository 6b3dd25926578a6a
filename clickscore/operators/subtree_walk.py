"""Executor-side code that routes rows to the subtrees of a large ensemble and gathers the results.

A *visit* is one row's traversal of one tree. Visits from a *block* of consecutive rows to a
*bundle* of subtrees are serialized into one binary payload (the ``parcel`` column), as are their
results. ``top`` holds the top levels of the trees; each of its leaves stores its heap index in
``node_no`` and its subtree's bundle id in ``output``.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

from clickscore.functions.parcels import (
    deserialize_records,
    rebatch,
    concat_records,
    build_records,
    slice_key_runs,
    serialize_records,
)
from clickscore.operators.tree_walk import traverse_subtrees, find_record_leaves

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

VISIT_COUNTS_SCHEMA = "bundle bigint, visits bigint"
VISITS_SCHEMA = "bundle bigint, block bigint, parcel binary"
NODES_SCHEMA = "bundle bigint, parcel binary"
RESULTS_SCHEMA = "block bigint, parcel binary"

# A node's number is its heap index (``place``) plus the ``renumbered`` offset, which is 0 for trees
# trained by this package.
_NODE_DTYPE = np.dtype(
    [
        ("tree_no", "i4"),
        ("place", "i4"),
        ("renumbered", "i8"),
        ("feature_no", "i1"),
        ("threshold", "f8"),
        ("left_categories", "i8"),
        ("output", "f8"),
    ]
)
_PACKED_NODES = 500_000


def pack_nodes(batches: Batches) -> Batches:
    """Serialize node rows, grouped by their ``bundle`` column, into ``NODES_SCHEMA`` batches."""
    for nodes in rebatch(batches, _PACKED_NODES):
        bundle_ids = nodes["bundle"].to_numpy()
        order = bundle_ids.argsort(stable=True)
        records = build_records(
            _NODE_DTYPE, *(nodes[name].to_numpy() for name in _NODE_DTYPE.names)
        )
        groups = [order[group] for group in slice_key_runs(bundle_ids[order])]
        yield pa.record_batch(
            {
                "bundle": [int(bundle_ids[group[0]]) for group in groups],
                "parcel": [serialize_records(records.take(group)) for group in groups],
            }
        )


@dataclass(frozen=True)
class SubtreeVisits:
    """The stages of a distributed subtree traversal.

    Input rows have a ``row_id`` and the ``features``. Each visit returns the ``field`` value of the
    leaf it reaches.
    """

    top: Broadcast
    num_trees: int
    features: np.dtype
    field: str
    block_rows: int
    parcel_visits: int

    @property
    def _visit(self) -> np.dtype:
        return np.dtype(
            [("row", "i4"), ("tree_no", "i4"), ("place", "i4"), ("at", self.features)]
        )

    @property
    def _answer(self) -> np.dtype:
        return np.dtype([("step", "i4"), ("value", self.top.value[self.field].dtype)])

    def count(self, batches: Batches) -> Batches:
        """Yield partial visit counts as ``VISIT_COUNTS_SCHEMA``; a bundle can have several rows."""
        for _, _, _, leaves in self._blocks(batches):
            visit_counts = np.bincount(
                self.top.value["output"].take(leaves).astype(np.intp)
            )
            bundle_ids = np.flatnonzero(visit_counts)
            yield pa.record_batch(
                {"bundle": bundle_ids, "visits": visit_counts[bundle_ids]}
            )

    def send(self, batches: Batches) -> Batches:
        """Serialize visits as ``VISITS_SCHEMA``, sorted by subtree to keep similar ones adjacent."""
        top = self.top.value
        bundle_order = top["output"].argsort(stable=True)
        leaf_ranks = bundle_order.argsort()
        bundle_ids = top["output"][bundle_order].astype(np.int32)
        heap_indices = top["node_no"][bundle_order]
        for block_id, row_offsets, features, leaves in self._blocks(batches):
            sort_keys = np.sort(leaf_ranks.take(leaves) << 32 | np.arange(len(leaves)))
            requests = []
            for group in slice_key_runs(
                bundle_ids.take(sort_keys >> 32), self.parcel_visits
            ):
                ranks = sort_keys[group] >> 32
                tree_nos, indices = np.divmod(
                    sort_keys[group].astype(np.int32), len(row_offsets)
                )
                columns = (
                    row_offsets.take(indices),
                    tree_nos,
                    heap_indices.take(ranks),
                    features.take(indices),
                )
                payload = serialize_records(build_records(self._visit, *columns))
                requests.append(
                    {
                        "bundle": int(bundle_ids[ranks[0]]),
                        "block": block_id,
                        "parcel": payload,
                    }
                )
            yield pa.RecordBatch.from_pylist(requests)

    def answer(self, requests: pa.Table, bundle: pa.Table) -> pa.Table:
        """Traverse a bundle's subtrees and return the leaf values as ``RESULTS_SCHEMA``.

        Visit ids are delta-encoded in each result's ``step`` field.
        """
        visit_groups = [
            deserialize_records(payload, self._visit)
            for payload in requests["parcel"].to_pylist()
        ]
        nodes = concat_records(
            [
                deserialize_records(chunk, _NODE_DTYPE)
                for chunk in bundle["parcel"].to_pylist()
            ]
        )
        visits = concat_records(visit_groups)
        values = traverse_subtrees(nodes, visits, visits["at"], self.field)
        visit_ids = visits["tree_no"] * self.block_rows + visits["row"]
        splits = np.cumsum(list(map(len, visit_groups)))[:-1]
        results = []
        for ids, leaf_values in zip(
            np.split(visit_ids, splits), np.split(values, splits), strict=True
        ):
            order = ids.argsort()
            deltas = np.diff(ids[order], prepend=0)
            results.append(
                serialize_records(
                    build_records(self._answer, deltas, leaf_values[order])
                )
            )
        return pa.table({"block": requests["block"], "parcel": results})

    def read(
        self, results: pa.Table, combine: Callable[[np.ndarray], pa.Array]
    ) -> pa.Table:
        """Decode one block's results into ``row_id`` and ``reading`` columns.

        ``combine`` reduces the (tree, row) matrix of leaf values to one ``reading`` per row.
        """
        leaf_values = np.zeros((self.num_trees, self.block_rows), self._answer["value"])
        has_result = np.zeros(leaf_values.shape, bool)
        for payload in results["parcel"].to_pylist():
            records = deserialize_records(payload, self._answer)
            visit_ids = records["step"].cumsum()
            leaf_values.put(visit_ids, records["value"])
            has_result.put(visit_ids, True)
        row_offsets = np.flatnonzero(has_result[0])
        row_ids = results["block"][0].as_py() * self.block_rows + row_offsets
        return pa.table(
            {
                "row_id": row_ids,
                "reading": combine(leaf_values.take(row_offsets, axis=1)),
            }
        )

    def _blocks(
        self, batches: Batches
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's id, row offsets, features and leaves reached in ``top`` (tree-major)."""
        for table in rebatch(batches, 4 * self.block_rows):
            block_ids, row_offsets = np.divmod(
                table["row_id"].to_numpy(), self.block_rows
            )
            features = build_records(
                self.features, *(table[n].to_numpy() for n in self.features.names)
            )
            for group in slice_key_runs(block_ids):
                leaves = find_record_leaves(self.top.value, features[group]).ravel()
                yield int(block_ids[group.start]), row_offsets[group], features[
                    group
                ], leaves
