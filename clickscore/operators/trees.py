"""Score rows with random forests and gradient-boosted trees.

A query broadcasts at most ``BROADCAST_NODES`` nodes, shared among its ensembles. An ensemble within
its budget is scored without a shuffle. For a larger one, only the top levels are broadcast. They
route each row to one subtree per tree, and one shuffle co-locates rows with subtrees of any depth.
Rows, nodes and results are shuffled in compressed batches, at a few bytes per row and tree.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickscore.functions.hashing import to_bucket
from clickscore.functions.vectors import label_sign
from clickscore.models import Classifier, TreeEnsemble
from clickscore.operators import subtree_walk, tree_walk
from clickscore.operators.skew import lookup_join
from clickscore.operators.tree_shape import (
    ancestor_at,
    is_heap_indexed,
    with_heap_index,
)
from clickscore.operators.validation import all_not_null
from clickscore.sources.scratch import materialise

# About 120 MB once packed.
BROADCAST_NODES = 4_000_000

# Approximate rows and nodes per task when traversing below the broadcast levels.
GROUP_ROWS = 1_000_000
GROUP_NODES = 250_000

# Rows are routed, and their results reassembled, in blocks of this many (row, tree) pairs.
BLOCK_VISITS = 2_000_000

NODE_KEY = ("tree_no", "node_no")
_broadcasts: WeakKeyDictionary[TreeEnsemble, Broadcast] = WeakKeyDictionary()


class _LeafAggregation(NamedTuple):
    """An aggregation over the leaves a row reaches, for broadcast or partitioned traversal.

    ``combine`` receives the leaves' ``field`` values as one array per tree, covering all rows.
    """

    data_type: str
    field: str
    combine: Callable[[Iterable[np.ndarray]], pa.Array]


_MARGIN = _LeafAggregation("double", "output", tree_walk.summed)
_STAGED_MARGINS = _LeafAggregation("array<double>", "output", tree_walk.running_sums)
_OUTPUTS = _LeafAggregation("array<double>", "output", tree_walk.listed)
_LEAVES = _LeafAggregation("array<int>", "node_no", tree_walk.listed)


def broadcast_node_budget(models: Iterable[Classifier]) -> int:
    """Return a query's node budget per ensemble, reallocating what small ensembles do not use."""
    sizes = sorted(
        (m.num_nodes for m in models if isinstance(m, TreeEnsemble)), reverse=True
    )
    remaining = BROADCAST_NODES
    while len(sizes) > 1 and sizes[-1] * len(sizes) <= remaining:
        remaining -= sizes.pop()
    return remaining // max(len(sizes), 1)


def with_tree_margin(
    rows: DataFrame,
    model: TreeEnsemble,
    name: str,
    condition: Column | None = None,
    share: int | None = None,
) -> DataFrame:
    """Add the weighted leaf sum (GBDT), or the positive minus the negative votes (RF)."""
    return _with_leaf_aggregation(rows, model, name, _MARGIN, condition, share)


def with_staged_margins(rows: DataFrame, model: TreeEnsemble, name: str) -> DataFrame:
    """Add an array of the cumulative margin after each tree."""
    return _with_leaf_aggregation(rows, model, name, _STAGED_MARGINS)


def with_leaves(rows: DataFrame, model: TreeEnsemble, name: str) -> DataFrame:
    """Add an array of the leaf ``node_no`` that the row reaches in each tree."""
    return _with_leaf_aggregation(rows, model, name, _LEAVES)


def with_leaf_values(rows: DataFrame, model: TreeEnsemble, name: str) -> DataFrame:
    """Add an array of the weighted ``leaf_value`` that the row reaches in each tree."""
    return _with_leaf_aggregation(
        rows, replace(model, model_type="GBDT"), name, _OUTPUTS
    )


def positive_votes(margin: Column, forest: TreeEnsemble) -> Column:
    return ((margin + forest.num_trees) / 2).cast("int")


def _with_leaf_aggregation(
    rows: DataFrame,
    model: TreeEnsemble,
    name: str,
    reading: _LeafAggregation,
    condition: Column | None = None,
    share: int | None = None,
) -> DataFrame:
    """Add the leaf aggregate, which is null for rows that fail ``condition`` or lack a feature."""
    has_features = all_not_null(model.features)
    condition = (
        has_features if condition is None else has_features & condition.eqNullSafe(True)
    )
    share = BROADCAST_NODES if share is None else share
    if model.num_nodes <= share:
        return rows.withColumn(
            name, _make_traversal_udf(model, reading)(condition, *model.features)
        )
    if rows.isStreaming:
        raise ValueError(
            f"{model.model_type} is too large to broadcast; score it in foreachBatch"
        )
    depth = max((share // model.num_trees).bit_length() - 2, 0)
    if is_heap_indexed(model.nodes):
        model = replace(model, nodes=model.nodes.withColumn("place", F.col("node_no")))
    else:
        model = replace(
            model, nodes=materialise(with_heap_index(model.nodes), "tree-nodes")
        )
    temp_columns = {"row_id": F.monotonically_increasing_id(), "row_wanted": condition}
    rows = materialise(rows.withColumns(temp_columns), "tree-rows")
    points = rows.where("row_wanted").select("row_id", *model.features)
    results = _traverse_partitioned(points, model, depth, reading).toDF("row_id", name)
    return rows.drop(name).join(results, "row_id", "left").drop(*temp_columns)


def _scoring_nodes(model: TreeEnsemble) -> DataFrame:
    """Return the nodes with each leaf's contribution to the margin as ``output``."""
    leaf_value = F.col("leaf_value")
    output = (
        label_sign(leaf_value)
        if model.model_type == "RF"
        else F.col("tree_weight") * leaf_value
    )
    return model.nodes.withColumn("output", output).drop("tree_weight", "leaf_value")


def _broadcast(model: TreeEnsemble) -> Broadcast:
    if model not in _broadcasts:
        trees = tree_walk.pack_trees(_scoring_nodes(model).toArrow())
        _broadcasts[model] = model.nodes.sparkSession.sparkContext.broadcast(trees)
    return _broadcasts[model]


def _make_traversal_udf(
    model: TreeEnsemble, reading: _LeafAggregation
) -> Callable[..., Column]:
    broadcast_trees = _broadcast(model)
    field = reading.field
    combine = reading.combine

    def traverse(condition: pa.Array, *features: pa.Array) -> pa.Array:
        values = np.array(
            [feature.filter(condition).to_numpy() for feature in features], dtype=float
        )
        is_selected = condition.to_numpy(zero_copy_only=False)
        trees = broadcast_trees.value
        results = combine(map(trees[field].take, tree_walk.leaves(trees, values)))
        return results.take(pa.array(is_selected.cumsum() - 1, mask=~is_selected))

    return F.arrow_udf(traverse, reading.data_type)


def _traverse_partitioned(
    points: DataFrame, model: TreeEnsemble, depth: int, reading: _LeafAggregation
) -> DataFrame:
    """Traverse the subtrees rooted at ``depth`` and return the leaf aggregate per ``row_id``.

    Subtrees are hashed into buckets (the ``bundle`` column). To handle skew, a bucket is replicated
    once per ``GROUP_ROWS`` rows routed to it, which spreads a hot subtree across many tasks.
    """
    num_buckets = math.ceil(model.num_nodes / GROUP_NODES)
    bucket = to_bucket(
        F.xxhash64("tree_no", ancestor_at(depth, F.col("place"))), num_buckets
    )
    visits = subtree_walk.SubtreeVisits(
        top=_broadcast(_truncate_trees(model, depth, bucket)),
        num_trees=model.num_trees,
        features=_narrowest_dtype(points.select(*model.features)),
        field=reading.field,
        block_rows=math.ceil(BLOCK_VISITS / model.num_trees),
        parcel_visits=math.ceil(GROUP_ROWS / 16),
    )
    visit_counts = points.mapInArrow(
        lambda rows: visits.count(rows), subtree_walk.VISIT_COUNTS_SCHEMA
    )
    num_replicas = F.ceil(F.sum("visits") / GROUP_ROWS).alias("copies")
    replica_counts = materialise(
        visit_counts.groupBy("bundle").agg(num_replicas), "tree-copies"
    )
    num_tasks = replica_counts.agg(F.sum("copies")).first()[0] or 1

    def group_by_salted_key(rows: DataFrame, salt: Column) -> GroupedData:
        salted = (
            lookup_join(rows, replica_counts, ["bundle"], num_buckets)
            .withColumn("copy", salt)
            .drop("copies")
        )
        return salted.repartition(num_tasks, "bundle", "copy").groupBy("bundle", "copy")

    node_no_offset = F.col("node_no").cast("bigint") - F.col("place")
    nodes = _scoring_nodes(model).withColumns(
        {"bundle": bucket, "renumbered": node_no_offset}
    )
    nodes = nodes.drop("node_no", "left_no", "right_no")
    hash_salt = F.pmod(F.xxhash64("block", "parcel"), F.col("copies"))
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1))
    results = (
        group_by_salted_key(
            points.mapInArrow(
                lambda rows: visits.send(rows), subtree_walk.VISITS_SCHEMA
            ),
            hash_salt,
        )
        .cogroup(
            group_by_salted_key(
                nodes.mapInArrow(subtree_walk.pack_nodes, subtree_walk.NODES_SCHEMA),
                all_salts,
            )
        )
        .applyInArrow(
            lambda routed, subtrees: visits.answer(routed, subtrees),
            subtree_walk.RESULTS_SCHEMA,
        )
    )
    combine = reading.combine
    results_by_block = results.repartition(
        math.ceil(num_tasks * GROUP_ROWS / BLOCK_VISITS), "block"
    )
    return results_by_block.groupBy("block").applyInArrow(
        lambda block: visits.read(block, combine),
        f"row_id bigint, reading {reading.data_type}",
    )


def _narrowest_dtype(df: DataFrame) -> np.dtype:
    """Return the narrowest structured dtype that represents all rows losslessly."""
    ranges = df.agg(
        *(F.struct(F.min(name), F.max(name)) for name in df.columns)
    ).first()
    fields = []
    for column, (min_value, max_value) in zip(df.schema, ranges, strict=True):
        is_integral = (
            isinstance(column.dataType, IntegralType) and min_value is not None
        )
        fields.append(
            (
                column.name,
                (
                    np.min_scalar_type(min(min_value, ~max_value))
                    if is_integral
                    else float
                ),
            )
        )
    return np.dtype(fields)


def _truncate_trees(model: TreeEnsemble, depth: int, output: Column) -> TreeEnsemble:
    """Truncate the trees at ``depth``, with ``output`` as leaf values and heap-indexed nodes."""
    heap_index = F.col("place")
    first_at_depth = 2**depth - 1
    nodes = model.nodes.where(heap_index <= 2 * first_at_depth).withColumns(
        {
            "tree_weight": F.lit(1.0),
            "node_no": heap_index,
            "feature_no": F.when(
                heap_index < first_at_depth, F.col("feature_no")
            ).otherwise(-1),
            "left_no": 2 * heap_index + 1,
            "right_no": 2 * heap_index + 2,
            "leaf_value": output.cast("double"),
        }
    )
    return replace(
        model, model_type="GBDT", nodes=nodes.drop("place"), num_nodes=nodes.count()
    )
