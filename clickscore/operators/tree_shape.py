"""Compute node depths and heap indices from a node table without collecting trees to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.settings import MAX_TREE_DEPTH


def with_depth(nodes: DataFrame, *model_columns: str) -> DataFrame:
    """Add each node's ``depth`` in edges from the root; ``model_columns`` identify the ensemble."""
    indexed = with_heap_index(nodes, *model_columns)
    return indexed.withColumn("depth", depth_of(F.col("place"))).drop("place")


def with_heap_index(nodes: DataFrame, *model_columns: str) -> DataFrame:
    """Add each node's heap index as ``place``: 0 for a root, 2p + 1 and 2p + 2 for p's children.

    Trees trained by this package are already heap-indexed. Others use pointer jumping: each
    self-join doubles the length of a node's known ancestor path, so five joins reach any root.
    """
    if is_heap_indexed(nodes):
        return nodes.withColumn("place", F.col("node_no"))

    splits = nodes.where(F.col("feature_no") >= 0)
    node_no = F.col("node_no")
    tree_keys = [*model_columns, "tree_no"]
    children = F.posexplode(F.array("left_no", "right_no")).alias("turns", "node_no")
    paths = splits.select(
        *tree_keys, node_no.alias("ancestor"), children, F.lit(1).alias("edges")
    )
    for _ in range(MAX_TREE_DEPTH.bit_length()):
        path_struct = F.struct("ancestor", "turns", "edges")
        ancestor_paths = paths.select(
            *tree_keys, node_no.alias("via"), path_struct.alias("above")
        )
        # Give nodes that have reached the root unique join keys to avoid skew.
        join_key = F.when(F.col("ancestor") == 0, -node_no).otherwise(F.col("ancestor"))
        paths = paths.withColumn("via", join_key).join(
            ancestor_paths, [*tree_keys, "via"], "left"
        )
        paths = paths.selectExpr(
            *tree_keys,
            "node_no",
            "coalesce(above.ancestor, ancestor) AS ancestor",
            "turns + shiftleft(coalesce(above.turns, 0), edges) AS turns",
            "edges + coalesce(above.edges, 0) AS edges",
        )
    heap_indices = paths.selectExpr(
        *tree_keys, "node_no", "shiftleft(1, edges) - 1 + turns AS place"
    )
    return nodes.join(heap_indices, [*tree_keys, "node_no"], "left").fillna(
        {"place": 0}
    )


def is_heap_indexed(nodes: DataFrame) -> bool:
    child_base = 2 * F.col("node_no").cast("bigint")
    is_mismatch = (F.col("left_no") != child_base + 1) | (
        F.col("right_no") != child_base + 2
    )
    return nodes.where((F.col("feature_no") >= 0) & is_mismatch).isEmpty()


def depth_of(heap_index: Column) -> Column:
    # The extra 0.5 keeps log2 off integer boundaries, so rounding error cannot change the result.
    return F.log2(heap_index + 1.5).cast("int")


def ancestor_at(depth: int, heap_index: Column) -> Column:
    """Return the heap index of the ancestor at ``depth``, or the node's own if it is no deeper."""
    levels_up = F.greatest(depth_of(heap_index) - depth, F.lit(0))
    return F.call_function("shiftright", heap_index + 1, levels_up) - 1
