"""Random forest training that keeps the tree nodes in a distributed table.

At depth 30, noisy labels produce about two nodes per example. MLlib's trainer collects all of them
on the driver, which limits the training set size. This implementation follows PLANET (Panda et
al., 2009): a node with more than ``TASK_CELLS`` cells is split using a histogram aggregated by
Spark, while a smaller node's cells are shuffled to one task, which grows the whole subtree.
The cells are stored once for all trees and shuffled in compressed batches.

Bootstrap weights and feature subsets are derived from hashes, so task retries are deterministic.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.fitting import top_splits
from clickscore.fitting.binning import BINS, Binning, bin_of
from clickscore.fitting.top_splits import Node, TopSplits, unpack_cells
from clickscore.fitting.tree_splits import SIZED_SPLIT_SCHEMA, SPLIT_SCHEMA, Splitter
from clickscore.functions.hashing import seeded_hash, to_poisson
from clickscore.functions.vectors import hard_label
from clickscore.models import TreeEnsemble
from clickscore.operators.skew import lookup_join
from clickscore.operators.tree_shape import ancestor_at, depth_of
from clickscore.operators.trees import NODE_KEY, with_leaf_values
from clickscore.schema import LABEL
from clickscore.sessions import with_settings
from clickscore.settings import Settings
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.scratch import ScratchTable, materialise

# Maximum cells a task processes at a time. Growing a subtree from this many uses about 500 MB.
TASK_CELLS = 2_000_000

# Maximum block size for aggregating examples into cells and for storing those cells.
BLOCK_CELLS = 250_000

# Write the large nodes' rows to a separate table once they total at most this many trees' worth.
_STORED_TREES = 2

_LEAF = {
    "feature_no": -1,
    "threshold": 0.0,
    "left_categories": 0,
    "left_no": -1,
    "right_no": -1,
}


class ForestTruncation(NamedTuple):
    """Limits on a forest's tree count (at least two) and depth, equivalent to training with them."""

    trees: int
    depth: int


def fit_forest(
    examples: DataFrame, features: Sequence[str], settings: Settings
) -> TreeEnsemble:
    """Fit bagged trees using Gini impurity, with sqrt(num_features) candidate features per split.

    A single-tree forest uses all rows and all features instead. Every node's ``leaf_value`` is
    its majority label, so a ``ForestTruncation`` can treat any node as a leaf.
    """
    binning = Binning.of(examples, features, settings)
    num_trees = settings["numTrees"]
    subset_size = (
        len(features) if num_trees == 1 else math.ceil(math.sqrt(len(features)))
    )
    splitter = Splitter(
        edges=np.array(
            [[*e, *[np.inf] * (settings["maxBins"] - len(e))] for e in binning.edges]
        ),
        categorical=np.array([i in settings.categories for i in range(len(features))]),
        subsets=np.array(list(combinations(range(len(features)), subset_size))),
        max_depth=settings["maxDepth"],
        seed=settings["seed"],
    )
    pack = partial(top_splits.pack_blocks, BLOCK_CELLS)
    packed = _bagged_cells(examples, binning, settings).mapInArrow(
        pack, top_splits.BLOCK_SCHEMA
    )
    with ScratchTable(packed, "cells", _write_blocks) as blocks:
        sample_sizes = (F.sum(F.col("in_sample")[i]) for i in range(num_trees))
        root_sizes = list(blocks.agg(*sample_sizes).first())
        nodes = _to_node_table(_grow(blocks.select("parcel"), root_sizes, splitter))
    # A tree with an empty bootstrap sample is a single leaf that predicts 0.
    empty_roots = [(tree_no, 0) for tree_no, size in enumerate(root_sizes) if not size]
    roots = create_small_dataframe(
        examples.sparkSession, empty_roots, "tree_no int, node_no int"
    )
    nodes = nodes.unionByName(_as_leaves(roots))
    num_nodes = nodes.count()
    return TreeEnsemble(
        settings.model_type, binning.features, nodes, num_trees, num_nodes, settings
    )


def count_truncated_nodes(
    forest: TreeEnsemble, truncations: Sequence[ForestTruncation]
) -> list[int]:
    """Return the node count for each truncation of a forest trained by ``fit_forest``."""
    depth = depth_of(F.col("node_no"))
    conditions = (
        (F.col("tree_no") < t.trees) & (depth <= t.depth) for t in truncations
    )
    return list(forest.nodes.agg(*map(F.count_if, conditions)).first())


def with_truncated_predictions(
    rows: DataFrame, forest: TreeEnsemble, truncations: Sequence[ForestTruncation]
) -> DataFrame:
    """Add a ``results`` array with each truncation's prediction, traversing the forest only once.

    Leaf values are encoded with one bit per truncation depth: the vote of the ancestor at that depth.
    """
    depths = sorted({t.depth for t in truncations})
    nodes = forest.nodes.withColumn("votes", F.lit(0.0))
    node_counts = count_truncated_nodes(
        forest, [ForestTruncation(forest.num_trees, depth) for depth in depths]
    )
    for bit, (depth, num_nodes) in enumerate(zip(depths, node_counts, strict=True)):
        nodes = nodes.withColumn("vote", F.col("leaf_value"))
        if num_nodes < forest.num_nodes:
            ancestors = forest.nodes.where(depth_of(F.col("node_no")) <= depth)
            ancestors = ancestors.select(*NODE_KEY, "leaf_value").toDF(
                "tree_no", "ancestor", "vote"
            )
            nodes = nodes.drop("vote").withColumn(
                "ancestor", ancestor_at(depth, F.col("node_no"))
            )
            nodes = lookup_join(nodes, ancestors, ["tree_no", "ancestor"], num_nodes)
        nodes = nodes.withColumn("votes", F.col("votes") + F.col("vote") * 2**bit)
    nodes = nodes.withColumn("leaf_value", F.col("votes")).select(*forest.nodes.columns)
    scored = with_leaf_values(rows, replace(forest, nodes=nodes), "votes")

    def predict(truncation: ForestTruncation) -> Column:
        bit = F.lit(depths.index(truncation.depth))
        votes = F.slice(F.col("votes").cast("array<bigint>"), 1, truncation.trees)
        return hard_label(
            2 * F.size(F.filter(votes, lambda v: F.getbit(v, bit) == 1))
            - truncation.trees
        )

    return scored.withColumn("results", F.array(*map(predict, truncations))).drop(
        "votes"
    )


def _bagged_cells(
    examples: DataFrame, binning: Binning, settings: Settings
) -> DataFrame:
    """Aggregate examples by cell and label, with each tree's bootstrap count in ``weights``."""
    row_hash = seeded_hash("bootstrap", settings["seed"], *binning.features, LABEL)
    hashes = {
        f"hash_{i}": F.xxhash64("identity", F.lit(i))
        for i in range(settings["numTrees"])
    }
    rows = binning.with_bins(examples).select(BINS, LABEL, row_hash.alias("identity"))
    # Draw the weights after the shuffle, so each row carries one hash instead of a weight per tree.
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(examples.count() / BLOCK_CELLS / num_cores)
    rows = rows.repartition(num_partitions, BINS).withColumns(hashes)
    weights = [F.lit(1)] if len(hashes) == 1 else map(to_poisson, hashes)
    cells = rows.groupBy(BINS, F.col(LABEL).cast("tinyint").alias("label"))
    return cells.agg(F.array(*map(F.sum, weights)).alias("weights"))


def _grow(
    blocks: DataFrame, root_sizes: Sequence[int], splitter: Splitter
) -> DataFrame:
    """Split large nodes level by level, then grow the subtrees of all small nodes in one shuffle.

    While the large nodes hold many rows, each level is aggregated directly from the blocks without
    writing any rows. Once they hold few enough, their rows are materialised and each level reads
    only those. Only the large nodes' splits are collected to the driver.
    """
    top = TopSplits(len(root_sizes), {})
    levels = []
    small_nodes = {}
    row_table = None
    sizes = {(tree_no, 0): size for tree_no, size in enumerate(root_sizes) if size}
    with ExitStack() as stack:
        while large_nodes := {
            node: size for node, size in sizes.items() if size > TASK_CELLS
        }:
            small_nodes |= {
                node: size for node, size in sizes.items() if node not in large_nodes
            }
            if sum(large_nodes.values()) > _STORED_TREES * max(root_sizes):
                counts = blocks.mapInArrow(
                    partial(top.counts, large_nodes, splitter), top_splits.COUNT_SCHEMA
                )
                levels.append(_find_splits_from_counts(counts, splitter))
            else:
                if previous_table := row_table:
                    rows = _route_to_large_children(
                        previous_table.read(), levels[-1], len(sizes) // 2
                    )
                else:
                    rows = blocks.mapInArrow(
                        partial(top.rows, large_nodes), top_splits.ROW_SCHEMA
                    )
                row_table = ScratchTable(rows, "large-nodes", _write_delta_encoded)
                if previous_table:
                    previous_table.discard()
                levels.append(_split_nodes(stack.enter_context(row_table), splitter))
            rules, sizes = dict(top.rules), {}
            for split in levels[-1].where(F.col("feature_no") >= 0).collect():
                rules[split.tree_no, split.node_no] = split.feature_no, split.left_bins
                sizes[split.tree_no, 2 * split.node_no + 1] = split.left_cells
                sizes[split.tree_no, 2 * split.node_no + 2] = split.right_cells
            top = replace(top, rules=rules)
    subtrees = _grow_subtrees(blocks, top, small_nodes | sizes, splitter)
    return reduce(
        DataFrame.union, (level.select(*subtrees.columns) for level in levels), subtrees
    )


def _write_blocks(blocks: DataFrame, path: str) -> None:
    """Write blocks with a codegen limit: one method sampling all trees is too large to JIT-compile."""
    with_settings(blocks, {"spark.sql.codegen.hugeMethodLimit": 8000}).write.parquet(
        path
    )


def _write_delta_encoded(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet v2, which delta-encodes the ascending bin values."""
    rows.write.option("parquet.writer.version", "v2").parquet(path, compression="zstd")


def _split_nodes(rows: DataFrame, splitter: Splitter) -> DataFrame:
    """Find the best split for each node from its cells."""
    subsets = F.array(*(F.lit(subset.astype(np.int32)) for subset in splitter.subsets))
    subset_no = splitter.subset_no(*(F.col(name).cast("bigint") for name in NODE_KEY))
    candidates = rows.select(
        "*", F.posexplode(subsets[subset_no]).alias("candidate", "feature_no")
    )
    counts = candidates.withColumns(
        {"bin": bin_of(F.col("feature_no")), "cells": F.lit(1)}
    )
    return _find_splits_from_counts(counts, splitter)


def _find_splits_from_counts(counts: DataFrame, splitter: Splitter) -> DataFrame:
    """Find the best split for each node from a histogram pre-aggregated before the shuffle."""
    histograms = (
        counts.groupBy(*NODE_KEY, "label", "candidate", "bin")
        .agg(F.sum("weight").alias("weight"), F.sum("cells").alias("cells"))
        .groupBy(*NODE_KEY)
    )
    splits = histograms.applyInArrow(
        lambda counts: splitter.split_node(counts), SIZED_SPLIT_SCHEMA
    )
    return materialise(splits, "forest-level")


def _route_to_large_children(rows: DataFrame, level: DataFrame, size: int) -> DataFrame:
    """Route rows through a level's ``size`` splits, keeping those in nodes too large for one task."""
    splits = level.where(F.col("feature_no") >= 0)
    rules = splits.select(
        *NODE_KEY, "feature_no", "left_bins", "left_cells", "right_cells"
    )
    joined = lookup_join(rows, rules, NODE_KEY, size)
    goes_left = F.getbit("left_bins", bin_of(F.col("feature_no"))).cast("int")
    child_size = F.when(goes_left == 1, F.col("left_cells")).otherwise(
        F.col("right_cells")
    )
    large_node_rows = joined.where(child_size > TASK_CELLS)
    return large_node_rows.withColumn(
        "node_no", 2 * F.col("node_no") + 2 - goes_left
    ).select(*rows.columns)


def _grow_subtrees(
    blocks: DataFrame, top: TopSplits, sizes: Mapping[Node, int], splitter: Splitter
) -> DataFrame:
    """Grow subtrees for nodes that each fit in one task; ``sizes`` maps nodes to cell counts."""
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(4 * num_cores, math.ceil(sum(sizes.values()) / TASK_CELLS))
    packed_cells = blocks.mapInArrow(
        partial(top.parcels, sizes), top_splits.PACKED_CELL_SCHEMA
    )
    by_node = packed_cells.repartition(num_partitions, *NODE_KEY).groupBy(*NODE_KEY)
    subtrees = by_node.applyInArrow(
        lambda group: splitter.grow_subtree(unpack_cells(group)), SPLIT_SCHEMA
    )
    return materialise(subtrees.drop("left_bins"), "subtrees")


def _as_leaves(nodes: DataFrame) -> DataFrame:
    values = {**_LEAF, "tree_weight": 1.0, "leaf_value": 0.0}
    return nodes.select(
        *NODE_KEY, *(F.lit(value).alias(name) for name, value in values.items())
    )


def _to_node_table(splits: DataFrame) -> DataFrame:
    """Convert splits to a node table matching ``schema.TREE_NODES_SCHEMA``."""
    is_split = F.col("feature_no") >= 0
    node_no = F.col("node_no")
    return splits.select(
        "tree_no",
        F.lit(1.0).alias("tree_weight"),
        "node_no",
        "feature_no",
        "threshold",
        "left_categories",
        F.when(is_split, 2 * node_no + 1).otherwise(-1).alias("left_no"),
        F.when(is_split, 2 * node_no + 2).otherwise(-1).alias("right_no"),
        F.col("majority").alias("leaf_value"),
    )
