"""Gradient-boosted trees of depth 3, trained in about one pass over the cells per tree.

Level-wise growth takes three passes per tree, repeated for each fold or loss. Here, one pass
aggregates a histogram for every *pair* of features on both sides of a root split, which determines
the two levels below that root. The root split is predicted from the previous pass and verified by
the current one. A misprediction only costs an extra pass, so the trees match exact greedy growth.
All fits share the passes, and each pass collects about 0.5 MB per fit regardless of the task count.
"""

import math
from collections import ChainMap, defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.concurrency import map_concurrently
from clickscore.fitting import pair_histograms
from clickscore.fitting.binning import BINS, Binning
from clickscore.fitting.pair_histograms import (
    BLOCK_SCHEMA,
    HistogramRequest,
    BitmaskTrees,
)
from clickscore.fitting.passes import FitSpec, with_pass_settings
from clickscore.fitting.regression_tree import (
    Split,
    Tree,
    to_bitmask_trees,
    find_best_split,
    marginal_histogram,
)
from clickscore.fitting.task_sums import TreeAggregator
from clickscore.models import TreeEnsemble
from clickscore.operators.folds import is_training_example
from clickscore.schema import LABEL, TREE_NODES_SCHEMA
from clickscore.settings import Settings
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.scratch import ScratchTable, cached

# Use one task per core, provided the number of cells per task stays within these bounds.
MIN_TASK_CELLS = 50_000
MAX_TASK_CELLS = 4_000_000

# Rebuild the cached blocks after this many passes, as each pass applies all trees added since.
CACHED_PASSES = 32

# Approximate decrease in the pseudo-residual per unit of margin. Only affects the predicted root.
_LOSS_CURVATURE = {"leastSquaresError": 2.0, "leastAbsoluteError": 0.0, "logLoss": 0.8}


class BoostingState:
    """Training state of one gradient-boosted model."""

    def __init__(self, fit_no: int, settings: Settings, binning: Binning):
        self._fit_no = fit_no
        self._settings = settings
        self._binning = binning
        self._categorical = np.isin(
            range(len(binning.sizes)), list(settings.categories)
        )
        self._trees: list[Tree] = []
        self._cached_trees = 0
        self._root = Split(0, np.ones(max(binning.sizes), bool))
        self._root_is_guess = True

    @property
    def finished(self) -> bool:
        return len(self._trees) >= self._settings["numIterations"]

    def trees_to_cache(self) -> BitmaskTrees:
        """Return all trees so far and mark them as cached, so later requests omit them."""
        self._cached_trees = len(self._trees)
        return to_bitmask_trees(self._trees, self._binning.sizes)

    def request(self) -> HistogramRequest:
        loss = self._settings["loss"] if self._trees else None
        new_trees = to_bitmask_trees(
            self._trees[self._cached_trees :], self._binning.sizes
        )
        return HistogramRequest(
            self._fit_no, loss, new_trees, self._root.feature_no, ~self._root.left
        )

    def advance(self, pair_hists: np.ndarray) -> None:
        """Grow the next tree or, if the root was mispredicted, correct it for the next pass."""
        histogram = marginal_histogram(pair_hists)
        best_root = find_best_split(histogram, self._categorical)
        if self._root_is_guess and not best_root.same_as(self._root):
            self._root, self._root_is_guess = best_root, False
            return
        # The first tree fits the labels directly and is not scaled by the learning rate.
        weight = float(self._settings["learningRate"]) if self._trees else 1.0
        curvature = _LOSS_CURVATURE[self._settings["loss"]] if self._trees else 1.0
        self._trees.append(Tree.grow(weight, self._root, pair_hists, self._categorical))
        histogram[1] -= weight * curvature * self._trees[-1].fitted
        self._root, self._root_is_guess = (
            find_best_split(histogram, self._categorical),
            True,
        )

    def model(self, spark: SparkSession) -> TreeEnsemble:
        binning, settings = self._binning, self._settings
        edges = [
            [] if i in settings.categories else bounds
            for i, bounds in enumerate(binning.edges)
        ]
        rows = [
            (i, *row)
            for i, tree in enumerate(self._trees)
            for row in tree.node_rows(edges)
        ]
        nodes = create_small_dataframe(spark, rows, TREE_NODES_SCHEMA.toDDL())
        num_trees = len(self._trees)
        return TreeEnsemble(
            "GBDT", binning.features, nodes, num_trees, len(rows), settings
        )


def boost(examples: DataFrame, fits: Sequence[FitSpec]) -> list[TreeEnsemble]:
    """Fit boosted regression trees to the labels -1 and +1; a positive margin predicts 1.

    All fits must use the same features, categories and number of bins. Fits with the same held-out
    fold share passes and bin edges, with the edges computed from their training rows only. A refit
    on all examples is added to the first of these groups.
    """
    first_fold = next((fit.held_out for fit in fits if fit.held_out is not None), None)
    groups = defaultdict(dict)
    for i, fit in enumerate(fits):
        groups[first_fold if fit.held_out is None else fit.held_out][i] = fit

    def fit_group(fold: int | None) -> dict[int, TreeEnsemble]:
        return dict(
            zip(
                groups[fold],
                _fit_boosting_group(examples, list(groups[fold].values()), fold),
            )
        )

    models = ChainMap(*map_concurrently(examples.sparkSession, fit_group, groups))
    return [models[i] for i in range(len(fits))]


def _fit_boosting_group(
    examples: DataFrame, fits: Sequence[FitSpec], fold: int | None
) -> list[TreeEnsemble]:
    binning = Binning.of(
        examples.where(is_training_example(fold)), fits[0].features, fits[0].settings
    )
    states = [BoostingState(i, fit.settings, binning) for i, fit in enumerate(fits)]
    weights = (
        F.count_if(fit.learns_from()).alias(f"weight_{i}") for i, fit in enumerate(fits)
    )
    cell_counts = binning.with_bins(examples).groupBy(BINS, LABEL).agg(*weights)
    with ScratchTable(cell_counts, "cells") as cells:
        _advance_all(cells, states, binning.sizes)
    return [state.model(examples.sparkSession) for state in states]


def _advance_all(
    cells: DataFrame, states: Sequence[BoostingState], sizes: Sequence[int]
) -> None:
    """Finish all fits. Blocks derive from the stored cells, so a lost one is rebuilt in one step."""
    num_cells = cells.count()
    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    cells_per_task = min(
        max(math.ceil(num_cells / num_cores), MIN_TASK_CELLS), MAX_TASK_CELLS
    )
    with cached(
        with_pass_settings(cells).repartition(
            math.ceil(num_cells / cells_per_task), BINS
        )
    ) as partitioned:
        while not all(state.finished for state in states):
            trees = [state.trees_to_cache() for state in states]
            pack = partial(pair_histograms.pack_blocks, len(sizes), trees)
            with cached(partitioned.mapInArrow(pack, BLOCK_SCHEMA)) as blocks:
                aggregator = TreeAggregator(blocks, large=True)
                for _ in range(CACHED_PASSES):
                    if active_states := [
                        state for state in states if not state.finished
                    ]:
                        _run_pass(aggregator, active_states, sizes)


def _run_pass(
    aggregator: TreeAggregator, states: Sequence[BoostingState], sizes: Sequence[int]
) -> None:
    totals = aggregator.of(
        partial(pair_histograms.measure, sizes, [state.request() for state in states])
    )
    for state, fit_totals in zip(states, np.split(totals, len(states)), strict=True):
        state.advance(pair_histograms.unpack_histograms(sizes, fit_totals))
