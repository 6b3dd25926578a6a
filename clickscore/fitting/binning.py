"""Feature binning for tree models, which can only split at bin boundaries.

A *cell* is a group of examples with the same bin for every feature. They take the same path
through any tree, so the tree models train on per-cell counts, with each cell's bin indices packed
into one integer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.fitting.histograms import compute_histograms
from clickscore.fitting.tree_splits import BIN_BITS, BIN_MASK
from clickscore.functions.vectors import total
from clickscore.settings import Settings

BINS = "bins"


@dataclass(frozen=True)
class Binning:
    """Per-feature bins. ``edges`` holds the inclusive upper bound of every bin but the last."""

    features: tuple[str, ...]
    edges: list[list[float]]

    @classmethod
    def of(
        cls, examples: DataFrame, features: Sequence[str], settings: Settings
    ) -> "Binning":
        """Fit equal-frequency bins for numeric features and a bin per value for categorical ones.

        Edges are computed from all examples without sampling, regardless of the input size.
        """
        num_rows, spans = _validate_and_get_stats(examples, features, settings)
        histograms = compute_histograms(examples, features, spans, num_rows)
        edges = [
            _equal_frequency_edges(*zip(*buckets), settings["maxBins"])
            for buckets in histograms
        ]
        for feature_no, arity in settings.categories.items():
            edges[feature_no] = [float(value) for value in range(arity - 1)]
        return cls(tuple(features), edges)

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(feature_edges) + 1 for feature_edges in self.edges]

    def with_bins(self, examples: DataFrame) -> DataFrame:
        """Add ``BINS``, the row's bin indices packed into one integer; unpack with ``bin_of``."""
        bin_cols = [f"bin_{i}" for i in range(len(self.features))]
        # Shift the edges up: Bucketizer excludes upper bounds, but a value on a threshold goes left.
        splits = [
            [-np.inf, *np.nextafter(edges, np.inf).tolist(), np.inf]
            for edges in self.edges
        ]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(self.features), outputCols=bin_cols
        )
        bin_indices = (F.col(name).cast("bigint") for name in bin_cols)
        packed = total(
            F.shiftleft(index, i * BIN_BITS) for i, index in enumerate(bin_indices)
        )
        return bucketizer.transform(examples).select(
            *examples.columns, packed.alias(BINS)
        )


def bin_of(feature_no: Column | int) -> Column:
    shifted = F.call_function("shiftright", F.col(BINS), F.lit(feature_no * BIN_BITS))
    return shifted.bitwiseAND(BIN_MASK).cast("int")


def _validate_and_get_stats(
    examples: DataFrame, features: Sequence[str], settings: Settings
) -> tuple[int, list[int]]:
    """Validate the examples and return the row count and each feature's span (max - min)."""
    arities = {features[i]: arity for i, arity in settings.categories.items()}
    range_checks = (
        F.every(F.col(name).between(0, arity - 1)) for name, arity in arities.items()
    )
    bounds = (F.array(*map(agg_func, features)) for agg_func in (F.min, F.max))
    num_rows, mins, maxes, *valid_flags = examples.agg(
        F.count("*"), *bounds, *range_checks
    ).first()
    if not num_rows:
        raise ValueError("there are no examples to grow trees from")
    for name, is_valid in zip(arities, valid_flags, strict=True):
        if not is_valid:
            raise ValueError(
                f"{name} has values outside its {arities[name]} categories"
            )
    return num_rows, [high - low for low, high in zip(mins, maxes, strict=True)]


def _equal_frequency_edges(
    values: Sequence[int], counts: Sequence[int], max_bins: int
) -> list[float]:
    """Compute equal-frequency bin edges, using at most one bin for a very frequent value."""
    edges, rows_in_bin, rows_left = [], 0, sum(counts)
    for i, value in enumerate(values[:-1]):
        rows_in_bin += counts[i]
        bins_left = max_bins - len(edges)
        is_full = (rows_in_bin + counts[i + 1] / 2) * bins_left >= rows_left
        if bins_left > 1 and (is_full or len(values) - i <= bins_left):
            edges.append(float(value))
            rows_in_bin, rows_left = 0, rows_left - rows_in_bin
    return edges or [float(values[0])]
