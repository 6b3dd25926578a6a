"""Common representations of fitted models, whether newly trained or loaded from a model store."""

import json
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions.calendar import HOURS_PER_WEEK, hour_of_week
from clickscore.functions.vectors import dot, nearest_centre
from clickscore.schema import SLOT
from clickscore.settings import KMEANS, Settings


@dataclass(frozen=True)
class Clusters:
    """K-means centres, indexed by cluster id."""

    centres: tuple[tuple[float, ...], ...]
    features: tuple[str, ...] = SLOT
    settings: Settings | None = None
    model_type: ClassVar[str] = KMEANS

    def nearest(self) -> Column:
        """Return the cluster id of the nearest centre, breaking ties by lowest id.

        Weekday and hour have only 168 combinations, so models on those features use a precomputed
        lookup table instead of computing distances per row.
        """
        if self.features != SLOT:
            return nearest_centre(self.features, self.centres)
        slots = np.column_stack(np.divmod(range(HOURS_PER_WEEK), 24))
        cluster_ids = (
            np.square(slots[:, None] - np.array(self.centres))
            .sum(axis=2)
            .argmin(axis=1)
        )
        lookup_table = F.expr(f"array({', '.join(map(str, cluster_ids))})")
        return F.get(lookup_table, hour_of_week(*map(F.col, SLOT)).cast("int"))

    def settings_json(self) -> str:
        return (
            self.settings.to_json()
            if self.settings
            else json.dumps({"k": len(self.centres)})
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and no intercept."""

    model_type: str
    features: tuple[str, ...]
    weights: tuple[float, ...]
    settings: Settings | None = None

    def margin(self) -> Column:
        return dot(self.features, self.weights)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A random forest or boosted tree ensemble.

    A deep forest's size scales with its training data, so the nodes are kept in a DataFrame (see
    ``schema.TREE_NODES_SCHEMA``). ``num_nodes`` determines whether they can be broadcast.
    """

    model_type: str
    features: tuple[str, ...]
    nodes: DataFrame
    num_trees: int
    num_nodes: int
    settings: Settings | None = None


Classifier = LinearModel | TreeEnsemble
Model = Clusters | Classifier
