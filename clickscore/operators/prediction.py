"""Add classifier margins and predictions to DataFrames.

The ``with_`` functions require the cluster feature to be present if the model uses it. The output
is null for rows that have a missing feature or do not satisfy ``condition``. When a query applies
several models, ``share`` is their ``broadcast_node_budget``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions.vectors import hard_label
from clickscore.models import Classifier, Clusters, LinearModel
from clickscore.operators.features import with_cluster
from clickscore.operators.trees import broadcast_node_budget, with_tree_margin
from clickscore.settings import DEFAULT_CLASSIFIER
from clickscore.sources.model_store import ModelSource


@dataclass(frozen=True)
class Scorer:
    """A classifier and the clustering model it depends on, if any."""

    classifier: Classifier
    clusters: Clusters | None

    @classmethod
    def load(
        cls,
        store: ModelSource,
        model_type: str = DEFAULT_CLASSIFIER,
        clustering: bool = True,
    ) -> "Scorer":
        """Load a scorer. Raise if the model is unknown, unsaved or conflicts with ``clustering``."""
        classifier = store.load_classifier(model_type, clustering)
        return cls(classifier, store.load_clusters() if clustering else None)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the cluster feature and ``result`` to rows that have the base features."""
        return with_prediction(with_cluster(df, self.clusters), self.classifier)


def with_margin(
    df: DataFrame,
    model: Classifier,
    output_col: str = "margin",
    condition: Column | None = None,
    share: int | None = None,
) -> DataFrame:
    """Add the model's margin, the raw score whose sign determines the predicted label."""
    if not isinstance(model, LinearModel):
        return with_tree_margin(df, model, output_col, condition, share)
    margin = model.margin()
    return df.withColumn(
        output_col, margin if condition is None else F.when(condition, margin)
    )


def with_prediction(
    df: DataFrame,
    model: Classifier,
    output_col: str = "result",
    condition: Column | None = None,
    share: int | None = None,
) -> DataFrame:
    """Add the predicted label: 1 (attributed) if the margin is positive, otherwise 0."""
    return with_margin(df, model, output_col, condition, share).withColumn(
        output_col, hard_label(F.col(output_col))
    )


def with_margins(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add one margin column per entry of ``models`` in a single pass."""
    for name, model in models.items():
        df = with_margin(df, model, name, share=broadcast_node_budget(models.values()))
    return df


def with_predictions(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add one prediction column per entry of ``models`` in a single pass."""
    return with_margins(df, models).withColumns(
        {n: hard_label(F.col(n)) for n in models}
    )


def with_routed_prediction(
    df: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    """Add ``result`` by scoring each row with the model named in its ``model_type`` column."""
    node_budget = broadcast_node_budget(models.values())
    for name, model in models.items():
        df = with_prediction(df, model, name, F.col("model_type") == name, node_budget)
    return df.withColumn("result", F.coalesce(*models, F.lit(None).cast("int"))).drop(
        *models
    )
