"""Summarise the contents of model stores."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.models import Clusters, LinearModel, Model, TreeEnsemble
from clickscore.operators.tree_shape import with_depth
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.model_store import ModelSource
from clickscore.sources.scratch import materialise

_KEY = ["store_name", "model_type"]


def describe_models(
    spark: SparkSession, stores: Mapping[str, ModelSource]
) -> DataFrame:
    """Load every model in ``stores`` and return its size and a checksum of its parameters.

    ``components`` counts centres, weights or trees. ``abs_sum`` is the sum of the absolute values
    of the centre coordinates, weights or weighted leaf values.
    """
    models = [
        (store_name, store.load(n))
        for store_name, store in stores.items()
        for n in store.names()
    ]
    summaries = create_small_dataframe(
        spark,
        (
            (store_name, m.model_type, len(m.features), *_summarise_components(m))
            for store_name, m in models
        ),
        "store_name string, model_type string, num_features int, components int, own_sum double",
    )
    node_tables = [
        model.nodes.withColumns(
            {"store_name": F.lit(store_name), "model_type": F.lit(model.model_type)}
        )
        for store_name, model in models
        if isinstance(model, TreeEnsemble)
    ]
    return summaries.join(_describe_trees(spark, node_tables), _KEY, "left").select(
        *_KEY,
        "num_features",
        "components",
        "nodes",
        "max_depth",
        F.coalesce("own_sum", "leaf_sum").alias("abs_sum"),
    )


def _summarise_components(model: Model) -> tuple[int, float | None]:
    if isinstance(model, Clusters):
        return len(model.centres), sum(
            abs(value) for centre in model.centres for value in centre
        )
    if isinstance(model, LinearModel):
        return len(model.weights), sum(map(abs, model.weights))
    return model.num_trees, None


def _describe_trees(spark: SparkSession, node_tables: list[DataFrame]) -> DataFrame:
    if not node_tables:
        stats_schema = "nodes bigint, max_depth int, leaf_sum double"
        return create_small_dataframe(
            spark, [], f"store_name string, model_type string, {stats_schema}"
        )
    nodes = with_depth(
        materialise(reduce(DataFrame.unionByName, node_tables), "nodes"), *_KEY
    )
    leaf_output = F.when(
        F.col("feature_no") < 0, F.col("tree_weight") * F.col("leaf_value")
    )
    return nodes.groupBy(*_KEY).agg(
        F.count("*").alias("nodes"),
        F.max("depth").alias("max_depth"),
        F.sum(F.abs(leaf_output)).alias("leaf_sum"),
    )
