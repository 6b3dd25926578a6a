"""Gradient-boosted trees of any depth, fitted by MLlib on pre-aggregated cells.

MLlib makes one pass per level of every tree. Counting the examples per cell first costs one
shuffle and bounds the input size of each pass. For the usual depth of 3, ``boosting`` grows the
same trees in far fewer passes.
"""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.fitting.binning import BINS, Binning, bin_of
from clickscore.functions.vectors import to_bitmask, label_sign
from clickscore.models import TreeEnsemble
from clickscore.schema import LABEL
from clickscore.settings import Settings
from clickscore.sources.scratch import ScratchFolder, ScratchTable

_REGRESSION_LOSSES = {"leastSquaresError": "squared", "leastAbsoluteError": "absolute"}

# Each tree extends the lineage of the running predictions; MLlib truncates it at this interval.
_CHECKPOINT_INTERVAL = 25


def boost_by_levels(
    examples: DataFrame, features: Sequence[str], settings: Settings
) -> TreeEnsemble:
    """Fit boosted regression trees on -1/+1 labels; a positive margin predicts class 1."""
    spark = examples.sparkSession
    binning = Binning.of(examples, features, settings)
    if settings["loss"] == "logLoss":
        estimator, label = GBTClassifier(), F.col(LABEL)
    else:
        # GBTClassifier only supports log loss. It applies the same label encoding internally.
        estimator = GBTRegressor(lossType=_REGRESSION_LOSSES[settings["loss"]])
        label = label_sign(F.col(LABEL))
    estimator.setParams(
        maxIter=settings["numIterations"],
        stepSize=settings["learningRate"],
        maxDepth=settings["maxDepth"],
        maxBins=settings["maxBins"] + 1,
        weightCol="count",
        checkpointInterval=_CHECKPOINT_INTERVAL,
        seed=settings["seed"],
    )
    with ScratchTable(
        binning.with_bins(examples).groupBy(BINS, LABEL).count(), "cells"
    ) as cells_df:
        train_df = cells_df.select(
            _to_feature_vector(len(features), settings), label.alias("label"), "count"
        )
        model = estimator.fit(train_df)

    model_path = ScratchFolder(spark, "boosting").path
    model.write().save(model_path)
    nodes_df = _to_node_table(
        spark.read.parquet(f"{model_path}/data"), binning, settings["learningRate"]
    )
    num_trees = len(model.treeWeights)
    num_nodes = model.totalNumNodes
    return TreeEnsemble(
        settings.model_type, binning.features, nodes_df, num_trees, num_nodes, settings
    )


def _to_feature_vector(num_features: int, settings: Settings) -> Column:
    """Convert a cell to an MLlib feature vector, encoding each bin as a distinct value.

    MLlib only estimates whether a numeric feature contains zeros, so numeric bins are 1-based and
    one extra bin is reserved in case the estimate is wrong.
    """
    values = (
        bin_of(i) + (0.0 if i in settings.categories else 1.0)
        for i in range(num_features)
    )
    nominal = [
        {"idx": i, "num_vals": arity} for i, arity in settings.categories.items()
    ]
    ml_attr = {
        "num_attrs": num_features,
        **({"attrs": {"nominal": nominal}} if nominal else {}),
    }
    return array_to_vector(F.array(*values)).alias(
        "features", metadata={"ml_attr": ml_attr}
    )


def _to_node_table(
    model_df: DataFrame, binning: Binning, learning_rate: float
) -> DataFrame:
    """Convert a saved MLlib ensemble to ``schema.TREE_NODES_SCHEMA``, in original feature units."""
    node = F.col("nodeData")
    split = F.col("nodeData.split")
    is_leaf = node["leftChild"] < 0
    is_categorical = ~is_leaf & (split["numCategories"] > 0)
    split_values = split["leftCategoriesOrThreshold"]
    last_left_bin = F.floor(F.get(split_values, 0)).cast("int") - 1
    threshold = F.lit(binning.edges)[split["featureIndex"]][last_left_bin]
    return model_df.select(
        F.col("treeID").alias("tree_no"),
        F.when(F.col("treeID") == 0, 1.0)
        .otherwise(float(learning_rate))
        .alias("tree_weight"),
        node["id"].alias("node_no"),
        F.when(is_leaf, -1).otherwise(split["featureIndex"]).alias("feature_no"),
        F.when(is_leaf | is_categorical, 0.0).otherwise(threshold).alias("threshold"),
        F.when(is_categorical, to_bitmask(split_values))
        .otherwise(0)
        .alias("left_categories"),
        node["leftChild"].alias("left_no"),
        node["rightChild"].alias("right_no"),
        F.when(is_leaf, node["prediction"]).otherwise(0.0).alias("leaf_value"),
    )
