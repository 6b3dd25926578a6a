"""Load models saved by ``pyspark.mllib`` so that they can be used without retraining."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.functions.vectors import to_bitmask
from clickscore.models import Clusters, LinearModel, Model, TreeEnsemble
from clickscore.schema import BASE_FEATURES, CLUSTERED_FEATURES, SLOT, feature_names
from clickscore.settings import KMEANS, LINEAR_MODELS, MODEL_NAMES
from clickscore.sources.filesystem import FileSystem, escape_glob
from clickscore.sources.model_store import ModelSource

# MLlib thresholds and ensemble combining strategies for which a positive margin predicts 1.
_THRESHOLDS = {"LRsgd": 0.5, "LRlbfgs": 0.5, "SVM": 0.0}
_COMBINING_STRATEGIES = {"RF": "Vote", "GBDT": "Sum"}


class MllibStore(ModelSource):
    """A directory of saved MLlib models, one per name, each with ``metadata`` and ``data``.

    Model data is read directly as Parquet, because MLlib's loader would collect an entire forest
    to the driver. Tree models do not record their feature count, so unless ``clustering`` is set,
    they are assumed to use the cluster feature if the directory contains a KMeans model.
    """

    def __init__(self, spark: SparkSession, path: str, clustering: bool | None = None):
        self.spark = spark
        self.path = path
        fs = FileSystem(spark)
        self._metadata: dict[str, dict[str, Any]] = {
            name: json.loads(fs.read_text(part_file))
            for name in MODEL_NAMES
            if fs.file_sizes(f"{path}/{name}/data", "part-*")
            for part_file in fs.file_sizes(f"{path}/{name}/metadata", "part-00000*")
        }
        self._clustering = (
            KMEANS in self._metadata if clustering is None else clustering
        )

    def __str__(self) -> str:
        return f"MLlib model folder {self.path}"

    def feature_counts(self) -> dict[str, int]:
        num_tree_features = len(feature_names(self._clustering))
        return {
            name: (
                len(SLOT)
                if name == KMEANS
                else metadata.get("numFeatures", num_tree_features)
            )
            for name, metadata in self._metadata.items()
        }

    def load(self, name: str) -> Model:
        if name not in self._metadata:
            raise self._not_found(name)
        model_df = self.spark.read.parquet(f"{escape_glob(self.path)}/{name}/data")
        if name == KMEANS:
            return self._clusters(model_df)
        return (
            self._linear(name, model_df)
            if name in LINEAR_MODELS
            else self._trees(name, model_df)
        )

    def _clusters(self, model_df: DataFrame) -> Clusters:
        centres = dict(model_df.select("id", "point").collect())
        if any(len(centre) != len(SLOT) for centre in centres.values()):
            raise ValueError(f"{KMEANS} in {self} does not cluster weekday and hour")
        return Clusters(
            tuple(tuple(centres[i].toArray().tolist()) for i in sorted(centres))
        )

    def _linear(self, name: str, model_df: DataFrame) -> LinearModel:
        [row] = model_df.collect()
        weights = tuple(row.weights.toArray().tolist())
        if len(weights) not in (len(BASE_FEATURES), len(CLUSTERED_FEATURES)):
            raise ValueError(
                f"{name} in {self} has {len(weights)} weights, not one per feature"
            )
        if row.intercept or row.threshold != _THRESHOLDS[name]:
            raise ValueError(
                f"{name} in {self} has an intercept or a threshold of its own"
            )
        return LinearModel(name, CLUSTERED_FEATURES[: len(weights)], weights)

    def _trees(self, name: str, model_df: DataFrame) -> TreeEnsemble:
        ensemble = self._metadata[name]["metadata"]
        features = feature_names(self._clustering)
        ensemble_type = ensemble["algo"], ensemble["combiningStrategy"]
        if ensemble_type != ("Classification", _COMBINING_STRATEGIES[name]):
            raise ValueError(f"{name} in {self} is not that kind of classifier")
        # MLlib node IDs are 1-based, and leaf nodes have no split or children.
        nodes = model_df.select(
            F.col("treeId").alias("tree_no"),
            F.lit(ensemble["treeWeights"])[F.col("treeId")].alias("tree_weight"),
            (F.col("nodeId") - 1).alias("node_no"),
            F.col("split.feature").alias("feature_no"),
            F.when(F.size("split.categories") == 0, F.col("split.threshold")).alias(
                "threshold"
            ),
            to_bitmask(F.col("split.categories")).alias("left_categories"),
            (F.col("leftNodeId") - 1).alias("left_no"),
            (F.col("rightNodeId") - 1).alias("right_no"),
            F.when(F.col("isLeaf"), F.col("predict.predict")).alias("leaf_value"),
        )
        nodes = nodes.fillna(-1, ["feature_no", "left_no", "right_no"]).fillna(0)
        num_nodes, max_feature_index = nodes.agg(
            F.count("*"), F.max("feature_no")
        ).first()
        if max_feature_index >= len(features):
            raise ValueError(
                f"{name} in {self} splits on more than {len(features)} features"
            )
        return TreeEnsemble(
            name, features, nodes, len(ensemble["treeWeights"]), num_nodes
        )
