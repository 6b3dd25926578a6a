"""Load models published as four flat tables shared by any number of named stores."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickscore.models import Clusters, LinearModel, Model, TreeEnsemble
from clickscore.schema import CLUSTERED_FEATURES, TREE_NODES_SCHEMA
from clickscore.settings import KMEANS, LINEAR_MODELS
from clickscore.sources.model_store import ModelSource

_TABLE_SCHEMAS = {
    "saved_models": "model_type string, num_features int",
    "model_centres": "cluster_no int, centre_weekday double, centre_hour double",
    "model_weights": "model_type string, weights array<double>",
    "model_nodes": (
        "model_type string, tree_no int, tree_weight double, node_no int, feature_no int, "
        "threshold double, left_no int, right_no int, leaf_value double"
    ),
}


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = f"store_name string, {_TABLE_SCHEMAS[table]}"
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


class PublishedStore(ModelSource):
    """A store backed by its rows in saved_models, model_centres, model_weights and model_nodes.

    Only small, bounded results are collected to the driver: one row per model or cluster centre.
    Tree nodes are counted but stay distributed.
    """

    def __init__(self, spark: SparkSession, folder: str, store_name: str):
        self.spark = spark
        self.folder = folder
        self.store_name = store_name

    @classmethod
    def all_in(cls, spark: SparkSession, folder: str) -> list["PublishedStore"]:
        names_df = (
            _read_table(spark, folder, "saved_models").select("store_name").distinct()
        )
        return [cls(spark, folder, name) for (name,) in sorted(names_df.collect())]

    def __str__(self) -> str:
        return f"published store {self.store_name!r}"

    def _rows(self, table: str) -> DataFrame:
        df = _read_table(self.spark, self.folder, table)
        return df.where(F.col("store_name") == self.store_name).drop("store_name")

    @cached_property
    def _feature_counts(self) -> dict[str, int]:
        return dict(self._rows("saved_models").collect())

    @cached_property
    def _centres(self) -> tuple[tuple[float, float], ...]:
        rows = sorted(self._rows("model_centres").collect())
        return tuple((row.centre_weekday, row.centre_hour) for row in rows)

    @cached_property
    def _weights(self) -> dict[str, list[float]]:
        return dict(self._rows("model_weights").collect())

    @cached_property
    def _tree_sizes(self) -> dict[str, Row]:
        counts = self._rows("model_nodes").groupBy("model_type")
        counts = counts.agg(
            (F.max("tree_no") + 1).alias("trees"), F.count("*").alias("nodes")
        )
        return {row.model_type: row for row in counts.collect()}

    def feature_counts(self) -> dict[str, int]:
        return dict(self._feature_counts)

    def load(self, name: str) -> Model:
        if name not in self._feature_counts:
            raise self._not_found(name)
        if name == KMEANS:
            return Clusters(self._centres)
        features = CLUSTERED_FEATURES[: self._feature_counts[name]]
        if name in LINEAR_MODELS:
            return LinearModel(name, features, tuple(self._weights[name]))
        nodes = (
            self._rows("model_nodes")
            .where(F.col("model_type") == name)
            .withColumn("left_categories", F.lit(0).cast("bigint"))
            .select(*TREE_NODES_SCHEMA.names)
        )
        counts = self._tree_sizes[name]
        return TreeEnsemble(name, features, nodes, counts.trees, counts.nodes)
