"""Clustering queries over the labelled clicks."""

from pyspark.sql import DataFrame, SparkSession

from clickscore.plans import clustering
from clickscore.sources.dataset import Dataset
from clickscore.sources.model_store import ModelStore
from clickscore.sources.scratch import new_scratch_path


def fit_slot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a KMeans model on weekday and hour; return each slot's cluster and centre."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    return clustering.cluster_slots(Dataset(spark, data_dir).train_clicks, store)


def refresh_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the deployed centres on the current clicks and report how far each would shift."""
    data = Dataset(spark, data_dir)
    return clustering.refresh_centres(data.train_clicks, data.store().load_clusters())


def cluster_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the traffic into five segments by app, device, OS and channel code."""
    clicks = Dataset(spark, data_dir).train_clicks
    return clustering.cluster_columns(clicks, ["app", "device", "os", "channel"])


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the slots for k from 2 to 8 and report the cost for each k."""
    return clustering.compare_cluster_counts(Dataset(spark, data_dir).train_clicks)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each deployed cluster's traffic, attribution rate and within-cluster cost."""
    data = Dataset(spark, data_dir)
    return clustering.describe_clusters(data.train_clicks, data.store().load_clusters())
