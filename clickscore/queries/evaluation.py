"""Queries that evaluate the published models on the labelled clicks."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from clickscore.concurrency import map_concurrently
from clickscore.operators import metrics
from clickscore.operators.prediction import Scorer
from clickscore.plans import evaluation, inventory
from clickscore.sources.dataset import Dataset
from clickscore.sources.model_store import ModelStore
from clickscore.sources.model_tables import PublishedStore
from clickscore.sources.scratch import new_scratch_path


def mark_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each example with the default classifier and flag whether the prediction is correct."""
    data = Dataset(spark, data_dir)
    return evaluation.evaluate_examples(data.train_clicks, Scorer.load(data.store()))


def count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the default classifier's correct and incorrect predictions."""
    return metrics.count_outcomes(mark_correct(spark, data_dir))


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's outcome counts and accuracy against an all-negative baseline."""
    data = Dataset(spark, data_dir)
    return evaluation.measure_accuracy(data.train_clicks, data.store())


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC AUC, which class imbalance (rare installs) does not inflate."""
    data = Dataset(spark, data_dir)
    return evaluation.measure_auc(data.train_clicks, data.store())


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's accuracy and its standard error from a 10% random sample."""
    data = Dataset(spark, data_dir)
    return evaluation.estimate_accuracy(data.train_clicks, data.store())


def vote_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's precision, recall and accuracy at each vote threshold."""
    data = Dataset(spark, data_dir)
    return evaluation.vote_threshold_curve(data.train_clicks, data.store())


def forest_leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples in each random forest leaf to find unused and inaccurate branches."""
    data = Dataset(spark, data_dir)
    return evaluation.leaf_coverage(data.train_clicks, data.store())


def boosting_staged_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the GBDT model after each boosting round to help choose the number of trees."""
    data = Dataset(spark, data_dir)
    return evaluation.staged_accuracy(data.train_clicks, data.store())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the GBDT model's accuracy when each feature is permuted."""
    data = Dataset(spark, data_dir)
    return evaluation.permutation_importance(
        data.train_clicks, Scorer.load(data.store(), "GBDT")
    )


def import_model_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every published model to a store directory, then reload and describe it."""
    stores_dir = new_scratch_path(spark, "stores")
    published_stores = Dataset(spark, data_dir).stores()

    def copy_store(source: PublishedStore) -> tuple[str, ModelStore]:
        store = ModelStore(
            spark, f"{stores_dir}/{quote(source.store_name, safe='')}-store"
        )
        return source.store_name, store.copy_from(source)

    return inventory.describe_models(
        spark, dict(map_concurrently(spark, copy_store, published_stores))
    )
