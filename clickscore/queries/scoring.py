"""Queries that score the score_clicks and uploads tables with the published models."""

from pyspark.sql import DataFrame, SparkSession

from clickscore.operators.admission import admission_decisions
from clickscore.operators.prediction import Scorer
from clickscore.plans import scoring, uploads
from clickscore.sources.dataset import WEB_STORE, Dataset
from clickscore.sources.outputs import write_predictions
from clickscore.sources.scratch import new_scratch_path

RESULT_COLUMNS = {
    "RF": "result_rf",
    "GBDT": "result_gbdt",
    "LRsgd": "result_lr_sgd",
    "LRlbfgs": "result_lr_lbfgs",
    "SVM": "result_svm",
}


def _score_profiles(data: Dataset, scorer: Scorer) -> DataFrame:
    predictions = scoring.score_profiles(data.score_clicks, scorer)
    return write_predictions(predictions, new_scratch_path(data.spark, "predictions"))


def score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile by majority vote of the batch store's random forest."""
    data = Dataset(spark, data_dir)
    return _score_profiles(data, Scorer.load(data.store(), "RF"))


def score_with_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile with the batch store's GBDT model."""
    data = Dataset(spark, data_dir)
    return _score_profiles(data, Scorer.load(data.store(), "GBDT"))


def score_unclustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile with the SVM that was saved without the cluster feature."""
    data = Dataset(spark, data_dir)
    return _score_profiles(
        data, Scorer.load(data.store("plain"), "SVM", clustering=False)
    )


def score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile with all five classifiers, returning one prediction column per model."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    predictions = scoring.score_with_classifiers(
        data.score_clicks, data.store(), output_dir
    )
    return predictions.withColumnsRenamed(RESULT_COLUMNS)


def score_each_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every click with the random forest, preserving its click ID."""
    data = Dataset(spark, data_dir)
    predictions = scoring.score_each_click(
        data.score_clicks, Scorer.load(data.store(), "RF")
    )
    return write_predictions(predictions, new_scratch_path(spark, "predictions"))


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest accepted uploads, each with its requested model from the web store."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    return uploads.score_uploads(data.uploads, data.store(WEB_STORE), output_dir)


def admit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status and the later upload that supersedes it, if any."""
    return admission_decisions(Dataset(spark, data_dir).uploads)
