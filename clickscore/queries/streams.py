"""Streaming jobs that process a table's available files and then stop."""

from pyspark.sql import DataFrame, SparkSession

from clickscore.operators.prediction import Scorer
from clickscore.schema import SCORE_CLICKS_SCHEMA, TRAIN_CLICKS_SCHEMA, UPLOADS_SCHEMA
from clickscore.sources.dataset import WEB_STORE, Dataset
from clickscore.sources.scratch import new_scratch_path
from clickscore.streaming import monitoring, profiles, uploads


def stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile with the random forest when its first click arrives."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "profile-stream")
    profiles.score_new_profiles(
        dataset.stream("score_clicks", SCORE_CLICKS_SCHEMA),
        Scorer.load(dataset.store(), "RF"),
        f"{scratch_dir}/predictions",
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return profiles.read_scored_profiles(spark, f"{scratch_dir}/predictions")


def stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest result per file name and model as uploads arrive."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "upload-stream")
    results_table = uploads.get_upload_results_table(spark, f"{scratch_dir}/results")
    uploads.track_upload_results(
        dataset.stream("uploads", UPLOADS_SCHEMA),
        dataset.store(WEB_STORE),
        results_table,
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return results_table.read().drop("uploaded_at")


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default classifier's hourly accuracy, updating it for late-arriving clicks."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "accuracy-stream")
    hourly_metrics = monitoring.HourlyMetrics(spark, f"{scratch_dir}/hours")
    monitoring.monitor_accuracy(
        dataset.stream("train_clicks", TRAIN_CLICKS_SCHEMA),
        Scorer.load(dataset.store()),
        hourly_metrics,
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return hourly_metrics.read()
