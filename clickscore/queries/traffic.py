"""Traffic reports for fraud analysis and model deployment."""

from pyspark.sql import DataFrame, SparkSession

from clickscore.operators.prediction import Scorer
from clickscore.plans import traffic
from clickscore.sources.dataset import WEB_STORE, Dataset


def predicted_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (weekday, hour) slots by the number of profiles predicted to lead to an install."""
    dataset = Dataset(spark, data_dir)
    return traffic.rank_slots(dataset.score_clicks, Scorer.load(dataset.store()))


def channel_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical and predicted attribution rates per channel to find low-quality traffic."""
    dataset = Dataset(spark, data_dir)
    scorer = Scorer.load(dataset.store(), "GBDT")
    return traffic.compare_channels(dataset.train_clicks, dataset.score_clicks, scorer)


def top_unattributed_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 IP addresses with the most new clicks predicted to be unattributed."""
    dataset = Dataset(spark, data_dir)
    scorer = Scorer.load(dataset.store())
    return traffic.top_unattributed_addresses(
        dataset.train_clicks, dataset.score_clicks, scorer
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles seen with both labels, where any classifier misclassifies one example."""
    return traffic.conflicting_labels(Dataset(spark, data_dir).train_clicks)


def unseen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the new traffic has codes absent from the training data."""
    dataset = Dataset(spark, data_dir)
    return traffic.unseen_codes(dataset.train_clicks, dataset.score_clicks)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise classifier agreement on the new profiles."""
    dataset = Dataset(spark, data_dir)
    return traffic.model_agreement(dataset.score_clicks, dataset.store())


def store_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions that would change if the batch store's models replaced the web store's."""
    dataset = Dataset(spark, data_dir)
    changes_df = traffic.prediction_changes(
        dataset.score_clicks, dataset.store(WEB_STORE), dataset.store()
    )
    return changes_df.withColumnsRenamed(
        {"old_result": "web_result", "new_result": "batch_result"}
    )
