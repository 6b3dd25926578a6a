"""Training jobs on the train_clicks table, each writing to its own model store."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscore.operators.metrics import mean_log_losses
from clickscore.operators.prediction import Scorer
from clickscore.plans import scoring, training
from clickscore.plans.training import TrainingOptions, TrainingRun
from clickscore.settings import CLASSIFIERS, KMEANS
from clickscore.sources.dataset import Dataset
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.model_store import ModelStore
from clickscore.sources.outputs import write_predictions
from clickscore.sources.scratch import new_scratch_path

HOLDOUT_COLUMNS = (
    "model_type",
    "examples",
    "positives",
    "valid_rows",
    "correct_rows",
    "accuracy",
)


@dataclass(frozen=True)
class Workspace:
    """A scratch directory holding a model store and training reports."""

    folder: str
    store: ModelStore

    @classmethod
    def empty(cls, spark: SparkSession) -> "Workspace":
        scratch_dir = new_scratch_path(spark, "training")
        return cls(scratch_dir, ModelStore(spark, f"{scratch_dir}/models"))

    @classmethod
    def with_deployed_clusters(cls, dataset: Dataset) -> "Workspace":
        """Create a workspace with a copy of the batch store's KMeans model.

        Classifiers trained here can therefore replace those in the batch store individually.
        """
        workspace = cls.empty(dataset.spark)
        workspace.store.copy_from(dataset.store(), [KMEANS])
        return workspace

    @property
    def report_dir(self) -> str:
        return f"{self.folder}/reports"

    def train(self, clicks: DataFrame, options: TrainingOptions) -> TrainingRun:
        return training.train_models(clicks, self.store, self.report_dir, options)


def saved_weights(store: ModelStore, model_type: str, run: TrainingRun) -> DataFrame:
    """Return a saved linear model's weight per feature, with the training example count."""
    model = store.load_classifier(model_type)
    weights = zip(model.features, model.weights, strict=True)
    rows = ((feature, weight, run.training.size) for feature, weight in weights)
    return create_small_dataframe(
        store.spark, rows, "feature string, weight double, examples bigint"
    )


def saved_logistic_summary(store: ModelStore, run: TrainingRun) -> DataFrame:
    """Return the saved LRlbfgs weights, log loss over all examples and holdout accuracy."""
    [loss] = mean_log_losses(run.training.rows, [store.load_classifier("LRlbfgs")])
    metric_cols = {
        "log_loss": F.lit(loss),
        "accuracy": F.lit(run.report.first().mean_accuracy),
    }
    return saved_weights(store, "LRlbfgs", run).withColumns(metric_cols)


def _train(
    spark: SparkSession, data_dir: str, model_types: Iterable[str], **options
) -> tuple[ModelStore, TrainingRun]:
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.with_deployed_clusters(dataset)
    run = workspace.train(
        dataset.train_clicks, TrainingOptions(tuple(model_types), **options)
    )
    return workspace.store, run


def _train_trees(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    store, run = _train(spark, data_dir, [model_type])
    num_trees = F.lit(store.load_classifier(model_type).num_trees)
    return run.report.select(*HOLDOUT_COLUMNS, num_trees.alias("saved_trees"))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the random forest; return holdout accuracy and tree count."""
    return _train_trees(spark, data_dir, "RF")


def train_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the boosted trees; return holdout accuracy and tree count."""
    return _train_trees(spark, data_dir, "GBDT")


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the support vector machine; return the saved weights."""
    store, run = _train(spark, data_dir, ["SVM"])
    return saved_weights(store, "SVM", run)


def train_descent_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the SGD logistic regression; return the saved weights."""
    store, run = _train(spark, data_dir, ["LRsgd"])
    return saved_weights(store, "LRsgd", run)


def train_unclustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 20 boosted trees without the cluster feature; return the stored report."""
    options = TrainingOptions(
        ["GBDT"], clustering=False, overrides={"GBDT": {"numIterations": 20}}
    )
    run = Workspace.empty(spark).train(Dataset(spark, data_dir).train_clicks, options)
    return run.report.drop("positives", "train_rows", "correct_rows")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all five classifiers, and rank them by accuracy on the same 20% holdout."""
    _, run = _train(spark, data_dir, CLASSIFIERS)
    rank = F.rank().over(Window.orderBy(F.desc("accuracy"))).alias("accuracy_rank")
    return run.report.select("model_type", "examples", "valid_rows", "accuracy", rank)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation on the default classifier; return per-fold and mean accuracy."""
    _, run = _train(spark, data_dir, ["LRlbfgs"], save=False, max_folds=5)
    return run.report.drop("model_type", "positives", "params", "kmeans_params")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted run in a copy of its store, keeping the models already saved."""
    dataset = Dataset(spark, data_dir)
    store = Workspace.empty(spark).store.copy_from(dataset.store("stopped"))
    options = TrainingOptions(["RF", "GBDT", "LRlbfgs"])
    return training.resume_training(dataset.train_clicks, store, options)


def train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default models into an empty store, reload them and score the new clicks."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.empty(spark)
    workspace.train(dataset.train_clicks, TrainingOptions())
    predictions_df = scoring.score_profiles(
        dataset.score_clicks, Scorer.load(workspace.store)
    )
    return write_predictions(predictions_df, f"{workspace.folder}/predictions")
