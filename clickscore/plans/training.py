"""Training job that fits models on clicks, saves them and writes validation reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.concurrency import map_concurrently
from clickscore.fitting.descent import DESCENT_MODELS
from clickscore.fitting.kmeans import fit_kmeans, to_weighted_points
from clickscore.fitting.passes import FitSpec
from clickscore.fitting.training_set import TrainingSet, ValidationResult
from clickscore.models import Clusters
from clickscore.operators.features import distinct_examples
from clickscore.operators.folds import FOLDS, SEED
from clickscore.operators.metrics import accuracy, aggregate_to_rows
from clickscore.operators.prediction import with_predictions
from clickscore.schema import TRAIN_CLICKS_SCHEMA
from clickscore.settings import DEFAULT_CLASSIFIER, KMEANS, Settings, check_classifier
from clickscore.sources.click_csv import read_clicks
from clickscore.sources.csv_files import Paths
from clickscore.sources.filesystem import escape_glob
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.model_store import ModelStore
from clickscore.sources.outputs import safe_overwrite_writer
from clickscore.sources.scratch import scratch_space

# One row per validated fold. kmeans_params is null when clustering is disabled.
REPORT_SCHEMA = (
    "model_type string, fold int, examples bigint, positives bigint, train_rows bigint, "
    "valid_rows bigint, correct_rows bigint, accuracy double, mean_accuracy double, "
    "params string, kmeans_params string"
)


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration, validated on construction so that invalid options fail fast.

    ``overrides`` maps a model name to its hyperparameter overrides. Only the first
    ``max_folds`` of the ``folds`` are validated, so the default is an 80/20 holdout. A saved
    model is kept unless ``overwrite`` is set. With ``strict``, an invalid click raises an error
    instead of being dropped.
    """

    model_types: Sequence[str] = (DEFAULT_CLASSIFIER,)
    clustering: bool = True
    save: bool = True
    overwrite: bool = False
    overrides: Mapping[str, Mapping[str, Any]] | None = None
    folds: int = FOLDS
    max_folds: int = 1
    seed: int = SEED
    strict: bool = False

    def __post_init__(self) -> None:
        if not self.model_types or len(set(self.model_types)) < len(self.model_types):
            raise ValueError("model_types must list one or more classifiers, each once")
        for model_type in self.model_types:
            check_classifier(model_type)
        for name in self.overrides or {}:
            self.settings(name)
        if not 1 <= self.max_folds <= self.folds:
            raise ValueError(
                f"max_folds must be from 1 to {self.folds}, not {self.max_folds}"
            )

    def settings(self, name: str) -> Settings:
        return Settings(name, (self.overrides or {}).get(name, {}))


@dataclass(frozen=True)
class TrainingRun:
    """The training set and saved validation reports of a run."""

    training: TrainingSet
    report: DataFrame


def train_from_files(
    spark: SparkSession,
    paths: Paths,
    store: ModelStore,
    report_dir: str,
    options: TrainingOptions = TrainingOptions(),
    *,
    lenient: bool = False,
) -> TrainingRun:
    """Run the training job on one or more CSV files with headers, or directories of them."""
    clicks = read_clicks(spark, paths, TRAIN_CLICKS_SCHEMA, lenient)
    return train_models(clicks, store, report_dir, options)


def train_models(
    clicks: DataFrame,
    store: ModelStore,
    report_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingRun:
    """Validate each classifier, refit it on all examples, save it and write its report.

    All classifiers use the same training set and folds. Each is saved as soon as it finishes
    training, so completed models are not lost if the run is interrupted.
    """
    training_set, clusters = _prepare_training_set(clicks, store, options)

    @scratch_space()
    def train_group(model_types: Sequence[str]) -> None:
        settings = [options.settings(name) for name in model_types]
        cv_specs = [
            FitSpec(s, f, options.clustering)
            for s in settings
            for f in range(options.max_folds)
        ]
        refit_settings = [
            s for s in settings if options.overwrite or s.model_type not in store
        ]
        refit_specs = [
            FitSpec(s, None, options.clustering) for s in refit_settings if options.save
        ]
        models = training_set.fit(cv_specs + refit_specs)
        results = training_set.measure(cv_specs, models[: len(cv_specs)])
        for model in models[len(cv_specs) :]:
            store.save(model, options.overwrite)
        for name in model_types:
            model_results = [
                result for result in results if result.model.model_type == name
            ]
            write_report(
                validation_report(training_set, model_results, clusters),
                report_dir,
                name,
            )

    map_concurrently(
        store.spark, train_group, _group_models_for_training(options.model_types)
    )
    return TrainingRun(
        training_set, read_reports(store.spark, report_dir, options.model_types)
    )


def resume_training(
    clicks: DataFrame, store: ModelStore, options: TrainingOptions = TrainingOptions()
) -> DataFrame:
    """Fit and save only the requested classifiers that are missing from the store.

    Returns each requested model's ``action`` (``kept`` or ``trained``) and the saved model's
    accuracy on all examples.
    """
    existing_types = [name for name in options.model_types if name in store]
    store.load_classifiers(existing_types, options.clustering)
    training_set, _ = _prepare_training_set(clicks, store, options)

    @scratch_space()
    def train_group(model_types: Sequence[str]) -> None:
        specs = [
            FitSpec(options.settings(name), None, options.clustering)
            for name in model_types
        ]
        for model in training_set.fit(specs):
            store.save(model)

    missing_types = [name for name in options.model_types if name not in existing_types]
    map_concurrently(
        store.spark, train_group, _group_models_for_training(missing_types)
    )
    models = store.load_classifiers(options.model_types, options.clustering)
    return aggregate_to_rows(
        with_predictions(training_set.rows, models),
        (
            {
                "model_type": F.lit(name),
                "action": F.lit("kept" if name in existing_types else "trained"),
                "examples": F.count("*"),
                "accuracy": accuracy(name),
            }
            for name in models
        ),
    )


def load_or_fit_clusters(
    slots: DataFrame, store: ModelStore, settings: Settings | None = None
) -> Clusters:
    """Load the KMeans model, first fitting it on the weighted slots and saving it if missing.

    An existing model is never overwritten here because saved classifiers depend on its cluster IDs.
    """
    if KMEANS not in store:
        store.save(fit_kmeans(slots, settings))
    return store.load_clusters()


def validation_report(
    training_set: TrainingSet,
    results: Sequence[ValidationResult],
    clusters: Clusters | None,
) -> DataFrame:
    """Build one model's per-fold report (``REPORT_SCHEMA``), with the unweighted mean accuracy.

    KMeans settings come from the saved model; for imported centres, only k is known.
    """
    mean_accuracy = fmean(result.accuracy for result in results)
    kmeans_params = clusters and clusters.settings_json()
    rows = [
        (
            result.model.model_type,
            result.fit.held_out,
            training_set.size,
            training_set.positives,
            training_set.size - result.valid_rows,
            result.valid_rows,
            result.correct_rows,
            result.accuracy,
            mean_accuracy,
            result.model.settings.to_json(),
            kmeans_params,
        )
        for result in results
    ]
    return create_small_dataframe(training_set.rows.sparkSession, rows, REPORT_SCHEMA)


def write_report(report: DataFrame, report_dir: str, name: str) -> None:
    """Write a small report as JSON Lines, overwriting any report with the same name."""
    path = f"{report_dir}/{name}"
    safe_overwrite_writer(report.coalesce(1), path).json(path)


def read_reports(
    spark: SparkSession, report_dir: str, names: Sequence[str]
) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(
        [escape_glob(f"{report_dir}/{name}") for name in names]
    )


def _prepare_training_set(
    clicks: DataFrame, store: ModelStore, options: TrainingOptions
) -> tuple[TrainingSet, Clusters | None]:
    examples = distinct_examples(clicks, options.strict)
    training_set = TrainingSet.of(examples, options.folds, options.seed)
    if not options.clustering:
        return training_set, None
    clusters = load_or_fit_clusters(
        to_weighted_points(training_set.rows), store, options.settings(KMEANS)
    )
    return training_set.clustered(clusters), clusters


def _group_models_for_training(model_types: Sequence[str]) -> list[list[str]]:
    """Group the gradient-descent models together and put each other model in its own group."""
    groups = [[name] for name in model_types if name not in DESCENT_MODELS]
    descent_group = [name for name in model_types if name in DESCENT_MODELS]
    return [*groups, descent_group] if descent_group else groups
