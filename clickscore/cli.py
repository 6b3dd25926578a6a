"""Command-line interface. Run with ``python -m clickscore <job> ...`` or ``spark-submit``."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickscore.plans.evaluation import measure_accuracy, measure_auc
from clickscore.plans.ingestion import ExampleCounts, quarantine_lines
from clickscore.plans.inventory import describe_models
from clickscore.plans.scoring import score_files
from clickscore.plans.training import TrainingOptions, resume_training, train_from_files
from clickscore.plans.uploads import score_landing_folder
from clickscore.schema import TRAIN_CLICKS_SCHEMA
from clickscore.settings import CLASSIFIERS, DEFAULT_CLASSIFIER
from clickscore.sources.click_csv import read_clicks
from clickscore.sources.csv_blocks import read_file_blocks
from clickscore.sources.csv_files import list_files
from clickscore.sources.mllib_models import MllibStore
from clickscore.sources.model_store import ModelStore
from clickscore.sources.model_tables import PublishedStore
from clickscore.sources.scratch import scratch_space
from clickscore.streaming.shards import get_example_table, watch_shards

_MAX_DISPLAY_ROWS = 50
_METRICS = {"accuracy": measure_accuracy, "auc": measure_auc}


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = _build_training_options(
        args, save=args.save, overwrite=args.overwrite, max_folds=args.max_folds
    )
    store = ModelStore(spark, args.store)
    run = train_from_files(
        spark, args.files, store, args.reports, options, lenient=args.lenient
    )
    return run.report.drop("params", "kmeans_params")


def _resume_training(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = _build_training_options(args)
    store = ModelStore(spark, args.store)
    clicks = read_clicks(spark, args.files, TRAIN_CLICKS_SCHEMA, args.lenient)
    return resume_training(clicks, store, options)


def _build_training_options(args: argparse.Namespace, **kwargs) -> TrainingOptions:
    return TrainingOptions(
        model_types=args.model or [DEFAULT_CLASSIFIER],
        clustering=args.clustering,
        overrides=args.settings,
        strict=args.strict,
        **kwargs,
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    predictions = score_files(
        spark,
        args.files,
        ModelStore(spark, args.store),
        args.output,
        args.model,
        clustering=args.clustering,
        keep_ids=args.keep_ids,
        strict=args.strict,
        lenient=args.lenient,
    )
    return predictions.groupBy("result").count()


def _score_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = ModelStore(spark, args.store)
    return score_landing_folder(spark, args.folder, store, args.output, args.model)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    clicks = read_clicks(spark, args.files, TRAIN_CLICKS_SCHEMA, args.lenient)
    return _METRICS[args.measure](clicks, ModelStore(spark, args.store))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    blocks = read_file_blocks(spark, list_files(spark, args.files), numbered=True)
    quarantined = quarantine_lines(blocks, args.clicks, args.quarantine)
    return quarantined.groupBy("column_name", "reason").count()


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    counts = ExampleCounts(spark, args.table)
    counts.merge_folder(args.folder)
    return counts.read().groupBy("change_type").count()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    examples = get_example_table(spark, args.table)
    watch_shards(
        spark, args.folder, examples, args.checkpoint, args.interval
    ).awaitTermination()
    return examples.read().groupBy("is_attributed").count()


def _import_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.name:
        source = PublishedStore(spark, args.folder, args.name)
    else:
        source = MllibStore(spark, args.folder)
    ModelStore(spark, args.store).copy_from(source)
    return _list_models(spark, args)


def _list_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return describe_models(spark, {args.store: ModelStore(spark, args.store)}).drop(
        "store_name"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickscore", description="Predict installs from clicks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, run: Callable, summary: str, store: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run)
        if store:
            command.add_argument(
                "--store", required=True, help="the model store's folder"
            )
        return command

    train = add_job(
        "train", _train, "validate classifiers on labelled CSV files and save them"
    )
    train.add_argument(
        "--reports", required=True, help="the folder for validation reports"
    )
    train.add_argument(
        "--max-folds", type=int, default=1, help="how many of 5 folds to validate"
    )
    train.add_argument(
        "--no-save", dest="save", action="store_false", help="only validate"
    )
    train.add_argument(
        "--overwrite", action="store_true", help="replace saved classifiers"
    )

    resume = add_job(
        "resume", _resume_training, "train only the classifiers that the store lacks"
    )

    score = add_job("score", _score, "score CSV files with a saved classifier")
    score.add_argument(
        "--keep-ids", action="store_true", help="a row per click, not per profile"
    )

    score_folder = add_job(
        "score-folder", _score_folder, "score each CSV file of a folder separately"
    )

    evaluate = add_job(
        "evaluate", _evaluate, "measure the saved classifiers on labelled CSV files"
    )
    evaluate.add_argument("--measure", choices=_METRICS, default="accuracy")

    quarantine = add_job(
        "quarantine", _quarantine, "set aside unusable training lines", store=False
    )
    quarantine.add_argument(
        "--clicks", required=True, help="the table for usable lines"
    )
    quarantine.add_argument(
        "--quarantine", required=True, help="the table for the others"
    )

    merge = add_job(
        "merge", _merge, "add a folder's new files to the example counts", store=False
    )

    watch = add_job(
        "watch", _watch, "stream a folder's files into distinct examples", store=False
    )
    watch.add_argument("--checkpoint", required=True, help="the folder to resume from")
    watch.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )

    import_models = add_job(
        "import-models", _import_models, "copy models from elsewhere into a store"
    )
    import_models.add_argument(
        "folder", help="models saved by pyspark.mllib, or the four model tables"
    )
    import_models.add_argument(
        "name", nargs="?", help="with model tables, the store_name to copy"
    )

    add_job("models", _list_models, "describe the models in a store")

    for command in (train, resume, score, evaluate, quarantine):
        command.add_argument(
            "files", nargs="+", help="headered CSV files, folders or patterns"
        )
    for command in (train, resume, score, evaluate):
        command.add_argument(
            "--lenient",
            action="store_true",
            help="accept ISO times, padding and byte-order marks",
        )
    for command in (score_folder, merge, watch):
        command.add_argument("folder", help="a folder of headered CSV files")
    for command in (merge, watch):
        command.add_argument(
            "--table", required=True, help="the folder of the table to update"
        )
    for command in (train, resume, score):
        command.add_argument("--no-clustering", dest="clustering", action="store_false")
        command.add_argument(
            "--strict", action="store_true", help="stop on any invalid click"
        )
    for command in (train, resume):
        command.add_argument(
            "--model", action="append", choices=CLASSIFIERS, help="repeatable"
        )
        command.add_argument(
            "--settings", type=json.loads, help='such as {"RF": {"numTrees": 50}}'
        )
    for command in (score, score_folder):
        command.add_argument("--model", choices=CLASSIFIERS, default=DEFAULT_CLASSIFIER)
        command.add_argument(
            "--output", required=True, help="the folder for predictions"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the Spark session configured by the launcher, and print its summary."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("clickscore").getOrCreate()
    with scratch_space():
        args.run(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)
