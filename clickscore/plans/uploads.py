"""Score multiple uploaded files independently in a single job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.functions.file_names import output_name
from clickscore.models import Classifier, Clusters
from clickscore.operators.admission import OUTPUT_KEY, get_latest_accepted
from clickscore.operators.features import with_calendar, with_cluster
from clickscore.operators.prediction import Scorer, with_routed_prediction
from clickscore.operators.validation import is_valid
from clickscore.schema import BASE_FEATURES, CLICKS_SCHEMA, CLUSTERED_FEATURES
from clickscore.settings import DEFAULT_CLASSIFIER
from clickscore.sources.click_csv import parse_lines
from clickscore.sources.csv_blocks import (
    read_file_blocks,
    file_key_columns,
    text_blocks,
)
from clickscore.sources.csv_files import list_files
from clickscore.sources.filesystem import FileSystem, escape_glob
from clickscore.sources.model_store import ModelSource
from clickscore.sources.outputs import write_named_predictions
from clickscore.sources.scratch import materialise


def file_profiles(blocks: DataFrame) -> DataFrame:
    """Return each file's distinct profiles, with their line counts in ``data_lines``.

    Invalid lines are counted in a row of null features, so every file appears in the result.
    """
    lines = with_calendar(parse_lines(blocks, CLICKS_SCHEMA))
    features = [
        F.when(is_valid(labelled=False), F.col(n)).alias(n) for n in BASE_FEATURES
    ]
    profiles = lines.groupBy(*file_key_columns(blocks), *features)
    return profiles.agg(F.count("line").alias("data_lines"))


def summarise_files(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count the data lines, profiles and positive predictions for each file."""
    return predictions.groupBy(*keys).agg(
        F.sum("data_lines").alias("data_lines"),
        F.count("result").alias("profiles"),
        F.count_if(F.col("result") == 1).alias("predicted"),
    )


def score_requests(
    requests: DataFrame, clusters: Clusters, models: Mapping[str, Classifier]
) -> DataFrame:
    """Score the ``file_profiles`` of each row's ``file_text`` with that row's ``model_type``."""
    profiles = with_cluster(file_profiles(text_blocks(requests)), clusters)
    return with_routed_prediction(profiles, models)


def score_uploads(uploads: DataFrame, store: ModelSource, output_dir: str) -> DataFrame:
    """Score the latest accepted upload for each file name and model, and write its output.

    Uploads that are rejected, or that request a model unavailable in the store, are skipped
    without failing the job. Returns all predictions with ``upload_id`` and ``output_name``.
    """
    models = store.load_classifiers(store.classifier_names())
    requests = get_latest_accepted(uploads, list(models)).drop("uploaded_at")
    predictions = score_requests(requests, store.load_clusters(), models)
    output_name_col = output_name(*map(F.col, OUTPUT_KEY)).alias("output_name")
    columns = ["upload_id", output_name_col, *CLUSTERED_FEATURES, "result"]
    predictions = materialise(predictions.select(*columns), "uploads")
    write_named_predictions(predictions.drop("upload_id"), output_dir)
    return predictions.where(F.col("result").isNotNull())


def read_landing_blocks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory's ``.csv`` files (case-insensitive) as blocks, even if hidden or empty."""
    files = list_files(spark, escape_glob(landing_dir))
    return read_file_blocks(
        spark, [file for file in files if file.name[-4:].lower() == ".csv"]
    )


def score_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    store: ModelSource,
    output_dir: str,
    model_type: str = DEFAULT_CLASSIFIER,
) -> DataFrame:
    """Score each ``.csv`` file in a directory to its own output and return a per-file summary."""
    landing_path, output_path = (
        FileSystem(spark).qualified(path) for path in (landing_dir, output_dir)
    )
    if f"{output_path}/".startswith(f"{landing_path}/"):
        raise ValueError(
            "outputs must lie outside the landing folder, or a rerun would read them"
        )
    scorer = Scorer.load(store, model_type)
    predictions = materialise(
        scorer.score(file_profiles(read_landing_blocks(spark, landing_path))), "landing"
    )
    output_name_col = output_name(F.col("file_name"), F.lit(model_type)).alias(
        "output_name"
    )
    write_named_predictions(
        predictions.select(output_name_col, *CLUSTERED_FEATURES, "result"), output_dir
    )
    return summarise_files(predictions, "file_name")
