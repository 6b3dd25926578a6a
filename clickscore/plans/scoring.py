"""Batch scoring of new clicks with saved models.

A ``result`` of 1 predicts that the click leads to an install.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.concurrency import map_concurrently
from clickscore.operators.features import distinct_profiles, with_calendar, with_cluster
from clickscore.operators.prediction import Scorer, with_predictions
from clickscore.operators.validation import (
    InvalidClicksError,
    enforce_schema,
    is_valid,
    filter_valid_clicks,
)
from clickscore.schema import CLICK_COLUMNS, SCORE_CLICKS_SCHEMA, feature_names
from clickscore.settings import CLASSIFIERS, DEFAULT_CLASSIFIER
from clickscore.sources.click_csv import parse_lines
from clickscore.sources.csv_blocks import read_file_blocks
from clickscore.sources.csv_files import Paths, list_files
from clickscore.sources.model_store import ModelSource
from clickscore.sources.outputs import write_predictions
from clickscore.sources.scratch import ScratchTable, materialise


def score_profiles(
    clicks: DataFrame, scorer: Scorer, strict: bool = False
) -> DataFrame:
    """Return one prediction per distinct profile of the valid clicks."""
    return scorer.score(distinct_profiles(clicks, strict))


def score_each_click(clicks: DataFrame, scorer: Scorer) -> DataFrame:
    """Return every input row with its ``result``, which is null if a feature is missing."""
    scored = scorer.score(with_calendar(enforce_schema(clicks, labelled=False)))
    return scored.select(*clicks.columns, "result")


def score_files(
    spark: SparkSession,
    paths: Paths,
    store: ModelSource,
    output_dir: str,
    model_type: str = DEFAULT_CLASSIFIER,
    *,
    clustering: bool = True,
    keep_ids: bool = False,
    strict: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Score CSV files and overwrite the CSV output. Both input and output have header rows.

    Writes one row per profile or, with ``keep_ids``, one per click. Raises ``InvalidClicksError``
    and leaves the existing output intact if a header lacks a feature or no line can be scored.
    For ``lenient``, see ``read_clicks``.
    """
    scorer = Scorer.load(store, model_type, clustering)
    blocks = read_file_blocks(spark, list_files(spark, paths), strip_mark=lenient)
    parsed = parse_lines(blocks, SCORE_CLICKS_SCHEMA, lenient).select(
        "file_name",
        "header",
        F.col("line").isNotNull().alias("is_data"),
        *SCORE_CLICKS_SCHEMA.names,
    )
    missing_columns = (
        F.when(~F.array_contains("header", name), name) for name in CLICK_COLUMNS
    )
    header_checks = {
        "has_header": F.size("header") > 0,
        "lacks": F.coalesce(*missing_columns),
    }
    with ScratchTable(
        parsed.withColumns(header_checks).drop("header"), "clicks"
    ) as lines:
        _check_scorable(lines)
        clicks = lines.where("is_data").select(*SCORE_CLICKS_SCHEMA.names)
        if keep_ids:
            clicks_to_score = (
                filter_valid_clicks(clicks, labelled=False, strict=True)
                if strict
                else clicks
            )
            return write_predictions(
                score_each_click(clicks_to_score, scorer), output_dir
            )
        return write_predictions(score_profiles(clicks, scorer, strict), output_dir)


def _check_scorable(lines: DataFrame) -> None:
    header_error = F.min(
        F.when(F.col("lacks").isNotNull(), F.struct("file_name", "lacks"))
    )
    aggregations = (
        header_error,
        F.count("*"),
        F.count_if("is_data"),
        F.count_if(is_valid(labelled=False)),
    )
    header_error, num_rows, num_data_lines, num_valid = (
        lines.where("has_header").agg(*aggregations).first()
    )
    if header_error:
        raise InvalidClicksError(
            f"{header_error.file_name} has no column {header_error.lacks!r}"
        )
    if not num_rows:
        raise InvalidClicksError("no file of the input has a header")
    if num_data_lines and not num_valid:
        raise InvalidClicksError(
            f"none of the {num_data_lines} data lines is a valid click"
        )


def score_with_classifiers(
    clicks: DataFrame,
    store: ModelSource,
    output_dir: str,
    model_types: Sequence[str] = CLASSIFIERS,
    *,
    clustering: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Score the profiles once with several classifiers, and write ``output_dir/<model type>``.

    Returns the profiles with one prediction column per model, named after its model type.
    """
    models = store.load_classifiers(model_types, clustering)
    clusters = store.load_clusters() if clustering else None
    profiles = with_cluster(distinct_profiles(clicks, strict), clusters)
    scored = materialise(with_predictions(profiles, models), "predictions")

    def write_model_predictions(model_type: str) -> None:
        predictions = scored.select(
            *feature_names(clustering), scored[model_type].alias("result")
        )
        write_predictions(predictions, f"{output_dir}/{model_type}")

    map_concurrently(store.spark, write_model_predictions, models)
    return scored
