"""Validate upload requests for scoring and select the latest accepted upload per output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions import csv_text
from clickscore.functions.file_names import has_csv_extension, output_name
from clickscore.operators.skew import lookup_join
from clickscore.schema import CLICK_COLUMNS
from clickscore.settings import CLASSIFIERS
from clickscore.sources.scratch import materialise

ACCEPTED = "accepted"
OUTPUT_KEY = ("file_name", "model_type")


def recency_key() -> Column:
    """Return the sort key whose maximum identifies the latest accepted upload for an output."""
    return F.struct("uploaded_at", "upload_id")


def with_status(
    uploads: DataFrame, model_types: Sequence[str] = CLASSIFIERS
) -> DataFrame:
    """Add ``status``: the first rejection reason, or ``accepted``. Inputs are not normalised."""
    file_name = F.col("file_name")
    file_text = F.col("file_text")
    missing_columns = F.array_except(
        F.lit(list(CLICK_COLUMNS)), csv_text.column_names(F.col("header"))
    )
    status = (
        F.when(file_name.isNull() | file_text.isNull(), "no_file")
        .when(file_name == "", "no_name")
        .when(~has_csv_extension(file_name), "bad_extension")
        .when(
            ~F.col("model_type").isin(list(model_types)).eqNullSafe(True),
            "unknown_model",
        )
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    with_header = uploads.withColumn("header", csv_text.header_line(file_text))
    return with_header.withColumn("status", status).drop("header")


def get_latest_accepted(
    uploads: DataFrame, model_types: Sequence[str] = CLASSIFIERS
) -> DataFrame:
    """Return the latest accepted upload for each file name and model type.

    Partial aggregation emits one row per output from each task, so frequently uploaded file names
    do not cause skew.
    """
    accepted = with_status(uploads, model_types).where(F.col("status") == ACCEPTED)
    latest = F.max(F.struct("uploaded_at", "upload_id", "file_text")).alias("latest")
    return accepted.groupBy(*OUTPUT_KEY).agg(latest).select(*OUTPUT_KEY, "latest.*")


def admission_decisions(
    uploads: DataFrame, model_types: Sequence[str] = CLASSIFIERS
) -> DataFrame:
    """Return each upload's ``status``, ``output_name`` and superseding upload (``replaced_by``)."""
    output_name_expr = output_name(F.col("file_name"), F.col("model_type"))
    decisions = with_status(uploads, model_types).select(
        "upload_id",
        "uploaded_at",
        "status",
        F.when(F.col("status") == ACCEPTED, output_name_expr).alias("output_name"),
    )
    decisions = materialise(decisions, "admission")
    latest_uploads = (
        decisions.where(F.col("output_name").isNotNull())
        .groupBy("output_name")
        .agg(F.max(recency_key())["upload_id"].alias("winner"))
    )
    replaced_by = F.nullif(F.col("winner"), F.col("upload_id")).alias("replaced_by")
    joined = lookup_join(decisions, latest_uploads, ["output_name"])
    return joined.select("upload_id", "status", "output_name", replaced_by)
