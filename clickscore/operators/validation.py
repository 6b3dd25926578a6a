"""Schema and row-level validation of clicks for training and scoring."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from clickscore.schema import (
    CLICK_COLUMNS,
    LABEL,
    TRAIN_CLICKS_SCHEMA,
    required_columns,
)

VALID = "valid"


class InvalidClicksError(ValueError):
    """Raised when the input fails schema validation, or has invalid rows in strict mode."""


def all_not_null(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def has_binary_label() -> Column:
    return F.col(LABEL).isin(0, 1)


def is_valid(labelled: bool) -> Column:
    """Check that all required columns are non-null and, if ``labelled``, the label is 0 or 1."""
    is_complete = all_not_null(required_columns(labelled))
    return is_complete & has_binary_label() if labelled else is_complete


def verdict(labelled: bool) -> Column:
    """Return the name of the first validation check that a click fails, or ``valid``."""
    checks = [(F.col(name).isNull(), f"null_{name}") for name in CLICK_COLUMNS]
    if labelled:
        checks += [
            (F.col(LABEL).isNull(), "null_label"),
            (~has_binary_label(), "bad_label"),
        ]
    return F.coalesce(
        *(F.when(failed, reason) for failed, reason in checks), F.lit(VALID)
    )


def enforce_schema(clicks: DataFrame, labelled: bool) -> DataFrame:
    """Cast required columns to their declared types, raising if any is missing or incompatible."""
    actual_types = {field.name: field.dataType for field in clicks.schema}
    casts = {}
    for name in required_columns(labelled):
        if name not in actual_types:
            raise InvalidClicksError(f"the clicks have no column {name!r}")
        expected_type = TRAIN_CLICKS_SCHEMA[name].dataType
        accepted_types = (
            (TimestampNTZType, TimestampType) if name == "click_time" else IntegralType
        )
        if not isinstance(actual_types[name], accepted_types):
            raise InvalidClicksError(
                f"column {name!r} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
        if actual_types[name] != expected_type:
            casts[name] = F.col(name).try_cast(expected_type)
    return clicks.withColumns(casts) if casts else clicks


def count_validation_results(clicks: DataFrame, labelled: bool) -> DataFrame:
    """Return the ``row_count`` and ``share`` of all rows for each observed validation result."""
    by_result = enforce_schema(clicks, labelled).groupBy(
        verdict(labelled).alias("verdict")
    )
    counts = by_result.agg(F.count("*").alias("row_count"))
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("row_count") / total_rows)


def filter_valid_clicks(
    clicks: DataFrame, labelled: bool, strict: bool = False
) -> DataFrame:
    """Filter out invalid clicks or, if ``strict``, fail fast when there are any."""
    clicks = enforce_schema(clicks, labelled)
    if strict:
        failures = (
            count_validation_results(clicks, labelled)
            .where(F.col("verdict") != VALID)
            .collect()
        )
        if failures:
            summary = ", ".join(
                f"{row.verdict}: {row.row_count}" for row in sorted(failures)
            )
            raise InvalidClicksError(f"the clicks have invalid rows ({summary})")
    return clicks.where(is_valid(labelled))
