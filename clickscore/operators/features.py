"""Extract model features from clicks.

A *profile* is a distinct combination of the five codes, the weekday and the hour. An *example*
is a distinct (profile, label) pair, so a profile seen with both labels produces two examples.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.functions.calendar import click_hour, click_weekday
from clickscore.models import Clusters
from clickscore.operators.validation import enforce_schema, filter_valid_clicks
from clickscore.schema import BASE_FEATURES, CLUSTER_FEATURE, EXAMPLE_KEY, LABEL


def with_calendar(clicks: DataFrame) -> DataFrame:
    click_time = F.col("click_time")
    return clicks.withColumns(
        {"weekday": click_weekday(click_time), "hour": click_hour(click_time)}
    )


def select_features(clicks: DataFrame, labelled: bool) -> DataFrame:
    """Select the seven base features, plus the label if ``labelled``; drop ids and timestamps."""
    columns = EXAMPLE_KEY if labelled else BASE_FEATURES
    return with_calendar(enforce_schema(clicks, labelled)).select(*columns)


def valid_features(
    clicks: DataFrame, labelled: bool, strict: bool = False
) -> DataFrame:
    """Return the features of each valid click, without deduplicating."""
    return select_features(filter_valid_clicks(clicks, labelled, strict), labelled)


def distinct_profiles(clicks: DataFrame, strict: bool = False) -> DataFrame:
    return valid_features(clicks, labelled=False, strict=strict).distinct()


def distinct_examples(clicks: DataFrame, strict: bool = False) -> DataFrame:
    return valid_features(clicks, labelled=True, strict=strict).distinct()


def count_clicks_per_example(clicks: DataFrame) -> DataFrame:
    """Return each distinct example with its number of clicks as ``click_count``."""
    grouped = valid_features(clicks, labelled=True).groupBy(*EXAMPLE_KEY)
    return grouped.agg(F.count("*").alias("click_count"))


def with_cluster(df: DataFrame, clusters: Clusters | None) -> DataFrame:
    """Insert the nearest cluster's id after ``hour``. This is a no-op if ``clusters`` is None."""
    if clusters is None:
        return df
    columns = [name for name in df.columns if name != CLUSTER_FEATURE]
    index = columns.index("hour") + 1
    return df.select(
        *columns[:index], clusters.nearest().alias(CLUSTER_FEATURE), *columns[index:]
    )


def labelled_vectors(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return a double ``label`` and a dense ``features`` array in ``feature_cols`` order."""
    return examples.select(
        F.col(LABEL).cast("double").alias("label"),
        F.array(*(F.col(name).cast("double") for name in feature_cols)).alias(
            "features"
        ),
    )
