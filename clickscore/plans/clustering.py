"""Jobs that fit, refresh and summarise KMeans clusters."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.fitting.kmeans import (
    WEIGHT_COLUMN,
    PointSummary,
    fit_kmeans,
    run_lloyd,
    to_weighted_points,
)
from clickscore.functions.vectors import safe_divide, squared_distance
from clickscore.models import Clusters
from clickscore.operators.features import (
    count_clicks_per_example,
    distinct_examples,
    valid_features,
)
from clickscore.plans.training import load_or_fit_clusters
from clickscore.schema import CLUSTER_FEATURE, LABEL, SLOT
from clickscore.settings import KMEANS, Settings
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.model_store import ModelStore
from clickscore.sources.scratch import materialise


def cluster_slots(
    clicks: DataFrame, store: ModelStore, settings: Settings | None = None
) -> DataFrame:
    """Return each (weekday, hour) slot with its example count, cluster and cluster centre.

    Uses the stored KMeans model, or fits and saves one if none exists.
    """
    slots = materialise(to_weighted_points(distinct_examples(clicks)), "slots")
    clusters = load_or_fit_clusters(slots, store, settings)
    centre = _centre(clusters, CLUSTER_FEATURE)
    return slots.withColumn(CLUSTER_FEATURE, clusters.nearest()).withColumns(
        {"centre_weekday": centre[0], "centre_hour": centre[1]}
    )


def cluster_columns(
    clicks: DataFrame, columns: Sequence[str], settings: Settings | None = None
) -> DataFrame:
    """Cluster the examples on ``columns`` and return each distinct point's ``cluster_no``."""
    points = materialise(
        to_weighted_points(distinct_examples(clicks), columns), "points"
    )
    return points.withColumn("cluster_no", fit_kmeans(points, settings).nearest())


def refresh_centres(clicks: DataFrame, clusters: Clusters) -> DataFrame:
    """Warm-start KMeans from the saved centres, keeping cluster IDs, and report centre drift."""
    summary = PointSummary.of(to_weighted_points(distinct_examples(clicks)))
    settings = clusters.settings or Settings(KMEANS)
    [(centres, iterations)] = run_lloyd(
        summary.totals_of_each, [clusters.centres], settings
    )
    sizes = summary.totals(centres)[:, 0]
    rows = [
        (
            cluster_no,
            *centre,
            int(sizes[cluster_no]),
            math.dist(centre, clusters.centres[cluster_no]),
            iterations,
        )
        for cluster_no, centre in enumerate(centres)
    ]
    base_schema = (
        "cluster_no int, centre_weekday double, centre_hour double, examples bigint"
    )
    return create_small_dataframe(
        clicks.sparkSession, rows, f"{base_schema}, moved double, rounds int"
    )


def compare_cluster_counts(
    clicks: DataFrame, k_values: Iterable[int] = range(2, 9)
) -> DataFrame:
    """Fit KMeans for each ``k`` and return each slot's cluster and the total ``cost``."""
    points = materialise(to_weighted_points(distinct_examples(clicks)), "slots")
    summary = PointSummary.of(points)
    clusters_by_k = {
        k: Clusters(summary.best_centres(Settings(KMEANS, {"k": k}))) for k in k_values
    }
    assignments = [
        F.struct(
            F.lit(k).alias("k"),
            clusters.nearest().alias("cluster_no"),
            F.lit(summary.cost(clusters.centres)).alias("cost"),
        )
        for k, clusters in clusters_by_k.items()
    ]
    rows = points.select("*", F.inline(F.array(*assignments)))
    return rows.select("k", *SLOT, WEIGHT_COLUMN, "cluster_no", "cost")


def describe_clusters(clicks: DataFrame, clusters: Clusters) -> DataFrame:
    """Return slot, click, example and distinct IP counts, attribution rate and cost per cluster."""
    cluster_no = clusters.nearest().alias("cluster_no")
    centre = _centre(clusters, "cluster_no")
    slot_stats = (
        count_clicks_per_example(clicks)
        .groupBy(*SLOT)
        .agg(
            F.sum("click_count").alias("click_count"),
            F.count("*").alias("examples"),
            F.sum(LABEL).alias("attributed"),
        )
    )
    cluster_stats = (
        slot_stats.select("*", cluster_no)
        .groupBy("cluster_no")
        .agg(
            F.count("*").cast("int").alias("slots"),
            F.sum("click_count").alias("click_count"),
            F.sum("examples").alias("examples"),
            safe_divide(F.sum("attributed"), F.sum("examples")).alias(
                "attributed_share"
            ),
            F.sum(
                F.col("examples") * squared_distance(SLOT, [centre[0], centre[1]])
            ).alias("cost"),
        )
    )
    ip_counts = valid_features(clicks, labelled=True).groupBy(cluster_no)
    ip_counts = ip_counts.agg(F.count_distinct("ip").alias("ips"))
    cluster_ids = [[i] for i in range(len(clusters.centres))]
    count_columns = ["slots", "click_count", "examples", "ips"]
    return (
        create_small_dataframe(clicks.sparkSession, cluster_ids, "cluster_no int")
        .join(cluster_stats, "cluster_no", "left")
        .join(ip_counts, "cluster_no", "left")
        .fillna(0, [*count_columns, "cost"])
        .select("cluster_no", *count_columns, "attributed_share", "cost")
    )


def _centre(clusters: Clusters, cluster_column: str) -> Column:
    return F.array(*(F.lit(list(centre)) for centre in clusters.centres))[
        F.col(cluster_column)
    ]
