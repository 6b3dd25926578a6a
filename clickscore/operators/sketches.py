"""Approximate aggregates from mergeable sketches, shuffling fixed-size summaries instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.operators.features import with_calendar
from clickscore.operators.validation import filter_valid_clicks
from clickscore.schema import EXAMPLE_KEY

# 2**15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15

# A frequent-items sketch of this size has a count error of at most 0.03% of the total row count.
_TRACKED_ITEMS = 10_000

# This k limits the quantile rank error to about 0.03% of the total row count.
_KLL_K = 16_384

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 512


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def daily_distinct_counts(clicks: DataFrame) -> DataFrame:
    """Count valid clicks and estimate distinct IPs and examples, per day and overall (``all``)."""
    sketch_inputs = {
        "approx_ips": F.col("ip"),
        "approx_examples": F.xxhash64(*EXAMPLE_KEY),
    }
    daily = (
        with_calendar(filter_valid_clicks(clicks, labelled=True))
        .groupBy(F.col("click_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("click_count"),
            *(
                F.hll_sketch_agg(expr, _HLL_PRECISION).alias(n)
                for n, expr in sketch_inputs.items()
            ),
        )
    )
    overall = daily.agg(
        F.coalesce(F.sum("click_count"), F.lit(0)).alias("click_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    periods = daily.withColumn("day", F.col("day").cast("string")).unionByName(
        overall.withColumn("day", F.lit("all"))
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in sketch_inputs)
    return periods.select(F.col("day").alias("period"), "click_count", *estimates)


def heavy_hitter_ips(clicks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every IP with at least ``min_share`` of the clicks.

    The result may include false positives, but none with less than half of ``min_share``.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError("the sketch resolves shares from 0.002 to 1")
    max_items = F.lit(_TRACKED_ITEMS)
    partial_sketches = (
        clicks.where(F.col("ip").isNotNull())
        .groupBy(_merge_group())
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("ip"), max_items).alias(
                "sketch"
            ),
            F.count("*").alias("clicks"),
        )
    )
    # Combining zero sketches raises an error. A constant grouping key yields no group on empty input.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
        F.sum("clicks").alias("total_clicks"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    top_ips = merged.select(
        F.inline(top_k).alias("ip", "approx_clicks"), "total_clicks"
    )
    return top_ips.where(
        F.col("approx_clicks") >= 0.75 * min_share * F.col("total_clicks")
    )


def quantile_edges(
    examples: DataFrame, feature_cols: Sequence[str], num_bins: int = 32
) -> DataFrame:
    """Return approximate edges of ``num_bins`` equal-frequency bins for each integer feature."""
    partial_sketches = examples.groupBy(_merge_group()).agg(
        F.count("*").alias("examples"),
        *(F.kll_sketch_agg_bigint(name, _KLL_K).alias(name) for name in feature_cols),
    )
    merged = partial_sketches.agg(
        F.sum("examples").alias("examples"),
        *(F.kll_merge_agg_bigint(name, _KLL_K).alias(name) for name in feature_cols),
    )
    sketches = merged.where("examples > 0").unpivot(
        "examples", list(feature_cols), "feature", "sketch"
    )
    ranks = F.lit([edge_no / num_bins for edge_no in range(1, num_bins)])
    edges = F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
        "place", "edge"
    )
    return sketches.select("feature", edges, "examples").select(
        "feature", (F.col("place") + 1).alias("edge_no"), "edge", "examples"
    )
