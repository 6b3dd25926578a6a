"""Reports on click traffic and the saved models' predictions for it."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.functions.vectors import safe_divide
from clickscore.operators.features import (
    distinct_profiles,
    valid_features,
    with_cluster,
)
from clickscore.operators.metrics import aggregate_to_rows
from clickscore.operators.prediction import Scorer, with_predictions
from clickscore.operators.validation import has_binary_label
from clickscore.schema import BASE_FEATURES, CODES, LABEL, SLOT
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.model_store import ModelSource
from clickscore.sources.scratch import materialise


def rank_slots(new_clicks: DataFrame, scorer: Scorer) -> DataFrame:
    """Rank (weekday, hour) slots by the number of profiles predicted to be attributed."""
    slots = scorer.score(distinct_profiles(new_clicks)).groupBy(*SLOT)
    slots = slots.agg(
        F.count("*").alias("profiles"), F.sum("result").alias("predicted")
    )
    # The unpartitioned window is safe at any scale because a week has only 168 slots.
    rank = F.rank().over(Window.orderBy(F.desc("predicted")))
    return slots.withColumns(
        {"predicted_share": safe_divide("predicted", "profiles"), "slot_rank": rank}
    )


def compare_channels(
    past_clicks: DataFrame, new_clicks: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compare each channel's historical attribution rate with its predicted rate on new clicks."""
    past_stats = valid_features(past_clicks, labelled=True).groupBy("channel")
    past_stats = past_stats.agg(
        F.count("*").alias("past_clicks"), F.avg(LABEL).alias("past_rate")
    )
    new_stats = scorer.score(valid_features(new_clicks, labelled=False)).groupBy(
        "channel"
    )
    new_stats = new_stats.agg(
        F.count("*").alias("new_clicks"), F.avg("result").alias("predicted_rate")
    )
    return past_stats.join(new_stats, "channel", "full").fillna(
        0, ["past_clicks", "new_clicks"]
    )


def top_unattributed_addresses(
    past_clicks: DataFrame, new_clicks: DataFrame, scorer: Scorer, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` IPs by new clicks predicted as unattributed, with historical counts."""
    unattributed_count = F.count_if(F.col("result") == 0).alias("unattributed")
    sort_order = [F.desc("unattributed"), F.asc("ip")]
    top_ips = (
        scorer.score(valid_features(new_clicks, labelled=False))
        .groupBy("ip")
        .agg(F.count("*").alias("new_clicks"), unattributed_count)
        .where("unattributed > 0")
        .orderBy(*sort_order)
        .limit(top_n)
        .collect()
    )
    ranked_ips = create_small_dataframe(
        new_clicks.sparkSession,
        (
            (row.ip, rank, row.new_clicks, row.unattributed)
            for rank, row in enumerate(top_ips, 1)
        ),
        "ip bigint, ip_rank int, new_clicks bigint, unattributed bigint",
    )
    # A literal IN list enables predicate pushdown to the much larger historical click scan.
    past_counts = (
        past_clicks.where(
            F.col("ip").isin([row.ip for row in top_ips]) & has_binary_label()
        )
        .groupBy("ip")
        .agg(F.count("*").alias("past_clicks"), F.sum(LABEL).alias("past_attributed"))
    )
    return ranked_ips.join(past_counts, "ip", "left").fillna(
        0, ["past_clicks", "past_attributed"]
    )


def conflicting_labels(clicks: DataFrame) -> DataFrame:
    """Return the profiles that occur with both labels, with the click count for each label."""
    profiles = valid_features(clicks, labelled=True).groupBy(*BASE_FEATURES)
    counts = profiles.agg(
        F.count_if(F.col(LABEL) == 1).alias("attributed_clicks"),
        F.count_if(F.col(LABEL) == 0).alias("other_clicks"),
    )
    return counts.where("attributed_clicks > 0 AND other_clicks > 0")


def unseen_codes(past_clicks: DataFrame, new_clicks: DataFrame) -> DataFrame:
    """For each code column, count values unseen in training and the new profiles that have them."""

    def unpivot_codes(df: DataFrame, is_training: bool) -> DataFrame:
        codes = df.select(*(F.col(name).cast("bigint") for name in CODES))
        return codes.unpivot([], list(CODES), "feature", "code").withColumn(
            "past", F.lit(is_training)
        )

    # Duplicates do not change which codes occur, so the past clicks need no deduplication.
    train_codes = unpivot_codes(
        valid_features(past_clicks, labelled=True), is_training=True
    )
    code_stats = (
        train_codes.unionByName(
            unpivot_codes(distinct_profiles(new_clicks), is_training=False)
        )
        .groupBy("feature", "code")
        .agg(
            F.bool_or("past").alias("trained"),
            F.count_if(~F.col("past")).alias("profiles"),
        )
    )
    code_stats = materialise(code_stats, "codes")
    code = F.col("code")
    in_training = F.col("trained")
    profile_count = F.col("profiles")
    feature_stats = code_stats.groupBy("feature").agg(
        F.min(F.when(in_training, code)).alias("least"),
        F.max(F.when(in_training, code)).alias("greatest"),
        F.count_if(in_training).alias("train_codes"),
        F.count_if(profile_count > 0).alias("score_codes"),
        F.count_if(~in_training).alias("new_codes"),
        F.sum(F.when(~in_training, profile_count)).alias("new_profiles"),
    )
    # The broadcast side has one row per code column.
    out_of_range = (
        code_stats.where(~in_training)
        .join(F.broadcast(feature_stats), "feature")
        .where(~code.between(F.col("least"), F.col("greatest")))
        .groupBy("feature")
        .agg(F.sum(profile_count).alias("outside_profiles"))
    )
    features = create_small_dataframe(
        new_clicks.sparkSession, ([name] for name in CODES), "feature string"
    )
    summary = features.join(feature_stats, "feature", "left").join(
        out_of_range, "feature", "left"
    )
    return summary.drop("least", "greatest").fillna(0)


def model_agreement(new_clicks: DataFrame, store: ModelSource) -> DataFrame:
    """Count the profiles on which each pair of saved classifiers agrees and disagrees."""
    models, clusters = store.load_usable()
    if len(models) < 2:
        raise ValueError(
            f"{store} holds only one classifier, so there is nothing to compare"
        )
    profiles = with_cluster(distinct_profiles(new_clicks), clusters)
    prediction_counts = with_predictions(profiles, models).groupBy(*models).count()

    def count_profiles(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_pair_metrics(a: str, b: str) -> dict[str, Column]:
        outcomes = {
            "both_one": (1, 1),
            "only_a": (1, 0),
            "only_b": (0, 1),
            "both_zero": (0, 0),
        }
        return {
            "model_a": F.lit(a),
            "model_b": F.lit(b),
            **{
                n: count_profiles((F.col(a) == x) & (F.col(b) == y))
                for n, (x, y) in outcomes.items()
            },
            "agreement": safe_divide(
                count_profiles(F.col(a) == F.col(b)), F.sum("count")
            ),
        }

    return aggregate_to_rows(
        prediction_counts,
        (build_pair_metrics(a, b) for a, b in combinations(sorted(models), 2)),
    )


def prediction_changes(
    new_clicks: DataFrame, old_store: ModelSource, new_store: ModelSource
) -> DataFrame:
    """Return changed predictions by model type and profile, using each store's own clusters."""
    common_types = [
        name
        for name in old_store.classifier_names()
        if name in new_store.classifier_names()
    ]
    profiles = distinct_profiles(new_clicks)
    for prefix, store in {"old": old_store, "new": new_store}.items():
        models = {
            f"{prefix}_{name}": store.load_classifier(name) for name in common_types
        }
        profiles = with_predictions(
            with_cluster(profiles, store.load_clusters()), models
        )
    prediction_pairs = [
        F.struct(
            F.lit(name).alias("model_type"),
            F.col(f"old_{name}").alias("old_result"),
            F.col(f"new_{name}").alias("new_result"),
        )
        for name in common_types
    ]
    comparison = profiles.select(*BASE_FEATURES, F.inline(F.array(*prediction_pairs)))
    changes = comparison.where("old_result != new_result")
    return changes.select("model_type", *BASE_FEATURES, "old_result", "new_result")
