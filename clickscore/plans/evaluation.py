"""Evaluation metrics and diagnostics for saved models on labelled clicks."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.functions.hashing import seeded_hash, to_bucket
from clickscore.functions.vectors import hard_label, label_sign, safe_divide
from clickscore.models import Clusters
from clickscore.operators import metrics
from clickscore.operators.features import distinct_examples, with_cluster
from clickscore.operators.folds import SEED, sample_examples
from clickscore.operators.prediction import (
    Scorer,
    with_margin,
    with_margins,
    with_prediction,
    with_predictions,
)
from clickscore.operators.tree_shape import with_depth
from clickscore.operators.trees import (
    NODE_KEY,
    positive_votes,
    with_leaves,
    with_staged_margins,
)
from clickscore.schema import CLUSTER_FEATURE, LABEL
from clickscore.sessions import with_small_partitions
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.model_store import ModelSource
from clickscore.sources.scratch import materialise

# Features are permuted within random groups of about this many examples.
SHUFFLE_GROUP_ROWS = 10_000

# Margins are nearly all distinct, so a task that counts them holds an entry per click and model.
AUC_TASK_CLICKS = 250_000


def evaluate_examples(clicks: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each example with its predicted ``result`` and its ``outcome`` (Yes or No)."""
    return metrics.with_outcome(scorer.score(distinct_examples(clicks))).drop(
        CLUSTER_FEATURE
    )


def measure_accuracy(clicks: DataFrame, store: ModelSource) -> DataFrame:
    """Return each saved classifier's confusion counts, with a baseline that always predicts 0."""
    models, clusters = store.load_usable()
    return metrics.confusion_counts(
        with_predictions(_examples(clicks, clusters), models), list(models)
    )


def measure_auc(clicks: DataFrame, store: ModelSource) -> DataFrame:
    """Compute the exact area under the ROC curve for each saved classifier."""
    models, clusters = store.load_usable()
    examples = _examples(with_small_partitions(clicks, AUC_TASK_CLICKS), clusters)
    return metrics.area_under_roc(with_margins(examples, models), list(models))


def estimate_accuracy(
    clicks: DataFrame, store: ModelSource, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Estimate each saved classifier's accuracy and standard error on a shared random sample."""
    models, clusters = store.load_usable()
    sample = sample_examples(_examples(clicks, clusters), fraction, seed)
    model_metrics = metrics.aggregate_to_rows(
        with_predictions(sample, models),
        (
            {
                "model_type": F.lit(n),
                "sample_rows": F.count("*"),
                "accuracy": metrics.accuracy(n),
            }
            for n in models
        ),
    )
    accuracy = F.col("accuracy")
    return model_metrics.withColumn(
        "std_error", F.sqrt(safe_divide(accuracy * (1 - accuracy), "sample_rows"))
    )


def vote_threshold_curve(clicks: DataFrame, store: ModelSource) -> DataFrame:
    """Compute the saved forest's precision, recall and accuracy at every vote threshold."""
    forest = store.load_classifier("RF")
    scored = with_margin(_examples(clicks, store.load_clusters()), forest)
    by_votes = scored.groupBy(
        positive_votes(F.col("margin"), forest).alias("min_votes")
    ).agg(F.count("*").alias("examples"), F.sum(LABEL).alias("positives"))
    thresholds = _int_dataframe(clicks, "min_votes", range(forest.num_trees + 1))
    running_window = Window.orderBy(F.desc("min_votes"))
    global_window = Window.partitionBy()
    flagged = F.sum("examples").over(running_window)
    true_positives = F.sum("positives").over(running_window)
    total_examples = F.sum("examples").over(global_window)
    total_positives = F.sum("positives").over(global_window)
    misclassified = (flagged - true_positives) + (total_positives - true_positives)
    return (
        thresholds.join(by_votes, "min_votes", "left")
        .fillna(0)
        .select(
            "min_votes",
            flagged.alias("flagged"),
            true_positives.alias("true_positives"),
            safe_divide(true_positives, flagged).alias("precision"),
            safe_divide(true_positives, total_positives).alias("recall"),
            safe_divide(total_examples - misclassified, total_examples).alias(
                "accuracy"
            ),
        )
    )


def staged_accuracy(clicks: DataFrame, store: ModelSource) -> DataFrame:
    """Compute the saved GBDT's accuracy and mean squared error after each boosting round."""
    model = store.load_classifier("GBDT")
    scored = with_staged_margins(
        _examples(clicks, store.load_clusters()), model, "margins"
    )
    stages = scored.select(
        LABEL, F.posexplode_outer("margins").alias("stage", "margin")
    )
    error = F.col("margin") - label_sign(F.col(LABEL))
    round_metrics = (
        stages.withColumn("result", hard_label(F.col("margin")))
        .groupBy((F.col("stage") + 1).alias("rounds"))
        .agg(
            metrics.accuracy().alias("accuracy"),
            F.avg(error * error).alias("squared_error"),
        )
    )
    all_rounds = _int_dataframe(clicks, "rounds", range(1, model.num_trees + 1))
    return all_rounds.join(round_metrics, "rounds", "left")


def leaf_coverage(clicks: DataFrame, store: ModelSource) -> DataFrame:
    """Count the total and correctly classified examples at every leaf of the saved forest."""
    forest = store.load_classifier("RF")
    leaf_assignments = with_leaves(
        _examples(clicks, store.load_clusters()), forest, "leaves"
    )
    leaf_counts = (
        leaf_assignments.select(
            LABEL, F.posexplode_outer("leaves").alias("tree_no", "node_no")
        )
        .groupBy("tree_no", "node_no")
        .agg(F.count("*").alias("examples"), F.sum(LABEL).alias("positives"))
    )
    leaves = with_depth(forest.nodes).where(F.col("feature_no") < 0)
    vote = F.col("leaf_value").cast("int")
    positives = F.col("positives")
    num_correct = F.when(vote == 1, positives).otherwise(F.col("examples") - positives)
    return (
        leaves.join(leaf_counts, ["tree_no", "node_no"], "left")
        .fillna(0, ["examples", "positives"])
        .select(
            *NODE_KEY,
            "depth",
            vote.alias("vote"),
            "examples",
            num_correct.alias("correct_rows"),
        )
    )


def permutation_importance(
    clicks: DataFrame, scorer: Scorer, seed: int = SEED
) -> DataFrame:
    """Measure the drop in accuracy when each feature in turn is randomly permuted.

    Examples are hashed into randomly ordered buckets of bounded size, and each takes the next
    row's value, wrapping around. This permutes the whole column without a global sort.
    """
    model = scorer.classifier
    examples = materialise(distinct_examples(clicks), "examples")
    num_buckets = max(1, math.ceil(examples.count() / SHUFFLE_GROUP_ROWS))
    row_hash = seeded_hash("permutation", seed, *examples.columns)
    rows = with_cluster(examples, scorer.clusters).withColumn("draw", row_hash)
    bucket_window = Window.partitionBy(to_bucket(F.col("draw"), num_buckets)).orderBy(
        "draw"
    )
    values = F.struct(*model.features)
    next_values = F.coalesce(
        F.lead(values).over(bucket_window), F.first(values).over(bucket_window)
    )

    def build_variant(permuted_feature: str | None) -> Column:
        columns = (
            F.col(f"donor.{n}" if n == permuted_feature else n).alias(n)
            for n in model.features
        )
        return F.struct(
            F.lit(permuted_feature).cast("string").alias("feature"), *columns
        )

    variants = F.inline(F.array(*map(build_variant, [None, *model.features])))
    scored = with_prediction(
        rows.withColumn("donor", next_values).select(LABEL, variants), model
    )

    def compute_accuracy(permuted_feature: str | None) -> Column:
        is_variant = F.col("feature").eqNullSafe(permuted_feature)
        return safe_divide(
            F.count_if(is_variant & metrics.is_correct()), F.count_if(is_variant)
        )

    aggregations = (
        {
            "feature": F.lit(name),
            "accuracy": compute_accuracy(None),
            "shuffled_accuracy": compute_accuracy(name),
        }
        for name in model.features
    )
    feature_metrics = metrics.aggregate_to_rows(scored, aggregations)
    return feature_metrics.withColumn(
        "importance", F.col("accuracy") - F.col("shuffled_accuracy")
    )


def _examples(clicks: DataFrame, clusters: Clusters | None) -> DataFrame:
    return with_cluster(distinct_examples(clicks), clusters)


def _int_dataframe(df: DataFrame, name: str, values: range) -> DataFrame:
    return create_small_dataframe(
        df.sparkSession, ([value] for value in values), f"{name} int"
    )
