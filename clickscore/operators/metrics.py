"""Model evaluation metrics. Each uses partial aggregation before any shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.functions.vectors import log_loss, safe_divide
from clickscore.models import LinearModel
from clickscore.schema import LABEL

MARGIN_DECIMALS = 9

# Bucket widths for merging margins. Each is a million times the previous one, starting from the
# rounding precision of 1e-9, so no window partition sorts more than a million rows.
_RANGE_WIDTHS = (1e-3, 1e3, 1e9)


def is_correct(prediction_col: str = "result") -> Column:
    return F.col(prediction_col) == F.col(LABEL)


def with_outcome(predictions: DataFrame) -> DataFrame:
    """Add ``outcome``: ``Yes`` if ``result`` equals the label, otherwise ``No``."""
    return predictions.withColumn(
        "outcome", F.when(is_correct(), "Yes").otherwise("No")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count the ``examples`` per outcome, omitting outcomes that never occur."""
    return outcomes.groupBy("outcome").agg(F.count("*").alias("examples"))


def accuracy(prediction_col: str = "result") -> Column:
    """Return the fraction of correct predictions: 0 if none are correct, null for empty input."""
    return safe_divide(F.count_if(is_correct(prediction_col)), F.count("*"))


def mean_log_losses(examples: DataFrame, models: Sequence[LinearModel]) -> list[float]:
    """Compute each logistic model's mean log loss in a single pass over the examples."""
    losses = (F.avg(log_loss(model.margin(), F.col(LABEL))) for model in models)
    return list(examples.agg(*losses).first())


def aggregate_to_rows(
    df: DataFrame, aggregates: Iterable[dict[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one pass. Return a row per set, even for empty input."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in aggs.items()))
        for aggs in aggregates
    ]
    return df.agg(F.array(*structs).alias("measured")).select(F.inline("measured"))


def confusion_counts(predictions: DataFrame, model_types: Sequence[str]) -> DataFrame:
    """Compute confusion counts and accuracy from prediction columns named after each model type."""
    label = F.col(LABEL)
    return aggregate_to_rows(
        predictions,
        (
            {
                "model_type": F.lit(name),
                "true_positives": F.count_if((F.col(name) == 1) & (label == 1)),
                "false_positives": F.count_if((F.col(name) == 1) & (label == 0)),
                "yes_count": F.count_if(is_correct(name)),
                "no_count": F.count_if(~is_correct(name)),
                "accuracy": accuracy(name),
                "baseline_accuracy": safe_divide(F.count_if(label == 0), F.count("*")),
            }
            for name in model_types
        ),
    )


def area_under_roc(scored: DataFrame, model_types: Sequence[str]) -> DataFrame:
    """Compute the exact AUC per model from margin columns named after each model type.

    AUC is the fraction of (positive, negative) pairs that the margin ranks correctly, with ties
    counting as half. When adjacent margin buckets are merged, the concordant pairs are those
    within each bucket plus each bucket's positives times the negatives in lower buckets. Merging
    hierarchically counts all pairs without enumerating them or sorting all margins in one task.
    """
    margins = scored.unpivot(LABEL, list(model_types), "model_type", "margin")
    positives = F.col("positives")
    negatives = F.col("negatives")
    rounded = F.rint(F.col("margin") * 10.0**MARGIN_DECIMALS) / 10.0**MARGIN_DECIMALS
    buckets = (
        margins.groupBy("model_type", rounded.alias("lowest"))
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("positives"),
            F.count_if(F.col(LABEL) == 0).alias("negatives"),
        )
        .withColumn("ordered_pairs", positives * 0.5 * negatives)
    )
    for width in (*_RANGE_WIDTHS, float("inf")):
        window = Window.partitionBy("model_type", "range").orderBy("lowest")
        negatives_below = (
            F.sum(negatives).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - negatives
        )
        buckets = (
            buckets.withColumn("range", F.floor(F.col("lowest") / width))
            .withColumn(
                "ordered_pairs",
                F.col("ordered_pairs") + positives.cast("double") * negatives_below,
            )
            .groupBy("model_type", "range")
            .agg(
                F.min("lowest").alias("lowest"),
                *(
                    F.sum(name).alias(name)
                    for name in ("positives", "negatives", "ordered_pairs")
                ),
            )
        )

    def sum_for_model(model_type: str, column: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("model_type") == model_type, F.col(column))), F.lit(0)
        )

    columns = ("positives", "negatives", "ordered_pairs")
    sums = (
        {"model_type": F.lit(n), **{c: sum_for_model(n, c) for c in columns}}
        for n in model_types
    )
    totals = aggregate_to_rows(buckets, sums)
    auc = safe_divide("ordered_pairs", positives.cast("double") * negatives)
    return totals.select("model_type", "positives", "negatives", auc.alias("auc"))
