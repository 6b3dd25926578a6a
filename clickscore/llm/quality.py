"""Document quality filtering with two heuristic rules and boosted trees over text statistics.

The trees have monotonic constraints so that, for example, more symbols or more repetition can
never raise the quality score, regardless of the training labels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.arrays import flatten_lists
from clickscore.llm.labels import sample_per_class
from clickscore.llm.monotone_trees import BoostedTrees, fit_boosted_trees

EXAMPLES_PER_CLASS = 25_000

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint).
# The constraint is non-decreasing (1), non-increasing (-1) or none (0).
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
)


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> BoostedTrees:
    """Train on the ``text_statistics`` of at most ``examples_per_class`` documents per class.

    ``labels`` has a ``doc_id`` and a ``label_col`` column (1 for good, 0 for bad). Null and
    conflicting labels are ignored, and duplicate ids count once. With no training examples, the
    model rejects nothing.
    """
    sample = sample_per_class(statistics, labels, label_col, examples_per_class)
    labelled = statistics.select("doc_id", _features().alias("features")).join(
        sample, "doc_id"
    )
    examples = labelled.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    examples = examples.toArrow().sort_by("doc_id")
    constraints = [constraint for _, _, constraint in FEATURES]
    features = _to_feature_matrix(examples["features"])
    return fit_boosted_trees(features, examples["label"].to_numpy(), constraints)


def classify_quality(
    statistics: DataFrame,
    model: BoostedTrees,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``quality`` and ``kept`` columns to the output of ``text_statistics``.

    ``base_failed`` is true if the text has fewer than ``min_words`` words (null and empty texts
    have none) or more than ``max_repeat_percent`` percent of them are repeats. ``quality`` is the
    predicted probability that the text is good. ``kept`` is true if the row passes both rules and
    its quality is at least 0.5.
    """

    @F.arrow_udf("double")
    def probability(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    scored = statistics.withColumns(
        {
            "base_failed": (n_words < min_words) | is_repetitive,
            "quality": probability(_features()),
        }
    )
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def _features() -> Column:
    return F.array(
        *(F.col(num) / F.greatest(denom, F.lit(1)) for num, denom, _ in FEATURES)
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(features)[0].reshape(-1, len(FEATURES))
