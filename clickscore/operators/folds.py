"""Hash-based cross-validation folds and sampling of examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions.hashing import seeded_hash, to_bucket, to_uniform
from clickscore.schema import EXAMPLE_KEY

FOLD = "fold"
FOLDS = 5
SEED = 42


def with_fold(
    examples: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign an unstratified ``fold`` by hashing each example, which avoids a sort or shuffle."""
    if num_folds < 2:
        raise ValueError(f"validation needs at least 2 folds, not {num_folds}")
    return examples.withColumn(
        FOLD, to_bucket(seeded_hash("fold", seed, *EXAMPLE_KEY), num_folds)
    )


def is_training_example(holdout_fold: int | None) -> Column:
    """Return a predicate for examples outside ``holdout_fold``, or for all if it is None."""
    return F.lit(True) if holdout_fold is None else F.col(FOLD) != holdout_fold


def split_fold(examples: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets, holding out ``fold`` for validation."""
    return examples.where(is_training_example(fold)), examples.where(
        ~is_training_example(fold)
    )


def sample_examples(
    examples: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each example with probability ``fraction``.

    Duplicates are kept or dropped together, so Spark can apply the filter before deduplicating.
    """
    return examples.where(
        to_uniform(seeded_hash("sample", seed, *EXAMPLE_KEY)) < fraction
    )
