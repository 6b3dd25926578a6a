"""Shared utilities for iterative fits that repeatedly aggregate the same DataFrame."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.models import LinearModel
from clickscore.operators.folds import is_training_example
from clickscore.schema import feature_names
from clickscore.sessions import with_settings
from clickscore.settings import Settings
from clickscore.sources.scratch import cached

# Each pass produces only a few groups, so adaptive query execution just adds planning overhead.
_PASS_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 4,
}


@dataclass(frozen=True)
class FitSpec:
    """Specification of a model to fit on all examples except the ``held_out`` fold, if set."""

    settings: Settings
    held_out: int | None = None
    clustering: bool = True

    @property
    def features(self) -> tuple[str, ...]:
        return feature_names(self.clustering)

    def learns_from(self) -> Column:
        return is_training_example(self.held_out)


@dataclass
class LinearFitState:
    """Training state of a linear model, initialised with zero weights."""

    settings: Settings
    features: tuple[str, ...]
    held_out: int | None = None

    def __post_init__(self) -> None:
        self.weights = np.zeros(len(self.features))
        self.steps = 0
        self.converged = False

    @property
    def finished(self) -> bool:
        return self.converged or self.steps >= self.settings["iterations"]

    @property
    def model(self) -> LinearModel:
        weights = tuple(self.weights.tolist())
        return LinearModel(
            self.settings.model_type, self.features, weights, self.settings
        )


def with_pass_settings(df: DataFrame) -> DataFrame:
    """Return the DataFrame with Spark settings tuned for many short aggregations."""
    return with_settings(df, _PASS_SETTINGS)


@contextmanager
def many_passes(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a numeric DataFrame as doubles, which unlike integers need no decoding on each pass."""
    doubles_df = df.select(*(F.col(name).cast("double") for name in df.columns))
    with cached(doubles_df):
        yield with_pass_settings(doubles_df)


def with_state(df: DataFrame, *states: Iterable[float]) -> DataFrame:
    """Add a ``state`` array column of per-iteration values; read it with ``get_state_columns``.

    Numeric literals would be inlined in the generated code, forcing a recompile on every iteration.
    An array passed through ``explode`` is not inlined, so all iterations reuse the same compiled
    code. With multiple states, each row is repeated once per state.
    """
    literal_lists = (
        ", ".join(f"{float(value)!r}D" for value in state) for state in states
    )
    arrays_sql = ", ".join(f"array({literals})" for literals in literal_lists)
    return df.selectExpr("*", f"explode(array({arrays_sql})) AS state")


def get_state_columns(start: int, count: int) -> list[Column]:
    return [F.col("state")[i] for i in range(start, start + count)]
