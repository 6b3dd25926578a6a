"""Gradient descent for linear classifiers with logistic loss (LRsgd) or hinge loss (SVM).

``pyspark.ml`` has no estimator with this update rule, and its solvers produce different weights.
Each step is one aggregation that returns a value per feature. Multiple fits, such as the
cross-validation folds and the final model, train together and share every pass over the examples.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.fitting.passes import (
    LinearFitState,
    many_passes,
    get_state_columns,
    with_state,
)
from clickscore.functions.hashing import seeded_hash, to_uniform
from clickscore.functions.vectors import dot, label_sign, sigmoid
from clickscore.operators.folds import is_training_example
from clickscore.schema import LABEL

DESCENT_MODELS = ("LRsgd", "SVM")


class GradientDescent(LinearFitState):
    """Gradient descent with learning rate ``step / sqrt(t)``, stopping when the weights converge."""

    def advance(self, gradient: np.ndarray | None) -> None:
        """Update the weights using the batch's mean gradient; skip the update for an empty batch."""
        self.steps += 1
        if gradient is None:
            return
        learning_rate = self.settings["step"] / math.sqrt(self.steps)
        penalty = learning_rate * self.settings["regParam"]
        decay = 1 - penalty if self.settings["regType"] == "l2" else 1
        weights = decay * self.weights - learning_rate * gradient
        if self.settings["regType"] == "l1":
            weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty, 0)
        if not np.isfinite(weights).all():
            raise ArithmeticError(
                f"{self.settings.model_type} diverged; choose a smaller step"
            )
        tolerance = self.settings["convergenceTol"] * max(np.linalg.norm(weights), 1)
        self.converged = (
            self.steps > 1 and np.linalg.norm(weights - self.weights) < tolerance
        )
        self.weights = weights

    def slope(self, weights: Sequence[Column], iteration: Column) -> Column:
        """Return the loss derivative with respect to the margin, or null for rows not in the batch."""
        margin = dot(self.features, weights)
        label = F.col(LABEL)
        if self.settings.model_type == "SVM":
            sign = label_sign(label)
            slope = F.when(sign * margin < 1, -sign).otherwise(0.0)
        else:
            slope = sigmoid(margin) - label
        if self.settings["miniBatchFraction"] < 1:
            row_hash = seeded_hash(
                "batch", self.settings["seed"], iteration, *self.features, LABEL
            )
            slope = F.when(
                to_uniform(row_hash) < self.settings["miniBatchFraction"], slope
            )
        return F.when(is_training_example(self.held_out), slope)


def descend(examples: DataFrame, fits: Sequence[GradientDescent]) -> None:
    """Run gradient descent until each fit converges or reaches its iteration limit."""
    with many_passes(examples) as rows:
        while active_fits := [fit for fit in fits if not fit.finished]:
            gradient_pass = _GradientPass(rows, active_fits)
            while not any(fit.finished for fit in active_fits):
                for fit, gradient in zip(active_fits, gradient_pass.run(), strict=True):
                    fit.advance(gradient)


class _GradientPass:
    """A single aggregation that computes each fit's mean gradient at its current weights."""

    def __init__(self, examples: DataFrame, fits: Sequence[GradientDescent]):
        self._examples = examples
        self._fits = fits
        [iteration], offset = get_state_columns(0, 1), 1
        slopes, sums = [], []
        for i, fit in enumerate(fits):
            slopes.append(
                fit.slope(
                    get_state_columns(offset, len(fit.features)), iteration
                ).alias(f"slope_{i}")
            )
            offset += len(fit.features)
            slope = F.col(f"slope_{i}")
            sums.append(
                F.array(
                    F.count(slope), *(F.sum(slope * F.col(f)) for f in fit.features)
                )
            )
        self._slopes = slopes
        self._sums = F.array(*sums).alias("sums")

    def run(self) -> list[np.ndarray | None]:
        state = [
            self._fits[0].steps,
            *np.concatenate([fit.weights for fit in self._fits]),
        ]
        rows = with_state(self._examples, state).select("*", *self._slopes)
        [(sums,)] = rows.select(self._sums).collect()
        return [
            np.array(gradient) / count if count else None for count, *gradient in sums
        ]


def compute_max_abs(examples: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's maximum absolute value, or 1 if that maximum is 0."""
    max_abs = examples.agg(
        *(F.max(F.abs(F.col(name).cast("double"))) for name in features)
    )
    return {
        name: value or 1.0
        for name, value in zip(features, max_abs.first(), strict=True)
    }


def scale_features(examples: DataFrame, divisors: dict[str, float]) -> DataFrame:
    return examples.withColumns(
        {name: F.col(name) / value for name, value in divisors.items()}
    )
