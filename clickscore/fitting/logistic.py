"""Logistic regression without intercept, fitted to its minimum (the model type LRlbfgs).

What a fit costs at scale is its passes over the examples. With eight features, the loss's whole
curvature is a small matrix, so Newton's method needs about ten passes where L-BFGS needs several
times as many, and all folds and penalties share them. Both reach the same weights; the setting
``solver`` selects MLlib's L-BFGS instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.fitting.passes import LinearFitState
from clickscore.fitting.task_sums import BatchAggregator, TreeAggregator
from clickscore.models import LinearModel
from clickscore.operators.features import labelled_vectors
from clickscore.operators.folds import FOLD
from clickscore.schema import LABEL
from clickscore.settings import Settings

_BACKTRACK_FACTOR = 0.25
_ROUNDING_TOLERANCE = 1e-13
_MAX_SWEEPS = 10_000


class LossDerivatives(NamedTuple):
    """The mean log loss at some weights, with its first and second derivatives."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class Penalty:
    """``w @ ridge @ w / 2 - pull @ w + lasso @ |w|``; the ``pinned`` weights stay 0."""

    ridge: np.ndarray
    pull: np.ndarray | float = 0.0
    lasso: np.ndarray | float = 0.0
    pinned: np.ndarray | bool = False

    @classmethod
    def standardised(cls, settings: Settings, spreads: np.ndarray) -> "Penalty":
        """As in MLlib: each weight counts times its feature's spread, and constants get none."""
        strength = settings["regParam"]
        kind = settings["regType"]
        ridge = np.diag(strength * spreads**2 * (kind == "l2"))
        return cls(
            ridge, lasso=strength * spreads * (kind == "l1"), pinned=spreads == 0
        )

    def at(self, weights: np.ndarray) -> float:
        smooth = weights @ (self.ridge @ weights / 2 - self.pull)
        return float(smooth + np.sum(self.lasso * np.abs(weights)))


class ProximalNewton(LinearFitState):
    """Each step goes to the minimum of the loss's quadratic approximation plus the penalty."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.penalty = Penalty(np.diag(self.weights))
        self.shape: LossDerivatives | None = None
        self._best_weights, self._best_objective = self.weights, math.inf
        self._first_curvature: np.ndarray | None = None

    def advance(self, shape: LossDerivatives) -> None:
        """Step on from the current weights or, if they overshot, most of the way back."""
        self.steps += 1
        objective = shape.loss + self.penalty.at(self.weights)
        if objective > self._best_objective + _ROUNDING_TOLERANCE:
            self.weights = self._best_weights + _BACKTRACK_FACTOR * (
                self.weights - self._best_weights
            )
            return
        self.shape, self._best_weights, self._best_objective = (
            shape,
            self.weights,
            objective,
        )
        gradient = (
            shape.gradient + self.penalty.ridge @ self.weights - self.penalty.pull
        )
        curvature = shape.curvature + self.penalty.ridge
        step = self._step(gradient, curvature)
        self.weights = self.weights + step
        # One extreme code can hold a weight back until its example's loss has all but vanished.
        # Such steps gain next to nothing, but they are not small by the first curvature.
        if self.steps == 1:
            self._first_curvature = curvature
        sizes = [
            step @ bends @ step / 2 for bends in (curvature, self._first_curvature)
        ]
        self.converged = (
            max(sizes[0], min(sizes[1], shape.loss)) <= self.settings["tolerance"]
        )

    def _step(self, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        free = np.flatnonzero(
            (curvature.diagonal() > 0) & np.logical_not(self.penalty.pinned)
        )
        if np.any(self.penalty.lasso):
            return self._lasso_step(gradient, curvature, free)
        # Solving on a unit diagonal keeps the precision that the ip code would otherwise take.
        step = np.zeros_like(gradient)
        scale = np.sqrt(curvature.diagonal()[free])
        scaled = curvature[np.ix_(free, free)] / scale / scale[:, None]
        step[free] = -np.linalg.lstsq(scaled, gradient[free] / scale)[0] / scale
        return step

    def _lasso_step(
        self, gradient: np.ndarray, curvature: np.ndarray, free: np.ndarray
    ) -> np.ndarray:
        """Coordinate descent (Friedman et al., 2010), which makes weights exactly 0."""
        step = np.zeros_like(gradient)
        for _ in range(_MAX_SWEEPS):
            before = step.copy()
            for no in free:
                slope = gradient[no] + curvature[no] @ step
                bend = curvature[no, no]
                weight = self.weights[no] + step[no] - slope / bend
                shrunk = max(abs(weight) - self.penalty.lasso[no] / bend, 0)
                step[no] = math.copysign(shrunk, weight) - self.weights[no]
            if np.square(step - before) @ curvature.diagonal() < 1e-24:
                break
        return step


class LossPass:
    """Measures the loss for several fits at once, each on the examples that it learns from."""

    def __init__(self, examples: DataFrame, features: Sequence[str]):
        self._features = list(features)
        fold = F.col(FOLD) if FOLD in examples.columns else F.lit(0).alias(FOLD)
        self._rows = examples.select(*features, LABEL, fold)
        self._sums = TreeAggregator(self._rows)

    def spreads(self, fits: Sequence[ProximalNewton]) -> list[np.ndarray]:
        """The sample standard deviations of each fit's features."""
        folds = F.array(
            *(F.lit(fold).cast("int") for fold in {fit.held_out for fit in fits})
        )
        rows = self._rows.withColumn("held_out", F.explode(folds))
        rows = rows.where(~F.col(FOLD).eqNullSafe(F.col("held_out")))
        spreads = F.array(
            *(F.coalesce(F.stddev(name), F.lit(0.0)) for name in self._features)
        )
        found = dict(rows.groupBy("held_out").agg(spreads).collect())
        return [np.array(found[fit.held_out])[self._places(fit)] for fit in fits]

    def shapes(self, fits: Sequence[ProximalNewton]) -> list[LossDerivatives]:
        """The loss around each fit's current weights."""
        size, shapes = len(self._features), []
        weights = np.zeros((len(fits), size))
        for own, fit in zip(weights, fits, strict=True):
            own[self._places(fit)] = fit.weights
        totals = self._sums.of(
            _make_loss_aggregator(weights, [fit.held_out for fit in fits])
        )
        for fit, sums in zip(fits, np.split(totals, len(fits)), strict=True):
            [loss], gradient, curvature = np.split(sums[1:] / sums[0], [1, 1 + size])
            own = self._places(fit)
            curvature = curvature.reshape(size, size)
            shapes.append(
                LossDerivatives(loss, gradient[own], curvature[np.ix_(own, own)])
            )
        return shapes

    def minimise(self, fits: Sequence[ProximalNewton]) -> None:
        """Advance the fits until each has converged or used up its iterations."""
        while running := [fit for fit in fits if not fit.finished]:
            for fit, shape in zip(running, self.shapes(running), strict=True):
                fit.advance(shape)

    def _places(self, fit: ProximalNewton) -> list[int]:
        return [self._features.index(name) for name in fit.features]


def _make_loss_aggregator(
    weights: np.ndarray, held_out: Sequence[int | None]
) -> BatchAggregator:
    """Per fit, a batch's count and its summed loss, gradient and curvature.

    The curvature is one matrix product, which is several times faster than as many aggregates.
    """

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        table = np.array([column.to_numpy() for column in batch.columns], float)
        x = table[:-2]
        signs = 2 * table[-2] - 1
        folds = table[-1]
        sums = []
        for errors, fold in zip(-signs * (weights @ x), held_out, strict=True):
            used = (
                np.ones_like(folds) if fold is None else (folds != fold).astype(float)
            )
            # In terms of these odds, nothing overflows however large the margin is.
            odds = np.exp(-np.abs(errors))
            loss = used @ (np.maximum(errors, 0) + np.log1p(odds))
            slopes = -signs * used * np.where(errors > 0, 1, odds) / (1 + odds)
            bends = used * odds / (1 + odds) ** 2
            sums += [[used.sum(), loss], x @ slopes, (x * bends @ x.T).ravel()]
        return np.concatenate(sums)

    return measure


def fit_by_newton(examples: DataFrame, fits: Sequence[ProximalNewton]) -> None:
    """Take all the fits to their minimum together, under the penalties of their settings."""
    losses = LossPass(
        examples, list(dict.fromkeys(name for fit in fits for name in fit.features))
    )
    if penalised := [
        fit for fit in fits if fit.settings["regParam"] and fit.settings["regType"]
    ]:
        for fit, spreads in zip(penalised, losses.spreads(penalised), strict=True):
            fit.penalty = Penalty.standardised(fit.settings, spreads)
    losses.minimise(fits)


def fit_by_lbfgs(
    examples: DataFrame, features: Sequence[str], settings: Settings
) -> LinearModel:
    """One fit of the same objective by MLlib."""
    estimator = LogisticRegression(
        family="binomial",
        fitIntercept=False,
        maxIter=settings["iterations"],
        tol=settings["tolerance"],
        regParam=settings["regParam"] if settings["regType"] else 0.0,
        elasticNetParam=1.0 if settings["regType"] == "l1" else 0.0,
    )
    vectors = labelled_vectors(examples, features)
    fitted = estimator.fit(
        vectors.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = tuple(fitted.coefficients.toArray().tolist())
    return LinearModel(settings.model_type, tuple(features), weights, settings)
