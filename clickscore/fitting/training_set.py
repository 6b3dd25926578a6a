"""Train and validate any of the classifiers on a shared, materialised training set."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.concurrency import map_concurrently
from clickscore.fitting import regression_tree
from clickscore.fitting.boosting import boost
from clickscore.fitting.descent import DESCENT_MODELS, GradientDescent, descend
from clickscore.fitting.forest import fit_forest
from clickscore.fitting.logistic import ProximalNewton, fit_by_lbfgs, fit_by_newton
from clickscore.fitting.mllib_boosting import boost_by_levels
from clickscore.fitting.passes import FitSpec, LinearFitState
from clickscore.models import Classifier, Clusters
from clickscore.operators.features import with_cluster
from clickscore.operators.folds import FOLD, FOLDS, SEED, with_fold
from clickscore.operators.prediction import with_prediction
from clickscore.operators.trees import broadcast_node_budget
from clickscore.schema import LABEL
from clickscore.sources.scratch import materialise

Trainer = Callable[[DataFrame, Sequence[FitSpec]], Sequence[Classifier]]


def _train_separately(
    train: Callable, examples: DataFrame, specs: Sequence[FitSpec]
) -> list[Classifier]:
    return [
        train(examples.where(spec.learns_from()), spec.features, spec.settings)
        for spec in specs
    ]


def _train_jointly(
    state_cls: type[LinearFitState],
    optimize: Callable,
    examples: DataFrame,
    specs: Sequence[FitSpec],
) -> list[Classifier]:
    states = [state_cls(spec.settings, spec.features, spec.held_out) for spec in specs]
    optimize(examples, states)
    return [state.model for state in states]


def _select_trainer(spec: FitSpec) -> tuple[Trainer, Hashable | None]:
    """Return the trainer and a key grouping fits that can share data passes (None if it cannot)."""
    settings = spec.settings
    if settings.model_type in DESCENT_MODELS:
        return partial(_train_jointly, GradientDescent, descend), GradientDescent
    if settings.model_type == "LRlbfgs" and settings["solver"] == "newton":
        return partial(_train_jointly, ProximalNewton, fit_by_newton), ProximalNewton
    if settings.model_type == "GBDT" and settings["maxDepth"] == regression_tree.DEPTH:
        return boost, (spec.features, settings["maxBins"], *settings.categories.items())
    train = {"RF": fit_forest, "GBDT": boost_by_levels, "LRlbfgs": fit_by_lbfgs}
    return partial(_train_separately, train[settings.model_type]), None


@dataclass(frozen=True)
class ValidationResult:
    """A model's validation metrics on its held-out fold."""

    fit: FitSpec
    model: Classifier
    valid_rows: int
    correct_rows: int

    @property
    def accuracy(self) -> float:
        return self.correct_rows / self.valid_rows


@dataclass(frozen=True)
class TrainingSet:
    """Examples with fold assignments, materialised once so that no fit repeats the deduplication."""

    rows: DataFrame
    fold_sizes: tuple[int, ...]
    positives: int

    @classmethod
    def of(
        cls, examples: DataFrame, num_folds: int = FOLDS, seed: int = SEED
    ) -> "TrainingSet":
        df = materialise(with_fold(examples, num_folds, seed), "examples")
        fold_sizes_expr = F.array(
            *(F.count_if(F.col(FOLD) == fold) for fold in range(num_folds))
        )
        fold_sizes, positives = df.agg(fold_sizes_expr, F.sum(LABEL)).first()
        if not any(fold_sizes):
            raise ValueError("there are no valid examples to train on")
        return cls(df, tuple(fold_sizes), positives)

    @property
    def size(self) -> int:
        return sum(self.fold_sizes)

    def clustered(self, clusters: Clusters | None) -> "TrainingSet":
        return replace(self, rows=with_cluster(self.rows, clusters))

    def fit(self, specs: Sequence[FitSpec]) -> list[Classifier]:
        """Fit the models concurrently and return them in the order of ``specs``."""
        jobs = defaultdict(dict)
        for idx, spec in enumerate(specs):
            self._check(spec)
            _, group_key = _select_trainer(spec)
            jobs[group_key or idx][idx] = spec
        results = map_concurrently(self.rows.sparkSession, self._train, jobs.values())
        models = {idx: model for result in results for idx, model in result.items()}
        return [models[idx] for idx in range(len(specs))]

    def _check(self, spec: FitSpec) -> None:
        if any(
            idx not in range(len(spec.features)) for idx in spec.settings.categories
        ):
            raise ValueError(
                f"categorical features must be numbered within {spec.features}"
            )
        if spec.held_out is not None and self.fold_sizes[spec.held_out] in (
            0,
            self.size,
        ):
            raise ValueError(
                f"fold {spec.held_out} holds {self.fold_sizes[spec.held_out]} of {self.size} "
                "examples, which leaves the validation set or the training set empty"
            )

    def _train(self, job: dict[int, FitSpec]) -> dict[int, Classifier]:
        specs = list(job.values())
        train, _ = _select_trainer(specs[0])
        return dict(zip(job, train(self.rows, specs), strict=True))

    def measure(
        self, specs: Sequence[FitSpec], models: Sequence[Classifier]
    ) -> list[ValidationResult]:
        """Count each model's correct predictions on its held-out fold in a single pass."""
        df = self.rows.where(
            F.col(FOLD).isin(sorted({spec.held_out for spec in specs}))
        )
        pred_cols = [f"result_{idx}" for idx in range(len(specs))]
        node_budget = broadcast_node_budget(models)
        for name, spec, model in zip(pred_cols, specs, models, strict=True):
            df = with_prediction(df, model, name, ~spec.learns_from(), node_budget)
        counts = df.agg(
            *(F.count_if(F.col(name) == F.col(LABEL)) for name in pred_cols)
        ).first()
        return [
            ValidationResult(spec, model, self.fold_sizes[spec.held_out], num_correct)
            for spec, model, num_correct in zip(specs, models, counts, strict=True)
        ]

    def validate(self, specs: Sequence[FitSpec]) -> list[ValidationResult]:
        return self.measure(specs, self.fit(specs))
