"""Model names and their hyperparameters."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

KMEANS = "KMeans"
TREE_MODELS = ("RF", "GBDT")
LINEAR_MODELS = ("LRsgd", "LRlbfgs", "SVM")
CLASSIFIERS = (*TREE_MODELS, *LINEAR_MODELS)
MODEL_NAMES = (KMEANS, *CLASSIFIERS)
DEFAULT_CLASSIFIER = "LRlbfgs"

MAX_TREE_DEPTH = 30
MAX_BINS = 63

# Default hyperparameters per model, keyed by the MLlib names used in reports.
DEFAULTS = {
    "RF": {"categoricalFeaturesInfo": {}, "numTrees": 20, "maxDepth": 30},
    "GBDT": {
        "categoricalFeaturesInfo": {},
        "learningRate": 0.1,
        "numIterations": 100,
        "loss": "leastSquaresError",
    },
    "LRsgd": {
        "iterations": 100,
        "step": 0.1,
        "miniBatchFraction": 1.0,
        "regParam": 0.1,
        "regType": "l2",
    },
    "LRlbfgs": {"iterations": 100, "regParam": 0.0, "regType": "l2"},
    "SVM": {
        "iterations": 100,
        "step": 0.1,
        "regParam": 0.01,
        "miniBatchFraction": 1.0,
        "regType": "l2",
    },
    "KMeans": {
        "k": 5,
        "maxIterations": 100,
        "initializationMode": "random",
        "seed": 50,
        "initializationSteps": 2,
        "epsilon": 1e-4,
    },
}

# Hyperparameters that are rarely changed. Reports show them only when they are overridden.
ADVANCED_DEFAULTS = {
    "RF": {"maxBins": 32, "seed": 42},
    "GBDT": {"maxDepth": 3, "maxBins": 32, "seed": 42},
    "LRsgd": {"convergenceTol": 1e-3, "seed": 42},
    "LRlbfgs": {"tolerance": 1e-10, "solver": "newton"},
    "SVM": {"convergenceTol": 1e-3, "seed": 42},
    "KMeans": {},
}

_CHOICES = {
    "loss": ("leastSquaresError", "leastAbsoluteError", "logLoss"),
    "regType": ("l2", "l1", None),
    "solver": ("newton", "l-bfgs"),
    "initializationMode": ("random", "k-means||"),
}

_RANGES = {
    "numTrees": (1, float("inf")),
    "numIterations": (1, float("inf")),
    "iterations": (1, float("inf")),
    "maxIterations": (1, float("inf")),
    "k": (1, float("inf")),
    "maxDepth": (0, MAX_TREE_DEPTH),
    "maxBins": (2, MAX_BINS),
    "miniBatchFraction": (0, 1),
    "learningRate": (0, 1),
    "regParam": (0, float("inf")),
    "step": (0, float("inf")),
}


def check_classifier(model_type: str) -> str:
    """Validate that ``model_type`` is a known classifier (case-sensitive) and return it."""
    if model_type not in CLASSIFIERS:
        raise ValueError(
            f"unknown model type {model_type!r}; choose from {', '.join(CLASSIFIERS)}"
        )
    return model_type


@dataclass(frozen=True)
class Settings:
    """A model's hyperparameters: the defaults merged with validated overrides."""

    model_type: str
    overrides: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.model_type != KMEANS:
            check_classifier(self.model_type)
        for name, value in self.overrides.items():
            self._check(name, value)
        for feature_index, arity in self.categories.items():
            if not 2 <= arity <= self["maxBins"]:
                raise ValueError(
                    f"feature {feature_index} must have 2 to maxBins categories"
                )

    def _check(self, name: str, value: Any) -> None:
        if (
            name not in DEFAULTS[self.model_type]
            and name not in ADVANCED_DEFAULTS[self.model_type]
        ):
            raise ValueError(f"{self.model_type} has no setting {name!r}")
        if name in _CHOICES and value not in _CHOICES[name]:
            raise ValueError(f"{name} must be one of {_CHOICES[name]}, not {value!r}")
        if name in _RANGES and not _RANGES[name][0] <= value <= _RANGES[name][1]:
            raise ValueError(f"{name} must lie within {_RANGES[name]}, not {value!r}")

    def __getitem__(self, name: str) -> Any:
        return {**ADVANCED_DEFAULTS[self.model_type], **self.reported}[name]

    @property
    def reported(self) -> dict[str, Any]:
        """The hyperparameters recorded in reports and saved models."""
        return {**DEFAULTS[self.model_type], **self.overrides}

    @property
    def categories(self) -> dict[int, int]:
        """The number of categories per declared categorical feature, keyed by feature index."""
        categorical_info = self.reported.get("categoricalFeaturesInfo", {})
        return {
            int(feature_index): arity
            for feature_index, arity in categorical_info.items()
        }

    def to_json(self) -> str:
        return json.dumps(self.reported)
