"""Save and load models by name."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from clickscore.concurrency import map_concurrently
from clickscore.models import Classifier, Clusters, LinearModel, Model, TreeEnsemble
from clickscore.schema import TREE_NODES_SCHEMA, feature_names
from clickscore.settings import (
    CLASSIFIERS,
    KMEANS,
    LINEAR_MODELS,
    MODEL_NAMES,
    Settings,
    check_classifier,
)
from clickscore.sources.commit_log import CommitLog
from clickscore.sources.filesystem import escape_glob


class ModelNotFoundError(LookupError):
    """Raised when the store has no fully saved model with the requested name."""


class ModelSource(ABC):
    """Base class for sources that load models by name."""

    spark: SparkSession

    @abstractmethod
    def feature_counts(self) -> dict[str, int]:
        """Return the feature count of each available model, keyed by name."""

    @abstractmethod
    def load(self, name: str) -> Model:
        """Load the named model, or raise ``ModelNotFoundError``."""

    def names(self) -> list[str]:
        return list(self.feature_counts())

    def classifier_names(self, clustering: bool = True) -> list[str]:
        """List the classifiers that are compatible with the ``clustering`` setting."""
        counts = self.feature_counts()
        return [
            name
            for name in CLASSIFIERS
            if counts.get(name) == len(feature_names(clustering))
        ]

    def load_clusters(self) -> Clusters:
        return self.load(KMEANS)

    def load_classifier(self, model_type: str, clustering: bool = True) -> Classifier:
        """Load a classifier and check that it was trained with the same ``clustering`` setting."""
        model = self.load(check_classifier(model_type))
        if model.features != feature_names(clustering):
            raise ValueError(
                f"{model_type} in {self} takes {len(model.features)} features, but clustering "
                f"{'on' if clustering else 'off'} gives {len(feature_names(clustering))}"
            )
        return model

    def load_classifiers(
        self, model_types: Iterable[str] = CLASSIFIERS, clustering: bool = True
    ) -> dict[str, Classifier]:
        return {name: self.load_classifier(name, clustering) for name in model_types}

    def load_usable(self) -> tuple[dict[str, Classifier], Clusters | None]:
        """Load all usable classifiers, with or without clustering, and the KMeans model if any."""
        clusters = self.load_clusters() if KMEANS in self.names() else None
        usable = self.classifier_names(False) + (
            self.classifier_names() if clusters else []
        )
        if not usable:
            raise ModelNotFoundError(f"{self} holds no classifier that can score")
        return {
            name: self.load(name) for name in CLASSIFIERS if name in usable
        }, clusters

    def _not_found(self, name: str) -> ModelNotFoundError:
        available = ", ".join(self.names()) or "nothing"
        return ModelNotFoundError(f"{self} has no model {name!r}; it holds {available}")


class ModelStore(ModelSource):
    """A versioned model store with one subdirectory per model name.

    A model becomes visible once its commit record, which is written last, exists. Cluster centres
    and weights are stored in that record; tree nodes go in a Parquet table alongside it.
    Overwriting adds a new version, so jobs that have loaded the previous one keep working.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __str__(self) -> str:
        return f"model store {self.path}"

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/{name}")

    def _record(self, name: str) -> dict[str, Any]:
        return self._log(name).latest().content if name in MODEL_NAMES else {}

    def __contains__(self, name: str) -> bool:
        return bool(self._record(name))

    def feature_counts(self) -> dict[str, int]:
        records = {name: self._record(name) for name in MODEL_NAMES}
        return {
            name: len(record["features"]) for name, record in records.items() if record
        }

    def notes(self, name: str) -> dict[str, Any]:
        """Return the custom metadata saved with the model's current version."""
        return self._record(name).get("notes", {})

    def save(
        self,
        model: Model,
        overwrite: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> bool:
        """Save a model under its type name; return False if one exists and ``overwrite`` is off."""
        log = self._log(model.model_type)
        latest_commit = log.latest()
        if latest_commit.version and not overwrite:
            return False
        record = {
            "features": model.features,
            "settings": model.settings and model.settings.reported,
            "notes": dict(notes or {}),
        }
        log.append(record | self._write_parameters(model), after=latest_commit)
        return True

    def _write_parameters(self, model: Model) -> dict[str, Any]:
        if isinstance(model, Clusters):
            return {"centres": model.centres}
        if isinstance(model, LinearModel):
            return {"weights": model.weights}
        nodes_dir = f"nodes-{uuid.uuid4().hex}"
        model.nodes.write.parquet(f"{self.path}/{model.model_type}/{nodes_dir}")
        return {
            "nodes": nodes_dir,
            "num_trees": model.num_trees,
            "num_nodes": model.num_nodes,
        }

    def load(self, name: str) -> Model:
        record = self._record(name)
        if not record:
            raise self._not_found(name)
        features = tuple(record["features"])
        settings = record["settings"] and Settings(name, record["settings"])
        if name == KMEANS:
            return Clusters(tuple(map(tuple, record["centres"])), features, settings)
        if name in LINEAR_MODELS:
            return LinearModel(name, features, tuple(record["weights"]), settings)
        nodes_path = escape_glob(f"{self.path}/{name}/{record['nodes']}")
        nodes = self.spark.read.schema(TREE_NODES_SCHEMA).parquet(nodes_path)
        return TreeEnsemble(
            name, features, nodes, record["num_trees"], record["num_nodes"], settings
        )

    def copy_from(
        self, source: ModelSource, names: Iterable[str] | None = None
    ) -> "ModelStore":
        """Copy the named models (all by default) from ``source``, skipping existing ones."""
        models = [
            source.load(name) for name in (source.names() if names is None else names)
        ]
        map_concurrently(self.spark, self.save, models)
        return self
