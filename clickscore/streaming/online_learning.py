"""Incrementally train the SGD logistic regression model on each batch of labelled clicks.

No fixed step size suits both ip codes in the millions and weekdays below seven, so steps are
scaled by the Hessian of the loss. Earlier batches are summarised by their accumulated Hessian,
which regularises the weights towards their previous values (Chapelle and Li, 2011). A small batch
therefore changes the model only slightly, and no historical clicks need to be retained.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscore.fitting.logistic import LossPass, ProximalNewton, Penalty
from clickscore.functions.vectors import log_loss
from clickscore.models import LinearModel
from clickscore.operators.features import distinct_examples, with_cluster
from clickscore.operators.metrics import accuracy
from clickscore.operators.prediction import with_prediction
from clickscore.schema import LABEL
from clickscore.settings import Settings
from clickscore.sources.filesystem import FileSystem
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.model_store import ModelStore
from clickscore.sources.scratch import ScratchTable
from clickscore.streaming.batches import start_foreach_batch

MODEL_TYPE = "LRsgd"

# Stop iterating on a batch once a step improves the mean loss by less than this tolerance.
_BATCH_SOLVER_SETTINGS = Settings("LRlbfgs", {"tolerance": 1e-4})

# Losses and accuracy are measured before training on the batch; first_log_loss is the baseline
# computed with the stream's initial weights.
_PROGRESS_SCHEMA = (
    "batch_id bigint, examples bigint, first_log_loss double, log_loss double, accuracy double, "
    "weights array<double>"
)


@dataclass(frozen=True)
class OnlineLearner:
    """Incrementally trains the store's LRsgd model, saving a new version per batch.

    ``memory`` is the forgetting factor: the fraction of the accumulated Hessian retained after
    each batch. ``prior_examples`` is the effective sample size of the initial weights. The batch
    ID is saved with the weights, so replayed batches are skipped.
    """

    store: ModelStore
    progress_dir: str
    checkpoint_dir: str
    clustering: bool = True
    memory: float = 0.5
    prior_examples: int = 1000

    def start(self, clicks: DataFrame, interval: str | None = None) -> StreamingQuery:
        self.store.load_classifier(MODEL_TYPE, self.clustering)
        return start_foreach_batch(clicks, self.learn, self.checkpoint_dir, interval)

    def learn(self, clicks: DataFrame, batch_id: int) -> None:
        metadata = self.store.notes(MODEL_TYPE)
        state = metadata if metadata.get("stream") == self.checkpoint_dir else {}
        if batch_id <= state.get("batch_id", -1):
            return
        model = self.store.load_classifier(MODEL_TYPE, self.clustering)
        initial_model = replace(
            model, weights=tuple(state.get("first_weights", model.weights))
        )
        clusters = self.store.load_clusters() if self.clustering else None
        with ScratchTable(
            with_cluster(distinct_examples(clicks), clusters), "batch"
        ) as examples:
            metrics = _compute_metrics(examples, model, initial_model)
            if not metrics.examples:
                return
            prev_hessian = state.get("curvature")
            weights, hessian = self._update(
                model, examples, metrics.examples, prev_hessian
            )

        progress = (
            batch_id,
            metrics.examples,
            metrics.first_loss,
            metrics.loss,
            metrics.accuracy,
            weights,
        )
        progress_df = create_small_dataframe(
            self.store.spark, [progress], _PROGRESS_SCHEMA
        )
        progress_df.write.mode("overwrite").json(
            f"{self.progress_dir}/batch-{batch_id}"
        )
        state = {
            "stream": self.checkpoint_dir,
            "batch_id": batch_id,
            "first_weights": initial_model.weights,
            "curvature": hessian,
        }
        self.store.save(
            replace(model, weights=tuple(weights)), overwrite=True, notes=state
        )

    def _update(
        self,
        model: LinearModel,
        examples: DataFrame,
        batch_size: int,
        prev_hessian: list | None,
    ) -> tuple[list, list]:
        """Return the updated weights and the accumulated Hessian for the next batch."""
        solver = ProximalNewton(_BATCH_SOLVER_SETTINGS, model.features)
        loss_pass = LossPass(examples, model.features)
        solver.weights = np.array(model.weights)
        [loss_stats] = loss_pass.shapes([solver])
        prior_precision = (
            self.prior_examples * loss_stats.curvature
            if prev_hessian is None
            else np.array(prev_hessian)
        )
        settings = model.settings or Settings(MODEL_TYPE)
        l2_penalty = (
            settings["regParam"]
            * (settings["regType"] == "l2")
            * np.eye(len(prior_precision))
        )
        solver.penalty = Penalty(
            l2_penalty + prior_precision / batch_size,
            pull=prior_precision @ solver.weights / batch_size,
        )
        solver.advance(loss_stats)
        loss_pass.minimise([solver])
        return (
            solver.weights.tolist(),
            (
                self.memory * (prior_precision + batch_size * solver.shape.curvature)
            ).tolist(),
        )


def read_progress(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Return one row per training batch, with its metrics and the resulting weights."""
    if not FileSystem(spark).exists(progress_dir):
        return create_small_dataframe(spark, [], _PROGRESS_SCHEMA)
    return spark.read.schema(_PROGRESS_SCHEMA).json(
        progress_dir, recursiveFileLookup=True
    )


def _compute_metrics(
    examples: DataFrame, model: LinearModel, initial_model: LinearModel
) -> Row:
    metrics_df = with_prediction(examples, model).agg(
        F.count("*").alias("examples"),
        F.avg(log_loss(initial_model.margin(), F.col(LABEL))).alias("first_loss"),
        F.avg(log_loss(model.margin(), F.col(LABEL))).alias("loss"),
        accuracy().alias("accuracy"),
    )
    return metrics_df.first()
