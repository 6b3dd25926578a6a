"""K-means on weighted points.

Examples are first grouped and counted by the clustering columns, which leaves the objective
unchanged. For weekday and hour that gives at most 168 points regardless of the number of clicks,
so the whole fit takes one pass over the data. When there are too many points to collect, each
iteration is a Spark aggregation shared by all random initialisations. Either way, every
initialisation is fitted and ranked on all points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.fitting.passes import many_passes, get_state_columns, with_state
from clickscore.functions.hashing import seeded_hash, to_uniform
from clickscore.functions.vectors import nearest_centre
from clickscore.models import Clusters
from clickscore.schema import SLOT
from clickscore.settings import KMEANS, Settings

WEIGHT_COLUMN = "examples"

# Maximum number of points to keep on the driver.
SUMMARY_POINTS = 4096

# Multiple random initialisations guard against a poor local optimum.
RANDOM_STARTS = 10

Centres = Sequence[Sequence[float]]

# Maps each set of centres to one row per cluster: total weight, then weighted coordinate sums.
ClusterTotalsFn = Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]]


def to_weighted_points(examples: DataFrame, columns: Sequence[str] = SLOT) -> DataFrame:
    """Group by ``columns`` and append each group's row count as the ``examples`` column."""
    return examples.groupBy(*columns).agg(F.count("*").alias(WEIGHT_COLUMN))


@dataclass(frozen=True)
class PointSummary:
    """Sorted weighted points: the full set if it is small, else a sample for initialisation."""

    columns: tuple[str, ...]
    points: np.ndarray
    weights: np.ndarray
    is_complete: bool

    @classmethod
    def of(cls, points_df: DataFrame, seed: int = 0) -> "PointSummary":
        """Collect a priority sample (Duffield et al., 2007), which keeps weighted sums unbiased."""
        columns = tuple(points_df.columns[:-1])
        priority = F.col(WEIGHT_COLUMN) / (
            1 - to_uniform(seeded_hash("start", seed, *columns))
        )
        ranked_df = points_df.withColumn("priority", priority).orderBy(
            F.desc("priority"), *columns
        )
        rows = ranked_df.limit(SUMMARY_POINTS + 1).collect()
        is_complete = len(rows) <= SUMMARY_POINTS
        min_weight = 0 if is_complete else rows.pop().priority
        matrix = np.array(sorted(rows), dtype=float).reshape(-1, len(columns) + 2)
        return cls(
            columns, matrix[:, :-2], np.maximum(matrix[:, -2], min_weight), is_complete
        )

    def _distances(self, centres: Centres) -> np.ndarray:
        return np.square(self.points[:, None] - np.array(centres)).sum(axis=2)

    def totals(self, centres: Centres) -> np.ndarray:
        """Return each cluster's total weight, followed by its weighted coordinate sums."""
        assignments = self._distances(centres).argmin(axis=1)
        member_weights = (
            assignments == np.arange(len(centres))[:, None]
        ) * self.weights
        return np.column_stack(
            [member_weights.sum(axis=1), member_weights @ self.points]
        )

    def cost(self, centres: Centres) -> float:
        """Return the weighted sum of squared distances to the nearest centre."""
        return float(self.weights @ self._distances(centres).min(axis=1))

    def starts(self, settings: Settings) -> list[np.ndarray]:
        """Sample several sets of up to k distinct points to use as initial centres."""
        if not len(self.points):
            raise ValueError("there are no examples to cluster")
        rng = np.random.default_rng(settings["seed"])
        k = min(settings["k"], len(self.points))
        probabilities = self.weights / self.weights.sum()
        return [
            rng.choice(self.points, k, False, probabilities)
            for _ in range(RANDOM_STARTS)
        ]

    def totals_of_each(self, candidates: Sequence[Centres]) -> list[np.ndarray]:
        return [self.totals(centres) for centres in candidates]

    def best_centres(self, settings: Settings) -> Centres:
        return _fit_best_centres(self.totals_of_each, self.starts(settings), settings)


def run_lloyd(
    totals_fn: ClusterTotalsFn, starts: Sequence[Centres], settings: Settings
) -> list[tuple[Centres, int]]:
    """Run Lloyd's algorithm from each set of initial centres.

    Returns the final centres and iteration count of each run. Ties go to the lowest cluster index,
    and an empty cluster keeps its previous centre.
    """
    centres = np.array(starts, dtype=float)
    iterations = np.zeros(len(starts), int)
    active = np.arange(len(starts))
    while len(active) and iterations.max() < settings["maxIterations"]:
        sizes, sums = np.dsplit(np.array(totals_fn(centres[active])), [1])
        means = np.divide(sums, sizes, out=centres[active], where=sizes > 0)
        max_shift = np.linalg.norm(means - centres[active], axis=2).max(axis=1)
        centres[active], iterations[active] = means, iterations[active] + 1
        active = active[max_shift > settings["epsilon"]]
    return [
        (tuple(map(tuple, c)), n) for c, n in zip(centres.tolist(), iterations.tolist())
    ]


def _fit_best_centres(
    totals_fn: ClusterTotalsFn, starts: Sequence[Centres], settings: Settings
) -> Centres:
    """Return the lowest-cost fitted centres, omitting the points' constant squared-norm term."""
    candidates = [centres for centres, _ in run_lloyd(totals_fn, starts, settings)]
    centres = np.array(candidates)
    sizes, sums = np.dsplit(np.array(totals_fn(centres)), [1])
    return candidates[
        (centres * (sizes * centres - 2 * sums)).sum(axis=(1, 2)).argmin()
    ]


def fit_kmeans(points_df: DataFrame, settings: Settings | None = None) -> Clusters:
    """Fit Euclidean k-means on ``to_weighted_points`` output, without scaling or wraparound.

    MLlib's random initialisation depends on partitioning and it does not accept initial centres,
    so MLlib is used only for ``k-means||``.
    """
    settings = settings or Settings(KMEANS)
    summary = PointSummary.of(points_df, settings["seed"])
    starts = summary.starts(settings)
    if settings["initializationMode"] == "k-means||" and len(starts[0]) > 1:
        centres = _init_centres_parallel(points_df, settings)
    elif summary.is_complete:
        centres = summary.best_centres(settings)
    else:
        with many_passes(points_df) as df:
            centres = _fit_best_centres(
                _make_spark_totals_fn(df, len(starts[0])), starts, settings
            )
    return Clusters(centres, summary.columns, settings)


def _make_spark_totals_fn(points_df: DataFrame, k: int) -> ClusterTotalsFn:
    columns = points_df.columns[:-1]
    weight = F.col(WEIGHT_COLUMN)
    centres = [get_state_columns(1 + i * len(columns), len(columns)) for i in range(k)]
    group_key = (
        get_state_columns(0, 1)[0] * k + nearest_centre(columns, centres)
    ).cast("int")
    sums = F.array(F.sum(weight), *(F.sum(weight * F.col(name)) for name in columns))

    def compute_totals(candidates: Sequence[np.ndarray]) -> np.ndarray:
        states = ([i, *candidate.ravel()] for i, candidate in enumerate(candidates))
        totals = np.zeros((len(candidates) * k, len(columns) + 1))
        for key, values in (
            with_state(points_df, *states).groupBy(group_key).agg(sums).collect()
        ):
            totals[key] = values
        return totals.reshape(len(candidates), k, -1)

    return compute_totals


def _init_centres_parallel(points_df: DataFrame, settings: Settings) -> Centres:
    estimator = KMeans(
        k=settings["k"],
        maxIter=settings["maxIterations"],
        initSteps=settings["initializationSteps"],
        tol=settings["epsilon"],
        seed=settings["seed"],
        weightCol=WEIGHT_COLUMN,
    )
    vector = array_to_vector(F.array(*points_df.columns[:-1]).cast("array<double>"))
    model = estimator.fit(points_df.select(vector.alias("features"), WEIGHT_COLUMN))
    return tuple(tuple(centre.tolist()) for centre in model.clusterCenters())
