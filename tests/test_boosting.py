import numpy as np
import pytest
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import GradientBoostedTrees
from pyspark.sql import functions as F

from clickscore.fitting import boosting, task_sums
from clickscore.fitting.mllib_boosting import boost_by_levels
from clickscore.fitting.passes import FitSpec
from clickscore.fitting.training_set import TrainingSet
from clickscore.operators.folds import with_fold
from clickscore.operators.metrics import accuracy
from clickscore.operators.prediction import with_margin, with_prediction
from clickscore.operators.tree_shape import with_depth
from clickscore.schema import BASE_FEATURES, EXAMPLE_SCHEMA, LABEL
from clickscore.settings import Settings
from tests.samples import example_rows, make_df, noisy_clicks, rows_of

EXAMPLES = example_rows(noisy_clicks(900))
HOURS_AS_CATEGORIES = {"categoricalFeaturesInfo": {6: 24}}
GRADIENTS = {
    "leastSquaresError": lambda sign, margin: 2 * (sign - margin),
    "logLoss": lambda sign, margin: 4 * sign / (1 + np.exp(2 * sign * margin)),
}


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(spark, EXAMPLES, EXAMPLE_SCHEMA).coalesce(1)


def reference_tree_predictions(
    x: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy tree over every feature and threshold, and return each row's leaf mean."""
    splits = [column <= value for column in x.T for value in np.unique(column)[:-1]]
    if not depth or not splits:
        return np.full(len(x), targets.mean())
    left_mask = min(
        splits, key=lambda mask: sum(targets[s].var() * s.sum() for s in (mask, ~mask))
    )
    predictions = np.zeros(len(x))
    for child_mask in (left_mask, ~left_mask):
        predictions[child_mask] = reference_tree_predictions(
            x[child_mask], targets[child_mask], depth - 1
        )
    return predictions


def reference_boosting_margins(data: np.ndarray, settings: Settings) -> np.ndarray:
    x = data[:, :7]
    signed_labels = 2.0 * data[:, 7] - 1
    margins = reference_tree_predictions(x, signed_labels, 3)
    for _ in range(settings["numIterations"] - 1):
        targets = GRADIENTS[settings["loss"]](signed_labels, margins)
        margins += settings["learningRate"] * reference_tree_predictions(x, targets, 3)
    return margins


def test_batched_fits_match_exact_greedy_reference(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_TASK_CELLS", 200)
    monkeypatch.setattr(task_sums, "MERGED_TASKS", 3)
    monkeypatch.setattr(boosting, "CACHED_PASSES", 7)
    # Low-cardinality features let the bins cover every threshold. Some rows are duplicates.
    data = np.array(EXAMPLES + EXAMPLES[:50]) % [20, 99, 99, 99, 20, 99, 99, 99]
    df = with_fold(make_df(spark, data.tolist(), EXAMPLE_SCHEMA))
    specs = [
        FitSpec(Settings("GBDT", {"numIterations": 12}), None, clustering=False),
        FitSpec(
            Settings("GBDT", {"numIterations": 4, "learningRate": 0.4}),
            1,
            clustering=False,
        ),
        FitSpec(
            Settings("GBDT", {"numIterations": 8, "loss": "logLoss"}),
            0,
            clustering=False,
        ),
    ]
    for spec, model in zip(specs, boosting.boost(df, specs), strict=True):
        scored = np.array(rows_of(with_margin(df.where(spec.learns_from()), model)))
        assert scored[:, -1] == pytest.approx(
            reference_boosting_margins(scored, spec.settings), abs=1e-9
        )
        assert model.num_trees == spec.settings["numIterations"]
        assert model.num_nodes == model.nodes.count()


@pytest.mark.parametrize(
    "overrides",
    [
        HOURS_AS_CATEGORIES,
        {"loss": "leastAbsoluteError"},
        {"loss": "logLoss", "learningRate": 0.5},
    ],
)
def test_boosted_tree_predictions_match_rdd_based_mllib(spark, examples, overrides):
    settings = Settings("GBDT", {"numIterations": 5, **overrides})
    points = spark.sparkContext.parallelize(
        [LabeledPoint(r[-1], r[:-1]) for r in EXAMPLES], 1
    )
    mllib_model = GradientBoostedTrees.trainClassifier(points, **settings.reported)
    expected = mllib_model.predict(points.map(lambda point: point.features)).collect()
    [boosted_model] = boosting.boost(examples, [FitSpec(settings, clustering=False)])
    for model in (boosted_model, boost_by_levels(examples, BASE_FEATURES, settings)):
        predictions_df = with_prediction(examples, model)
        assert [row[-1] for row in rows_of(predictions_df)] == expected
        assert (model.num_trees, model.num_nodes) == (5, model.nodes.count())
        assert predictions_df.agg(accuracy()).first()[0] > 0.85


@pytest.mark.parametrize(("labels", "margin"), [([1], 1.0), ([0, 1], 0.0)])
def test_constant_features_produce_single_leaf_trees(spark, labels, margin):
    df = make_df(
        spark, [(2**40, -1, 0, 0, 0, 6, 23, label) for label in labels], EXAMPLE_SCHEMA
    )
    [model] = boosting.boost(
        df, [FitSpec(Settings("GBDT", {"numIterations": 2}), clustering=False)]
    )
    assert (model.num_trees, model.num_nodes) == (2, 2)
    assert {row.margin for row in with_margin(df, model).collect()} == {margin}


def test_held_out_rows_do_not_leak_into_validation_model(examples):
    settings = Settings("GBDT", {"numIterations": 5})
    original_df = with_fold(examples)
    modified_df = original_df.withColumn(
        "ip", F.when(F.col("fold") == 0, 10**9).otherwise(F.col("ip"))
    )
    specs = [
        FitSpec(settings, None, clustering=False),
        FitSpec(settings, 0, clustering=False),
    ]
    original_nodes, modified_nodes = (
        np.array(rows_of(boosting.boost(df, specs)[1].nodes))
        for df in (original_df, modified_df)
    )
    assert original_nodes == pytest.approx(modified_nodes, abs=1e-12)


def test_cache_eviction_does_not_change_trees(spark, examples, monkeypatch):
    specs = [FitSpec(Settings("GBDT", {"numIterations": 5}), clustering=False)]
    [baseline_model] = boosting.boost(examples, specs)
    original_aggregate = task_sums.TreeAggregator.of

    def evict_and_aggregate(aggregator, stats_fn):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            block_manager_master = (
                spark.sparkContext._jsc.sc().env().blockManager().master()
            )
            block_manager_master.removeRdd(cached_rdd.id(), True)
        return original_aggregate(aggregator, stats_fn)

    monkeypatch.setattr(boosting, "CACHED_PASSES", 3)
    monkeypatch.setattr(task_sums.TreeAggregator, "of", evict_and_aggregate)
    [recomputed_model] = boosting.boost(examples, specs)
    assert np.array(rows_of(recomputed_model.nodes)) == pytest.approx(
        np.array(rows_of(baseline_model.nodes))
    )


def test_max_depth_is_configurable(examples):
    settings_grid = [
        Settings("GBDT", {"numIterations": 2, "maxDepth": depth}) for depth in (1, 3, 4)
    ]
    models = TrainingSet.of(examples).fit(
        [FitSpec(settings, clustering=False) for settings in settings_grid]
    )
    depths = [max(rows_of(with_depth(model.nodes).select("depth"))) for model in models]
    assert depths == [(1,), (3,), (4,)]


def count_collected_task_totals(examples, specs, monkeypatch) -> set[int]:
    """Train with many tasks per pass and return the distinct row counts collected to the driver."""
    original_to_arrow = type(examples).toArrow
    row_counts = set()

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        row_counts.add(len(table))
        return table

    monkeypatch.setattr(boosting, "MAX_TASK_CELLS", 100)
    monkeypatch.setattr(type(examples), "toArrow", spy_to_arrow)
    boosting.boost(with_fold(examples), specs)
    return row_counts


def test_pass_with_multiple_losses_collects_one_aggregate(examples, monkeypatch):
    settings_grid = [
        Settings("GBDT", {"numIterations": 2, "loss": loss}) for loss in GRADIENTS
    ]
    specs = [FitSpec(settings, 0, clustering=False) for settings in settings_grid]
    assert count_collected_task_totals(examples, specs, monkeypatch) == {1}


def test_fit_and_refit_collect_one_aggregate_after_multilevel_merge(
    examples, monkeypatch
):
    monkeypatch.setattr(task_sums, "MERGED_TASKS", 4)
    settings = Settings("GBDT", {"numIterations": 2})
    specs = [FitSpec(settings, held_out, clustering=False) for held_out in (0, None)]
    assert count_collected_task_totals(examples, specs, monkeypatch) == {1}


def test_driver_result_size_does_not_scale_with_input_size(
    spark, stages_of, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_TASK_CELLS", 500)
    settings = Settings("GBDT", {"numIterations": 1})
    specs = [FitSpec(settings, held_out, clustering=False) for held_out in (0, None)]

    def measure_result_bytes(num_rows: int) -> int:
        feature_cols = (
            F.pmod(F.xxhash64("id", F.lit(name)), F.lit(32)) for name in BASE_FEATURES
        )
        df = (
            spark.range(num_rows, numPartitions=1)
            .select(*feature_cols)
            .toDF(*BASE_FEATURES)
        )
        df = with_fold(df.withColumn(LABEL, (F.col("app") < 8).cast("int")))
        return sum(
            stage.resultSize() for stage in stages_of(lambda: boosting.boost(df, specs))
        )

    assert 0 < measure_result_bytes(5000) < 1.25 * measure_result_bytes(500)
