from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clickscore.fitting import forest
from clickscore.fitting.binning import Binning, bin_of
from clickscore.fitting.passes import FitSpec
from clickscore.fitting.training_set import TrainingSet
from clickscore.models import TreeEnsemble
from clickscore.operators import trees
from clickscore.operators.features import distinct_examples, labelled_vectors
from clickscore.operators.folds import split_fold
from clickscore.operators.prediction import with_margin, with_predictions
from clickscore.schema import BASE_FEATURES, EXAMPLE_SCHEMA
from clickscore.settings import Settings
from tests.samples import example_rows, make_df, noisy_clicks, rows_of

EXAMPLES = example_rows(noisy_clicks(900))
HOURS_AS_CATEGORIES = {"categoricalFeaturesInfo": {6: 24}}


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(spark, EXAMPLES, EXAMPLE_SCHEMA).coalesce(1)


def grow(examples, **overrides):
    return forest.fit_forest(examples, BASE_FEATURES, Settings("RF", overrides))


def split_gini_impurity(left_mask: np.ndarray, labels: np.ndarray) -> float:
    child_labels = [labels[mask] for mask in (left_mask, ~left_mask) if mask.any()]
    return sum(len(child) * child.mean() * (1 - child.mean()) for child in child_labels)


def test_single_tree_splits_minimise_gini_impurity(spark):
    # With low-cardinality features, the bins cover every possible threshold.
    matrix = np.array(EXAMPLES) % [20, 99, 99, 99, 20, 99, 99, 99]
    settings = {"numTrees": 1, "maxDepth": 4, "categoricalFeaturesInfo": {5: 7}}
    tree = grow(make_df(spark, matrix.tolist(), EXAMPLE_SCHEMA), **settings)
    nodes = {node.node_no: node for node in tree.nodes.collect()}
    weekday_sets = [days for size in (1, 2, 3) for days in combinations(range(7), size)]

    def assert_optimal_splits(node_no: int, rows: np.ndarray, depth: int) -> None:
        node, labels = nodes[node_no], rows[:, -1]
        splits = [
            rows[:, f] <= value for f in (0, 1, 2, 3, 4, 6) for value in set(rows[:, f])
        ]
        splits += [np.isin(rows[:, 5], days) for days in weekday_sets]
        min_impurity = min(
            split_gini_impurity(left_mask, labels) for left_mask in splits
        )
        if node.feature_no < 0:
            assert node.leaf_value == (labels.mean() > 0.5)
            assert depth == 4 or min_impurity == pytest.approx(
                split_gini_impurity(labels >= 0, labels)
            )
            return
        values = rows[:, node.feature_no]
        category_bitmask = node.left_categories
        left_mask = (
            (category_bitmask >> values & 1 == 1)
            if category_bitmask
            else values <= node.threshold
        )
        assert split_gini_impurity(left_mask, labels) == pytest.approx(min_impurity)
        assert_optimal_splits(node.left_no, rows[left_mask], depth + 1)
        assert_optimal_splits(node.right_no, rows[~left_mask], depth + 1)

    assert_optimal_splits(0, matrix, 0)


def test_histogram_splitting_matches_single_task_fit(examples, monkeypatch):
    single_task_model = grow(examples, numTrees=3, maxDepth=6, **HOURS_AS_CATEGORIES)
    monkeypatch.setattr(forest, "TASK_CELLS", 250)
    histogram_model = grow(examples, numTrees=3, maxDepth=6, **HOURS_AS_CATEGORIES)
    assert rows_of(histogram_model.nodes) == rows_of(single_task_model.nodes)
    assert histogram_model.num_nodes == single_task_model.num_nodes > 100


def test_each_level_reads_only_rows_of_large_nodes(examples, monkeypatch):
    split_nodes = forest._split_nodes
    min_node_sizes = []

    def spy_split_nodes(df, splitter):
        assert not min_node_sizes or all(
            "large-nodes" in path for path in df.inputFiles()
        )
        min_node_sizes.append(
            min(row[-1] for row in df.groupBy(*trees.NODE_KEY).count().collect())
        )
        return split_nodes(df, splitter)

    monkeypatch.setattr(forest, "TASK_CELLS", 250)
    monkeypatch.setattr(forest, "_split_nodes", spy_split_nodes)
    grow(examples, numTrees=2, maxDepth=3)
    assert len(min_node_sizes) > 1 and min(min_node_sizes) > 250


def test_truncated_forest_matches_forest_fitted_at_same_size(examples):
    full_model = grow(examples, numTrees=6)
    truncations = [
        forest.ForestTruncation(4, 3),
        forest.ForestTruncation(6, 7),
        forest.ForestTruncation(3, 30),
    ]
    models = {
        f"cut_{n}": grow(examples, numTrees=n, maxDepth=depth)
        for n, depth in truncations
    }
    expected_df = with_predictions(examples, models).select(
        *examples.columns, F.array(*models)
    )
    assert rows_of(
        forest.with_truncated_predictions(examples, full_model, truncations)
    ) == rows_of(expected_df)
    assert forest.count_truncated_nodes(full_model, truncations) == [
        model.num_nodes for model in models.values()
    ]


def test_ensembles_in_one_query_share_broadcast_budget(monkeypatch):
    def get_budget(*node_counts):
        return trees.broadcast_node_budget(
            [TreeEnsemble("RF", (), None, 1, count) for count in node_counts]
        )

    monkeypatch.setattr(trees, "BROADCAST_NODES", 100)
    assert get_budget() == get_budget(500) == 100
    assert [get_budget(60, 60), get_budget(10, 85), get_budget(10, 85, 85)] == [
        50,
        90,
        45,
    ]


def test_bin_edges_use_all_rows_regardless_of_partitioning_and_range(spark):
    df = spark.range(320_000).select(
        F.when(F.col("id") > 0, 3_000_000_000 + F.col("id"))
        .otherwise(-(2**62))
        .alias("ip"),
        (F.col("id") == 777).cast("int").alias("app"),
    )
    binning = Binning.of(df, df.columns, Settings("RF"))
    assert binning == Binning.of(df.repartition(3), df.columns, Settings("RF"))
    assert np.diff(binning.edges[0]) == pytest.approx([10_000] * 30, abs=1250)
    assert binning.with_bins(df).select(bin_of(1)).distinct().count() == 2


def test_trees_vary_within_forest_and_across_seeds(examples):
    roots_df = grow(examples, maxDepth=1).nodes.where("node_no = 0")
    assert roots_df.select("feature_no").distinct().count() > 2
    assert rows_of(
        grow(examples, maxDepth=1, seed=1).nodes.where("node_no = 0")
    ) != rows_of(roots_df)


def test_single_example_produces_all_trees(examples):
    model = grow(examples.limit(1))
    assert rows_of(model.nodes.select("tree_no", "feature_no")) == [
        (tree_no, -1) for tree_no in range(20)
    ]


def test_rejects_values_outside_declared_categories(examples):
    with pytest.raises(ValueError, match="hour has values outside its 12 categories"):
        grow(examples, categoricalFeaturesInfo={6: 12})


def test_forest_accuracy_matches_mllib(small):
    training_set = TrainingSet.of(distinct_examples(small.train_clicks))
    [result] = training_set.validate(
        [FitSpec(Settings("RF"), held_out=0, clustering=False)]
    )
    train_df, holdout_df = (
        labelled_vectors(df, BASE_FEATURES).withColumn(
            "features", array_to_vector("features")
        )
        for df in split_fold(training_set.rows, 0)
    )
    mllib_model = RandomForestClassifier(numTrees=20, maxDepth=30, seed=42).fit(
        train_df
    )
    is_correct = (F.col("prediction") == F.col("label")).cast("int")
    [mllib_accuracy] = mllib_model.transform(holdout_df).agg(F.avg(is_correct)).first()
    assert result.accuracy == pytest.approx(mllib_accuracy, abs=0.01)
    assert result.accuracy > 1.05 * (1 - training_set.positives / training_set.size)


def test_fitted_forest_scores_match_when_too_large_to_broadcast(examples, monkeypatch):
    model = grow(examples, numTrees=4, **HOURS_AS_CATEGORIES)
    broadcast_scores = rows_of(with_margin(examples, model))
    monkeypatch.setattr(trees, "BROADCAST_NODES", model.num_nodes // 4)
    assert rows_of(with_margin(examples, model)) == broadcast_scores


def make_large_examples_df(spark):
    feature_cols = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(20)) for name in BASE_FEATURES
    }
    label = (sum(feature_cols.values()) > 67).cast("int").alias("is_attributed")
    return spark.range(0, 40_000, 1, 2).select(
        *(col.alias(name) for name, col in feature_cols.items()), label
    )


def test_top_levels_avoid_writing_one_row_per_cell_and_tree(
    spark, monkeypatch, stages_of
):
    df, models = make_large_examples_df(spark), []
    single_task_model = grow(df, maxDepth=4)
    monkeypatch.setattr(forest, "TASK_CELLS", 8_000)
    stages = stages_of(lambda: models.append(grow(df, maxDepth=4)))
    assert rows_of(models[0].nodes) == rows_of(single_task_model.nodes)
    assert sum(stage.outputRecords() for stage in stages) < 2 * 40_000


def test_fitting_shuffles_few_bytes_per_example_and_tree(spark, stages_of):
    stages = stages_of(lambda: grow(make_large_examples_df(spark), maxDepth=2))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 5 * 20 * 40_000
