from pathlib import Path

import pytest
from pyspark.mllib.classification import LogisticRegressionModel, SVMModel
from pyspark.mllib.clustering import KMeansModel
from pyspark.mllib.linalg import DenseVector
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import GradientBoostedTrees, RandomForest

from clickscore import MllibStore, Scorer, score_profiles
from clickscore.cli import main
from clickscore.settings import CLASSIFIERS, MODEL_NAMES
from clickscore.sources.model_store import ModelNotFoundError
from tests.samples import CLUSTERS, example_rows, make_df, noisy_clicks, rows_of

WEIGHTS = DenseVector([-0.001, 0.3, 0.0, -0.1, -0.05, 0.1, 0.02, -0.4])


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> tuple[str, dict]:
    """Save one MLlib model of each type and return the directory and the models by name."""
    sc = spark.sparkContext
    model_dir = tmp_path_factory.mktemp("mllib")
    kmeans = KMeansModel([DenseVector(centre) for centre in CLUSTERS.centres])
    examples = example_rows(noisy_clicks(400))
    points = [
        LabeledPoint(row[7], [*row[:7], kmeans.predict(row[5:7])]) for row in examples
    ]
    points = sc.parallelize(points, 1)
    categorical_features = {5: 7, 7: 3}
    models = {
        "KMeans": kmeans,
        "RF": RandomForest.trainClassifier(
            points, 2, categorical_features, numTrees=4, maxDepth=8, seed=1
        ),
        "GBDT": GradientBoostedTrees.trainClassifier(
            points, {}, "leastSquaresError", 4
        ),
        "LRsgd": LogisticRegressionModel(WEIGHTS, 0.0, 8, 2),
        "LRlbfgs": LogisticRegressionModel(-WEIGHTS, 0.0, 8, 2),
        "SVM": SVMModel(WEIGHTS * WEIGHTS * WEIGHTS, 0.0),
    }
    for name, model in models.items():
        model.save(sc, str(model_dir / name))
    return str(model_dir), models


def test_imported_models_match_mllib_predictions(spark, saved, store):
    model_dir, models = saved
    main(["import-models", model_dir, "--store", store.path])
    assert store.names() == list(MODEL_NAMES)
    clicks = make_df(spark, noisy_clicks(300, seed=2))
    for name in CLASSIFIERS:
        scored_rows = rows_of(score_profiles(clicks, Scorer.load(store, name)))
        assert [row[7] for row in scored_rows] == [
            models["KMeans"].predict(row[5:7]) for row in scored_rows
        ]
        vectors = spark.sparkContext.parallelize(
            [DenseVector(row[:8]) for row in scored_rows], 1
        )
        assert [row[8] for row in scored_rows] == models[name].predict(
            vectors
        ).collect()
        assert {row[8] for row in scored_rows} == {0, 1}


def test_trees_using_cluster_feature_require_clustering(spark, saved):
    with pytest.raises(ValueError, match="splits on more than 7 features"):
        MllibStore(spark, saved[0], clustering=False).load("RF")


def test_rejects_models_with_intercept_or_missing_data(spark, tmp_path):
    SVMModel(WEIGHTS, 0.25).save(spark.sparkContext, str(tmp_path / "SVM"))
    Path(tmp_path, "KMeans", "metadata").mkdir(parents=True)
    Path(tmp_path, "KMeans", "metadata", "part-00000").write_text('{"k": 3}')
    mllib_store = MllibStore(spark, str(tmp_path))
    with pytest.raises(ModelNotFoundError, match="it holds SVM"):
        mllib_store.load_clusters()
    with pytest.raises(ValueError, match="has an intercept"):
        mllib_store.load("SVM")
