from dataclasses import replace
from pathlib import Path

import pytest

from clickscore.plans.inventory import describe_models
from clickscore.schema import BASE_FEATURES
from clickscore.settings import MODEL_NAMES, Settings
from clickscore.sources.commit_log import NO_COMMIT, CommitLog
from clickscore.sources.model_store import ModelNotFoundError, ModelStore
from tests.samples import APP_OVER_CHANNEL, CLUSTERS, random_trees, rows_of


def test_all_model_types_round_trip(tiny, store):
    source_store = tiny.store()
    store.copy_from(source_store)
    assert store.names() == list(MODEL_NAMES)
    assert sorted(path.name for path in Path(store.path).iterdir()) == sorted(
        MODEL_NAMES
    )
    for name in ("KMeans", "LRsgd", "LRlbfgs", "SVM"):
        assert store.load(name) == source_store.load(name)
    for name in ("RF", "GBDT"):
        saved = store.load(name)
        original = source_store.load(name)
        assert (saved.num_trees, saved.num_nodes) == (
            original.num_trees,
            original.num_nodes,
        )
        assert rows_of(saved.nodes) == rows_of(original.nodes)


def test_settings_are_saved_with_the_model(store):
    settings = Settings("LRlbfgs", {"regParam": 0.5, "regType": None})
    store.save(replace(APP_OVER_CHANNEL, settings=settings))
    assert store.load("LRlbfgs").settings.reported == settings.reported


def test_save_keeps_existing_model_unless_overwrite_is_set(store):
    updated_model = replace(APP_OVER_CHANNEL, weights=(0.1,) * 8)
    assert store.save(APP_OVER_CHANNEL)
    assert not store.save(updated_model)
    assert store.load("LRlbfgs") == APP_OVER_CHANNEL
    assert store.save(updated_model, overwrite=True)
    assert store.load("LRlbfgs") == updated_model


def test_uncommitted_model_is_not_visible(spark, store, monkeypatch):
    forest, nodes = random_trees(spark, "RF", trees=2, depth=2)
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "append", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.save(forest)
    assert Path(store.path, "RF").is_dir()
    assert "RF" not in store
    assert store.save(forest)
    assert store.load("RF").nodes.count() == len(nodes)


def test_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.append({"writer": 1}, after=NO_COMMIT)
    with pytest.raises(FileExistsError):
        log.append({"writer": 2}, after=NO_COMMIT)
    assert log.latest().content == {"writer": 1}


@pytest.mark.parametrize("name", ["RF", "kmeans", "../models/KMeans"])
def test_model_not_found_error_lists_available_models(store, name):
    store.save(CLUSTERS)
    with pytest.raises(ModelNotFoundError, match="it holds KMeans"):
        store.load(name)


def test_classifier_must_match_clustering_setting(tiny):
    partial_store = tiny.store("stopped")
    assert partial_store.classifier_names() == ["RF", "GBDT"]
    assert (
        partial_store.load_classifier("LRsgd", clustering=False).features
        == BASE_FEATURES
    )
    with pytest.raises(ValueError, match="takes 7 features, but clustering on gives 8"):
        partial_store.load_classifier("LRsgd")
    with pytest.raises(ModelNotFoundError):
        partial_store.load_classifier("SVM")
    with pytest.raises(ValueError, match="unknown model type 'KMeans'"):
        partial_store.load_classifier("KMeans")


def test_describe_models_handles_stores_without_tree_models(spark, store, tmp_path):
    store.save(CLUSTERS)
    store.save(APP_OVER_CHANNEL)
    stores = {"own": store, "empty": ModelStore(spark, str(tmp_path / "none"))}
    assert rows_of(describe_models(spark, stores)) == [
        ("own", "KMeans", 2, 3, None, None, 45.0),
        ("own", "LRlbfgs", 8, 8, None, None, 2.0),
    ]


@pytest.mark.parametrize(
    ("model_type", "overrides"),
    [
        ("rf", {}),
        ("RF", {"trees": 5}),
        ("RF", {"maxDepth": 31}),
        ("RF", {"categoricalFeaturesInfo": {6: 33}}),
        ("GBDT", {"loss": "huber"}),
        ("SVM", {"miniBatchFraction": 1.5}),
    ],
)
def test_rejects_invalid_settings(model_type, overrides):
    with pytest.raises(ValueError):
        Settings(model_type, overrides)
