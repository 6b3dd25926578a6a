import json
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from clickscore.fitting.passes import FitSpec
from clickscore.fitting.training_set import TrainingSet
from clickscore.operators.features import distinct_examples
from clickscore.operators.prediction import Scorer
from clickscore.operators.validation import InvalidClicksError
from clickscore.plans import scoring, training
from clickscore.plans.training import TrainingOptions
from clickscore.settings import CLASSIFIERS, DEFAULTS, Settings
from tests.samples import (
    APP_OVER_CHANNEL,
    CLUSTERS,
    make_click,
    to_csv_text,
    example_rows,
    make_df,
    newton_logistic,
    noisy_clicks,
    rows_of,
)

CLICKS = noisy_clicks(700)
EXAMPLES = example_rows(CLICKS)
# Scoring ignores labels, so clicks with an invalid label still produce a profile.
PROFILES = [row[:7] for row in example_rows([(*row[:7], 0) for row in CLICKS])]
FAST_TRAINING_PARAMS = {
    "RF": {"numTrees": 5},
    "GBDT": {"numIterations": 3},
    "LRsgd": {"iterations": 3},
    "SVM": {"iterations": 3},
}


@pytest.fixture
def reports(tmp_path) -> str:
    return str(tmp_path / "reports")


def snapshot_files(root_dir: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(root_dir).rglob("*") if path.is_file()
    }


def test_default_job_trains_from_csv_and_saves_models(spark, tmp_path, store, reports):
    shards_dir = tmp_path / "shards"
    shards_dir.mkdir()
    (shards_dir / "a.csv").write_text(to_csv_text(CLICKS[:400]))
    reversed_header = (
        "is_attributed,attributed_time,click_time,channel,os,device,app,ip"
    )
    (shards_dir / "b.csv").write_text(
        to_csv_text([row[::-1] for row in CLICKS[300:]], reversed_header)
    )

    run = training.train_from_files(spark, str(shards_dir), store, reports)

    [report] = run.report.collect()
    assert (report.model_type, report.fold, report.examples) == (
        "LRlbfgs",
        0,
        len(EXAMPLES),
    )
    assert report.positives == sum(row[-1] for row in EXAMPLES)
    assert json.loads(report.params) == DEFAULTS["LRlbfgs"]
    assert json.loads(report.kmeans_params) == DEFAULTS["KMeans"]
    assert store.names() == ["KMeans", "LRlbfgs"]

    matrix = np.array(rows_of(run.training.rows), dtype=float)
    x = matrix[:, :8]
    y = matrix[:, 8]
    holdout_mask = matrix[:, 9] == 0
    assert store.load("LRlbfgs").weights == pytest.approx(
        tuple(newton_logistic(x, y)), rel=1e-3
    )
    is_correct = (
        x[holdout_mask] @ newton_logistic(x[~holdout_mask], y[~holdout_mask]) > 0
    ) == y[holdout_mask]
    assert (report.valid_rows, report.correct_rows) == (
        holdout_mask.sum(),
        is_correct.sum(),
    )
    assert report.accuracy == report.mean_accuracy == pytest.approx(is_correct.mean())


@pytest.mark.parametrize("clustering", [True, False])
def test_every_classifier_trains_reloads_and_scores(spark, store, reports, clustering):
    options = TrainingOptions(
        CLASSIFIERS, clustering=clustering, overrides=FAST_TRAINING_PARAMS
    )
    report = training.train_models(
        make_df(spark, CLICKS), store, reports, options
    ).report.collect()

    assert store.names() == ["KMeans"] * clustering + list(CLASSIFIERS)
    assert len({row.valid_rows for row in report}) == 1
    for row in report:
        assert json.loads(row.params) == DEFAULTS[
            row.model_type
        ] | FAST_TRAINING_PARAMS.get(row.model_type, {})
        assert (row.kmeans_params is not None) == clustering
        scorer = Scorer.load(store, row.model_type, clustering)
        scored_rows = rows_of(scoring.score_profiles(make_df(spark, CLICKS), scorer))
        assert [profile[:7] for profile in scored_rows] == PROFILES
        assert {profile[-1] for profile in scored_rows} <= {0, 1}
    assert (
        min(row.accuracy for row in report if row.model_type in ("RF", "GBDT")) > 0.85
    )
    assert (store.load("RF").num_trees, store.load("GBDT").num_trees) == (5, 3)


def test_rerun_preserves_models_and_overwrites_report(spark, store, reports):
    store.save(CLUSTERS)
    store.save(APP_OVER_CHANNEL)
    files_before = snapshot_files(store.path)
    clicks_df = make_df(spark, CLICKS)

    cv_options = TrainingOptions(max_folds=5)
    fold_reports = training.train_models(
        clicks_df, store, reports, cv_options
    ).report.collect()
    assert sum(row.valid_rows for row in fold_reports) == len(EXAMPLES)
    assert {row.mean_accuracy for row in fold_reports} == {
        fmean(row.accuracy for row in fold_reports)
    }
    assert {row.kmeans_params for row in fold_reports} == {'{"k": 3}'}
    assert snapshot_files(store.path) == files_before

    run = training.train_models(
        clicks_df, store, reports, TrainingOptions(overwrite=True)
    )
    assert run.report.count() == 1
    assert store.load("LRlbfgs").weights != APP_OVER_CHANNEL.weights
    assert store.load_clusters() == CLUSTERS


def test_no_classifier_is_stored_when_save_is_disabled(spark, store, reports):
    training.train_models(
        make_df(spark, CLICKS), store, reports, TrainingOptions(save=False)
    )
    assert store.names() == ["KMeans"]


def test_resume_trains_only_missing_models(spark, store):
    store.save(CLUSTERS)
    store.save(APP_OVER_CHANNEL)
    options = TrainingOptions(["LRlbfgs", "SVM"], overrides=FAST_TRAINING_PARAMS)
    reused_row, trained_row = rows_of(
        training.resume_training(make_df(spark, CLICKS), store, options)
    )
    expected_accuracy = fmean((row[1] > row[4]) == row[-1] for row in EXAMPLES)
    assert reused_row == (
        "LRlbfgs",
        "kept",
        len(EXAMPLES),
        pytest.approx(expected_accuracy),
    )
    assert trained_row[:2] == ("SVM", "trained")

    files_before = snapshot_files(store.path)
    rerun_rows = rows_of(
        training.resume_training(make_df(spark, CLICKS), store, options)
    )
    assert rerun_rows == [reused_row, ("SVM", "kept", *trained_row[2:])]
    assert snapshot_files(store.path) == files_before


@pytest.mark.parametrize(
    "mistake",
    [
        {"model_types": ["Bayes"]},
        {"model_types": []},
        {"model_types": ["RF", "RF"]},
        {"overrides": {"RF": {"depth": 3}}},
        {"max_folds": 6},
    ],
)
def test_invalid_options_raise_on_construction(mistake):
    with pytest.raises(ValueError):
        TrainingOptions(**mistake)


def test_invalid_input_raises_descriptive_error(spark, store, reports):
    with pytest.raises(InvalidClicksError, match="bad_label: 1"):
        training.train_models(
            make_df(spark, CLICKS), store, reports, TrainingOptions(strict=True)
        )
    with pytest.raises(ValueError, match="no valid examples"):
        training.train_models(make_df(spark, [make_click(label=9)]), store, reports)
    assert store.names() == []
    with pytest.raises(ValueError, match="of 1 examples, which leaves"):
        training.train_models(make_df(spark, [make_click()]), store, reports)


def test_accuracy_is_zero_when_all_predictions_are_wrong(spark):
    clicks = [make_click(ip, app=2, channel=1, label=0) for ip in range(50)]
    training_set = TrainingSet.of(distinct_examples(make_df(spark, clicks))).clustered(
        CLUSTERS
    )
    [result] = training_set.measure(
        [FitSpec(Settings("LRlbfgs"), held_out=0)], [APP_OVER_CHANNEL]
    )
    assert result.valid_rows > 0 and result.accuracy == 0.0
