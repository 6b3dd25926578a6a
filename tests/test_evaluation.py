import math
import random
from statistics import fmean

import numpy as np
import pytest

from clickscore.operators import metrics, sketches
from clickscore.operators.features import distinct_examples
from clickscore.operators.prediction import Scorer
from clickscore.plans import evaluation, traffic
from clickscore.schema import BASE_FEATURES
from tests.samples import (
    APP_OVER_CHANNEL,
    CLUSTERS,
    make_click,
    example_rows,
    make_df,
    noisy_clicks,
    rows_of,
)


def test_auc_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    scales = [0, 1e-11, 1e-8, 1e-3, 1, 1e3, 1e7, 1e12]
    rows = [
        (rng.randrange(2), rng.randint(-9, 9) * rng.choice(scales), 0.5)
        for _ in range(600)
    ]
    positives, negatives = (
        [round(r[1], 9) for r in rows if r[0] == label] for label in (1, 0)
    )
    expected = fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)
    scored_df = make_df(spark, rows, "is_attributed int, spread double, flat double")
    assert rows_of(metrics.area_under_roc(scored_df, ["spread", "flat"])) == [
        ("flat", len(positives), len(negatives), 0.5),
        ("spread", len(positives), len(negatives), pytest.approx(expected)),
    ]
    single_class_auc = metrics.area_under_roc(
        scored_df.where("is_attributed = 1"), ["flat"]
    )
    assert rows_of(single_class_auc) == [("flat", len(positives), 0, None)]


def test_permutation_importance_matches_expected_accuracy_drop(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "SHUFFLE_GROUP_ROWS", 500)
    clicks = [(*row[:7], int(row[1] > row[4])) for row in noisy_clicks(4000)[:4000]]
    matrix = np.array(example_rows(clicks))
    app = matrix[:, 1]
    channel = matrix[:, 4]
    label = matrix[:, 7]
    expected = {
        "app": ((app > channel[:, None]) == label[:, None]).mean(),
        "channel": ((app[:, None] > channel) == label[:, None]).mean(),
    }
    scorer = Scorer(APP_OVER_CHANNEL, CLUSTERS)
    actual = evaluation.permutation_importance(make_df(spark, clicks), scorer).collect()
    assert [row.feature for row in actual] == list(APP_OVER_CHANNEL.features)
    for feature, accuracy, permuted_accuracy, importance in actual:
        assert (accuracy, importance) == (1.0, 1.0 - permuted_accuracy)
        tolerance = 1.5 / math.sqrt(len(matrix)) if feature in expected else 0
        assert permuted_accuracy == pytest.approx(
            expected.get(feature, 1.0), abs=tolerance
        )


def test_ten_percent_sample_approximates_exact_accuracy(small):
    exact_rows = evaluation.measure_accuracy(
        small.train_clicks, small.store()
    ).collect()
    estimates = evaluation.estimate_accuracy(
        small.train_clicks, small.store()
    ).collect()
    for exact, estimate in zip(exact_rows, estimates, strict=True):
        total = exact.yes_count + exact.no_count
        assert estimate.sample_rows == pytest.approx(
            total / 10, abs=1.5 * math.sqrt(total)
        )
        assert estimate.accuracy == pytest.approx(
            exact.accuracy, abs=4 * estimate.std_error
        )
        variance = estimate.accuracy * (1 - estimate.accuracy) / estimate.sample_rows
        assert estimate.std_error == pytest.approx(math.sqrt(variance))


def test_reports_return_default_rows_without_valid_clicks(spark, tiny):
    clicks = make_df(spark, [make_click(ip=None)])
    store = tiny.store()

    def summarise(report, num_keys: int) -> tuple[int, set]:
        rows = rows_of(report)
        return len(rows), {row[num_keys:] for row in rows}

    assert summarise(evaluation.measure_accuracy(clicks, store), 1) == (
        5,
        {(0, 0, 0, 0, None, None)},
    )
    assert summarise(evaluation.measure_auc(clicks, store), 1) == (5, {(0, 0, None)})
    assert summarise(evaluation.estimate_accuracy(clicks, store), 1) == (
        5,
        {(0, None, None)},
    )
    assert summarise(evaluation.staged_accuracy(clicks, store), 1) == (
        100,
        {(None, None)},
    )
    curve = evaluation.vote_threshold_curve(clicks, store)
    assert summarise(curve, 1) == (21, {(0, 0, None, None, None)})
    assert summarise(evaluation.leaf_coverage(clicks, store), 4)[1] == {(0, 0)}
    assert summarise(traffic.model_agreement(clicks, store), 2) == (
        10,
        {(0, 0, 0, 0, None)},
    )
    unseen_df = traffic.unseen_codes(clicks, make_df(spark, [make_click()]))
    assert summarise(unseen_df, 1) == (5, {(0, 1, 1, 1, 0)})
    assert (
        rows_of(traffic.top_unattributed_addresses(clicks, clicks, Scorer.load(store)))
        == []
    )
    assert rows_of(sketches.daily_distinct_counts(clicks)) == [("all", 0, 0, 0)]
    assert rows_of(sketches.heavy_hitter_ips(clicks)) == []
    assert (
        rows_of(sketches.quantile_edges(distinct_examples(clicks), BASE_FEATURES)) == []
    )


def test_auc_shuffle_partition_count_scales_with_input_size(tiny, monkeypatch, capsys):
    clicks, store = tiny.train_clicks, tiny.store()
    expected = rows_of(evaluation.measure_auc(clicks, store))
    monkeypatch.setattr(evaluation, "AUC_TASK_CLICKS", 100, raising=False)
    for df in (clicks, clicks.union(clicks)):
        report = evaluation.measure_auc(df, store)
        report.explain()
        assert (
            f", {math.ceil(df.count() / 100)}), ENSURE_REQUIREMENTS"
            in capsys.readouterr().out
        )
        assert rows_of(report) == expected
