import math
from collections import Counter

import numpy as np
import pytest

from clickscore.fitting import kmeans
from clickscore.models import Clusters
from clickscore.plans import clustering
from clickscore.settings import Settings
from tests.samples import make_click, example_rows, make_df, noisy_clicks, rows_of

CLICKS = noisy_clicks(1500)
SLOTS = np.array([row[5:7] for row in example_rows(CLICKS)], dtype=float)
CORNERS = [(0, 0), (0, 90), (90, 0)]


def nearest(points: np.ndarray, centroids) -> np.ndarray:
    return np.square(points[:, None] - np.array(centroids)).sum(axis=2).argmin(axis=1)


def test_fitted_centroids_equal_means_of_assigned_examples(spark, store):
    slots = rows_of(clustering.cluster_slots(make_df(spark, CLICKS), store))
    centroids = store.load_clusters().centres
    assignments = nearest(SLOTS, centroids)
    assert {row[:2]: row[2] for row in slots} == Counter(map(tuple, SLOTS))
    assert [row[3] for row in slots] == nearest(
        np.array(slots)[:, :2], centroids
    ).tolist()
    assert all(row[4:] == centroids[row[3]] for row in slots)
    for cluster_no in range(5):
        assert centroids[cluster_no] == pytest.approx(
            tuple(SLOTS[assignments == cluster_no].mean(axis=0))
        )


def test_fit_is_order_and_partition_invariant_and_reused_on_rerun(spark, store):
    clustering.cluster_slots(make_df(spark, CLICKS), store)
    saved_clusters = store.load_clusters()
    reversed_slots = SLOTS[::-1].astype(int).tolist()
    repartitioned_df = make_df(
        spark, reversed_slots, "weekday int, hour int"
    ).repartition(5)
    assert (
        kmeans.fit_kmeans(kmeans.to_weighted_points(repartitioned_df)).centres
        == saved_clusters.centres
    )
    clustering.cluster_slots(
        make_df(spark, [make_click()]), store, Settings("KMeans", {"k": 2})
    )
    assert store.load_clusters() == saved_clusters


def test_single_time_slot_produces_one_cluster(spark, store):
    slots_df = clustering.cluster_slots(
        make_df(spark, [make_click(hours=30), make_click(ip=2, hours=30)]), store
    )
    assert rows_of(slots_df) == [(1, 6, 2, 0, 1.0, 6.0)]


@pytest.mark.parametrize(
    ("limit", "overrides"),
    [(4096, {}), (4096, {"initializationMode": "k-means||"}), (10, {}), (10, {"k": 1})],
)
def test_recovers_well_separated_clusters_on_every_code_path(
    spark, monkeypatch, limit, overrides
):
    monkeypatch.setattr(kmeans, "SUMMARY_POINTS", limit)
    clicks = [
        make_click(ip, app + app_offset, channel=channel + channel_offset)
        for app, channel in CORNERS
        for app_offset in range(3)
        for channel_offset in range(3)
        for ip in range(app_offset + 1)
    ]
    settings = Settings("KMeans", {"k": 3, **overrides})
    feature_cols = ["app", "channel"]
    points = clustering.cluster_columns(
        make_df(spark, clicks), feature_cols, settings
    ).collect()
    groups = {(row.app // 90, row.channel // 90, row.cluster_no) for row in points}
    assert len(groups) == 3
    assert {row.cluster_no for row in points} == set(range(settings["k"]))
    assert sum(row.examples for row in points) == len(clicks)


def test_large_input_selects_best_initialisation_on_full_data_within_max_iterations(
    spark, monkeypatch
):
    slots_df = make_df(spark, SLOTS.astype(int).tolist(), "weekday int, hour int")
    points = kmeans.to_weighted_points(slots_df)
    settings = Settings("KMeans", {"maxIterations": 2})
    full_summary = kmeans.PointSummary.of(points)
    monkeypatch.setattr(kmeans, "SUMMARY_POINTS", 12)
    initialisations = kmeans.PointSummary.of(points, settings["seed"]).starts(settings)
    individual_runs = (
        kmeans.run_lloyd(full_summary.totals_of_each, [init], settings)
        for init in initialisations
    )
    best_centroids = min(
        (centroids for [(centroids, _)] in individual_runs), key=full_summary.cost
    )
    assert np.array(kmeans.fit_kmeans(points, settings).centres) == pytest.approx(
        np.array(best_centroids)
    )


def test_refresh_centres_matches_reference_lloyd_iterations(spark):
    saved_centroids = [(0.0, 2.0), (0.0, 4.0), (6.0, 23.0), (50.0, 50.0)]
    centroids, iterations, max_shift = np.array(saved_centroids), 0, 1.0
    while max_shift > 1e-4:
        assignments = nearest(SLOTS, centroids)
        means = [
            SLOTS[assignments == i].mean(axis=0) if i in assignments else centroid
            for i, centroid in enumerate(centroids)
        ]
        max_shift = max(map(math.dist, means, centroids))
        centroids, iterations = np.array(means), iterations + 1
    cluster_sizes = np.bincount(nearest(SLOTS, centroids), minlength=4)
    refreshed = rows_of(
        clustering.refresh_centres(
            make_df(spark, CLICKS), Clusters(tuple(saved_centroids))
        )
    )
    for i, row in enumerate(refreshed):
        expected = (
            i,
            *centroids[i],
            cluster_sizes[i],
            math.dist(centroids[i], saved_centroids[i]),
            iterations,
        )
        assert row == pytest.approx(expected)
    assert refreshed[3][1:5] == (50.0, 50.0, 0, 0.0)


def test_compare_cluster_counts_reports_cost_per_k(spark):
    rows = np.array(
        rows_of(clustering.compare_cluster_counts(make_df(spark, CLICKS), [2, 3, 8]))
    )
    costs = []
    for k in (2, 3, 8):
        slots, weights, assignments, cost = np.split(
            rows[rows[:, 0] == k, 1:], [2, 3, 4], axis=1
        )
        assignments, weights = assignments.ravel().astype(int), weights.ravel()
        cluster_masks = [assignments == cluster_no for cluster_no in range(k)]
        means = np.array(
            [np.average(slots[mask], 0, weights[mask]) for mask in cluster_masks]
        )
        assert (nearest(slots, means) == assignments).all()
        assert cost == pytest.approx(
            weights @ np.square(slots - means[assignments]).sum(axis=1)
        )
        costs.append(cost[0, 0])
    assert costs == sorted(costs, reverse=True)


def test_describe_clusters_includes_empty_clusters(spark):
    clicks = [make_click(1, hours=1, label=1)] * 2 + [
        make_click(1, hours=2),
        make_click(2, hours=2),
    ]
    summary_df = clustering.describe_clusters(
        make_df(spark, clicks), Clusters(((0, 0.0), (6, 20.0)))
    )
    assert rows_of(summary_df) == [
        (0, 2, 4, 3, 2, 1 / 3, 9.0),
        (1, 0, 0, 0, 0, None, 0.0),
    ]
