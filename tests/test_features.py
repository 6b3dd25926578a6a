import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickscore.functions.calendar import truncate_to_hour
from clickscore.models import Clusters
from clickscore.operators import features, folds, validation
from clickscore.schema import CLUSTERED_FEATURES, EXAMPLE_KEY
from tests.samples import (
    CLUSTERS,
    make_click,
    example_rows,
    make_df,
    noisy_clicks,
    rows_of,
)

at = datetime.fromisoformat

CLICKS = [
    (10, 3, 1, 13, 280, at("2024-01-01 00:00:00"), None, 0),
    (10, 3, 1, 13, 280, at("2024-01-01 00:59:59"), None, 0),
    (10, 3, 1, 13, 280, at("2024-01-01 00:30:00"), at("2024-01-01 00:45:00"), 1),
    (10, 3, 1, 13, 280, at("2024-01-01 01:00:00"), None, 0),
    (10, 3, 1, 13, 280, at("2024-01-08 00:10:00"), None, 0),
    (20, 9, 2, 19, 107, at("2024-01-07 23:59:59"), at("2024-01-08 00:05:00"), 1),
    (30, 9, 1, 19, 107, at("2024-02-29 12:00:00"), None, 0),
]


def test_examples_are_deduplicated_across_weeks_and_keep_both_labels(spark):
    examples = features.distinct_examples(make_df(spark, CLICKS))
    assert examples.columns == list(EXAMPLE_KEY)
    assert rows_of(examples.select("ip", "weekday", "hour", "is_attributed")) == [
        (10, 0, 0, 0),
        (10, 0, 0, 1),
        (10, 0, 1, 0),
        (20, 6, 23, 1),
        (30, 3, 12, 0),
    ]


def test_profile_deduplication_ignores_label(spark):
    assert features.distinct_profiles(make_df(spark, CLICKS)).count() == 4


def test_example_counts_sum_to_valid_click_count(spark):
    count_rows = rows_of(
        features.count_clicks_per_example(
            make_df(spark, [*CLICKS, make_click(label=2)])
        )
    )
    assert [row[-1] for row in count_rows] == [3, 1, 1, 1, 1]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    clicks = make_df(spark, [(1, 1, 1, 1, 1, at("2024-03-10 02:30:15"), None, 0)])
    calendar_df = features.with_calendar(clicks).select(
        "weekday", "hour", truncate_to_hour(clicks.click_time)
    )
    assert rows_of(calendar_df) == [(6, 2, at("2024-03-10 02:00:00"))]


def test_cluster_assignment_breaks_ties_by_lowest_id_and_does_not_wrap_hours(spark):
    clusters = Clusters(((0.0, 2.0), (0.0, 0.0), (0.0, 12.0)))
    time_slots = make_df(
        spark, [(0, 0), (0, 1), (0, 7), (0, 23), (None, 1)], "weekday int, hour int"
    )
    assert [row[2] for row in rows_of(features.with_cluster(time_slots, clusters))] == [
        None,
        1,
        0,
        0,
        2,
    ]


def test_feature_vectors_keep_zeros_and_exclude_label(spark):
    examples = features.distinct_examples(
        make_df(spark, [make_click(2**40, 0, -1, 0, 5, 36, label=1)])
    )
    clustered_df = features.with_cluster(examples, CLUSTERS)
    assert clustered_df.columns == [*CLUSTERED_FEATURES, "is_attributed"]
    vectors = features.labelled_vectors(clustered_df, CLUSTERED_FEATURES)
    assert rows_of(vectors) == [(1.0, [2.0**40, 0.0, -1.0, 0.0, 5.0, 1.0, 12.0, 1.0])]


def test_validation_counts_only_first_error_per_row(spark):
    rows = [
        make_click(),
        make_click(app=-4),
        make_click(ip=None, app=None),
        make_click(os=None, label=9),
    ]
    rows += [
        make_click(hours=None),
        make_click(label=None),
        make_click(label=-1),
        make_click(label=2),
    ]
    assert rows_of(
        validation.count_validation_results(make_df(spark, rows), labelled=True)
    ) == [
        ("bad_label", 2, 0.25),
        ("null_click_time", 1, 0.125),
        ("null_ip", 1, 0.125),
        ("null_label", 1, 0.125),
        ("null_os", 1, 0.125),
        ("valid", 2, 0.25),
    ]


def test_strict_mode_raises_with_validation_error_counts(spark):
    clicks = make_df(spark, [make_click(), make_click(app=None), make_click(label=9)])
    with pytest.raises(
        validation.InvalidClicksError, match="bad_label: 1, null_app: 1"
    ):
        features.distinct_examples(clicks, strict=True)
    assert features.distinct_examples(make_df(spark, CLICKS), strict=True).count() == 5


def test_rejects_missing_or_mistyped_columns(spark):
    clicks = make_df(spark, CLICKS)
    with pytest.raises(validation.InvalidClicksError, match="no column 'channel'"):
        features.distinct_profiles(clicks.drop("channel"))
    with pytest.raises(validation.InvalidClicksError, match="'ip' is string"):
        features.distinct_profiles(clicks.withColumn("ip", F.col("ip").cast("string")))
    assert (
        features.distinct_profiles(
            clicks.drop("is_attributed", "attributed_time")
        ).count()
        == 4
    )


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    clicks = noisy_clicks(6000)
    examples = features.distinct_examples(make_df(spark, clicks))
    assignments = rows_of(folds.with_fold(examples))
    assert [row[:-1] for row in assignments] == example_rows(clicks)
    assert rows_of(folds.with_fold(examples.repartition(3))) == assignments
    assert rows_of(folds.with_fold(examples, seed=7)) != assignments
    for group in (
        assignments,
        [r for r in assignments if r[0] == 7],
        [r for r in assignments if r[7]],
    ):
        fold_sizes = Counter(row[-1] for row in group)
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(
            abs(n - len(group) / 5) for n in fold_sizes.values()
        ) < 2 * math.sqrt(len(group))


def test_training_and_holdout_splits_cover_each_example_once(spark):
    examples = folds.with_fold(
        features.distinct_examples(make_df(spark, noisy_clicks(200)))
    )
    training, held_out = map(rows_of, folds.split_fold(examples, 3))
    assert {row[-1] for row in held_out} == {3}
    assert sorted(training + held_out) == rows_of(examples)
