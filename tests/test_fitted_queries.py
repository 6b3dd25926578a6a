"""Test queries with no SQL equivalent, using production settings on a small, noisy click log."""

import json
import shutil

import numpy as np
import pytest
from clickscore.operators.features import distinct_examples, with_cluster
from clickscore.queries import clustering, training
from clickscore.schema import CLUSTERED_FEATURES
from clickscore.settings import Settings
from tests.duck import TABLES
from tests.samples import (
    make_click,
    example_rows,
    make_df,
    newton_logistic,
    noisy_clicks,
    reference_gradient_descent,
)

CLICKS = noisy_clicks(2500)
EXAMPLE_MATRIX = np.array(example_rows(CLICKS))
BASE = EXAMPLE_MATRIX[:, :7].astype(float)
Y = EXAMPLE_MATRIX[:, 7]

# 5% of the labels are flipped, so held-out accuracy cannot be much above 0.95.
EXPECTED_ACCURACY = pytest.approx(0.94, abs=0.035)


@pytest.fixture(scope="module")
def x(tiny) -> np.ndarray:
    return np.column_stack(
        [BASE, nearest(BASE[:, 5:], tiny.store().load_clusters().centres)]
    )


def nearest(points: np.ndarray, centres) -> np.ndarray:
    return np.square(points[:, None] - np.array(centres)).sum(axis=2).argmin(axis=1)


def logistic_accuracy(
    x: np.ndarray, holdout_mask: np.ndarray, l2: float = 0.0
) -> float:
    weights = newton_logistic(x[~holdout_mask], Y[~holdout_mask], l2)
    return ((x[holdout_mask] @ weights > 0) == Y[holdout_mask]).mean()


def test_logistic_sgd_query_matches_reference_on_small_feature_values(
    spark, tiny, tmp_path
):
    for name in (name for name in TABLES if "model" in name):
        shutil.copyfile(f"{tiny.folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    clicks = [
        make_click(*row[:5], hours=row[6], label=row[7])
        for row in (EXAMPLE_MATRIX % 3).tolist()
    ]
    make_df(spark, clicks).coalesce(1).write.parquet(f"{tmp_path}/train_clicks.parquet")
    weights = list(
        training.train_descent_logistic(spark, str(tmp_path)).toPandas().weight
    )
    examples = with_cluster(
        distinct_examples(make_df(spark, clicks)), tiny.store().load_clusters()
    )
    matrix = np.array(
        examples.select(*CLUSTERED_FEATURES, "is_attributed").collect(), dtype=float
    )
    assert weights == pytest.approx(
        reference_gradient_descent(matrix[:, :8], matrix[:, 8], Settings("LRsgd"))[0]
    )
    assert any(weights)
