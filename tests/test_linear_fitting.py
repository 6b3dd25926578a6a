import numpy as np
import pytest
from pyspark.mllib.classification import LogisticRegressionWithSGD, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F

from clickscore.fitting.descent import GradientDescent, descend
from clickscore.fitting.logistic import ProximalNewton, fit_by_lbfgs, fit_by_newton
from clickscore.operators.folds import with_fold
from clickscore.schema import BASE_FEATURES, EXAMPLE_SCHEMA
from clickscore.settings import Settings
from tests.samples import (
    example_rows,
    make_df,
    mean_log_loss,
    newton_logistic,
    noisy_clicks,
    rows_of,
)

CLICKS = noisy_clicks(800)
EXAMPLE_MATRIX = np.array(example_rows(CLICKS))
X = EXAMPLE_MATRIX[:, :-1].astype(float)
Y = EXAMPLE_MATRIX[:, -1]


@pytest.fixture(scope="module")
def examples(spark):
    return with_fold(make_df(spark, EXAMPLE_MATRIX.tolist(), EXAMPLE_SCHEMA)).coalesce(
        2
    )


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_sgd_solvers_sharing_data_passes_match_mllib(spark, examples):
    trainers = {"LRsgd": LogisticRegressionWithSGD, "SVM": SVMWithSGD}
    param_grid = [
        {"iterations": 5},
        {"iterations": 3, "regType": "l1", "regParam": 2.0},
        {"iterations": 4, "regType": None, "step": 0.001},
    ]
    settings_grid = [
        Settings(model_type, params) for model_type in trainers for params in param_grid
    ]
    solvers = [
        GradientDescent(settings, BASE_FEATURES, held_out=i % 2 or None)
        for i, settings in enumerate(settings_grid)
    ]
    descend(examples, solvers)
    rows = rows_of(examples)
    for solver in solvers:
        points = [
            LabeledPoint(row[7], row[:7]) for row in rows if row[8] != solver.held_out
        ]
        trainer = trainers[solver.settings.model_type]
        mllib_model = trainer.train(
            spark.sparkContext.parallelize(points, 1), **solver.settings.reported
        )
        assert solver.model.weights == pytest.approx(
            tuple(mllib_model.weights), rel=1e-6, abs=1e-9
        )


def test_mini_batches_approximate_full_batch_and_empty_batches_leave_weights_unchanged(
    examples,
):
    def make_solver(fraction: float) -> GradientDescent:
        overrides = {"iterations": 15, "step": 1e-5, "convergenceTol": 0}
        settings = Settings("SVM", {**overrides, "miniBatchFraction": fraction})
        return GradientDescent(settings, BASE_FEATURES[1:])

    full, half, empty = solvers = [make_solver(1.0), make_solver(0.5), make_solver(0.0)]
    descend(examples, solvers)
    assert (
        0
        < np.linalg.norm(half.weights - full.weights)
        < 0.1 * np.linalg.norm(full.weights)
    )
    assert not empty.weights.any()
    assert [solver.steps for solver in solvers] == [15, 15, 15]


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_lbfgs_converges_to_reference_optimum(examples, penalty):
    model = fit_by_lbfgs(
        examples, BASE_FEATURES, Settings("LRlbfgs", {"regParam": penalty})
    )
    assert model.weights == pytest.approx(
        tuple(newton_logistic(X, Y, penalty)), rel=1e-3
    )


def test_newton_solvers_sharing_data_passes_converge_independently(examples):
    solvers = [
        ProximalNewton(Settings("LRlbfgs"), BASE_FEATURES),
        ProximalNewton(
            Settings("LRlbfgs", {"regParam": 0.1}), BASE_FEATURES, held_out=0
        ),
        ProximalNewton(Settings("LRlbfgs"), ("hour", "app"), held_out=3),
    ]
    fit_by_newton(examples, solvers)
    matrix = np.array(rows_of(examples))
    for solver in solvers:
        train_rows = matrix[matrix[:, 8] != solver.held_out]
        x = train_rows[:, [BASE_FEATURES.index(name) for name in solver.features]]
        expected = newton_logistic(x, train_rows[:, 7], solver.settings["regParam"])
        assert solver.weights == pytest.approx(expected, rel=1e-7)
        assert solver.steps <= 10


def test_newton_and_lbfgs_agree_on_l1_sparsity_and_drop_constant_feature(examples):
    df = examples.withColumn("device", F.lit(3))
    settings = Settings("LRlbfgs", {"regType": "l1", "regParam": 0.05})
    solver = ProximalNewton(settings, BASE_FEATURES)
    fit_by_newton(df, [solver])
    lbfgs_weights = fit_by_lbfgs(df, BASE_FEATURES, settings).weights
    assert solver.model.weights == pytest.approx(lbfgs_weights, rel=1e-3, abs=0)
    assert solver.weights[2] == 0


def test_separable_and_collinear_examples_give_finite_weights(spark):
    rows = [
        (ip * 2**40, app, app, 0, 5, 0, 0, int(app > 5))
        for ip in (1, 2)
        for app in range(11)
    ]
    solver = ProximalNewton(Settings("LRlbfgs"), BASE_FEATURES)
    fit_by_newton(make_df(spark, rows, EXAMPLE_SCHEMA).coalesce(1), [solver])
    matrix = np.array(rows, dtype=float)
    assert solver.converged
    assert mean_log_loss(matrix[:, :7], matrix[:, 7], solver.weights) < 1e-8


def test_newton_converges_with_extreme_feature_outlier(spark):
    expected = newton_logistic(X, Y)
    outlier_row = [2**63 - 1, 1, 1, 1, 1, 1, 1, int(expected[0] > 0)]
    solver = ProximalNewton(Settings("LRlbfgs"), BASE_FEATURES)
    fit_by_newton(
        make_df(
            spark, [*EXAMPLE_MATRIX.tolist(), outlier_row], EXAMPLE_SCHEMA
        ).coalesce(1),
        [solver],
    )
    assert solver.weights == pytest.approx(expected, rel=1e-6)


def test_newton_recovers_when_initial_weights_cause_overshoot(examples):
    solver = ProximalNewton(Settings("LRlbfgs"), BASE_FEATURES)
    solver.weights = np.full(len(BASE_FEATURES), 0.1)
    fit_by_newton(examples, [solver])
    assert solver.weights == pytest.approx(newton_logistic(X, Y), rel=1e-7)
