"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import SparkSession

from clickscore import Scorer, score_each_click, score_profiles
from clickscore.operators.features import distinct_examples
from clickscore.plans import evaluation, traffic
from clickscore.sessions import rebalance_by, with_settings
from clickscore.settings import CLASSIFIERS, TREE_MODELS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_distinct_examples_pushes_down_filters_and_preaggregates_before_single_shuffle(
    tiny, plan_of
):
    plan = plan_of(distinct_examples(tiny.train_clicks))
    assert "attributed_time" not in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(ip\).*In\(is_attributed, \[0,1\]\)", plan
    )
    assert steps(plan)[-4:-1] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert steps(plan).count("Exchange") == 1


@pytest.mark.parametrize("model_type", CLASSIFIERS)
def test_scoring_adds_no_shuffle_and_only_tree_models_use_python_udf(
    tiny, plan_of, model_type
):
    scorer = Scorer.load(tiny.store(), model_type)
    operators = steps(plan_of(score_profiles(tiny.score_clicks, scorer)))
    assert operators.count("Exchange") == 1
    assert operators.count("ArrowEvalPython") == (model_type in TREE_MODELS)
    assert "Exchange" not in plan_of(score_each_click(tiny.score_clicks, scorer))


def test_evaluating_all_models_uses_one_scan_and_one_python_udf_pass(tiny, plan_of):
    for build_report in (
        evaluation.measure_accuracy,
        evaluation.measure_auc,
        traffic.model_agreement,
    ):
        operators = steps(plan_of(build_report(tiny.train_clicks, tiny.store())))
        assert (operators.count("Scan"), operators.count("ArrowEvalPython")) == (1, 1)


def test_rebalance_splits_skewed_key_and_leaves_most_keys_unsplit(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k"})
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "id", "if(id % 10 > 0, -1, id % 500) AS key"
    )
    rebalanced_df = rebalance_by(skewed_df, "key").selectExpr(
        "id", "key", "spark_partition_id() AS task"
    )
    partitions_per_key = (
        rebalanced_df.toArrow().to_pandas().groupby("key").task.nunique()
    )
    assert partitions_per_key[-1] > 3
    assert set(partitions_per_key.drop(-1).mode()) == {1}


def test_with_settings_inherits_session_config_without_mutating_it(spark, configure):
    configure({"spark.sql.files.openCostInBytes": "77"})
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    scoped_conf = with_settings(
        spark.range(3), {"spark.sql.shuffle.partitions": 2}
    ).sparkSession.conf
    assert scoped_conf.get("spark.sql.files.openCostInBytes") == "77"
    assert scoped_conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
