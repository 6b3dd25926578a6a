"""Compare sketch estimates with exact results, using enough rows to force approximation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscore.operators import sketches
from clickscore.operators.features import distinct_examples
from clickscore.schema import BASE_FEATURES

NUM_ROWS = 400_000
CODE_CARDINALITIES = {"app": 400, "device": 2, "os": 30, "channel": 170}


@pytest.fixture(scope="module")
def clicks(spark):
    """Synthetic clicks: one hot IP (a third of the rows), a long tail, singleton IPs and nulls."""
    df = spark.range(0, NUM_ROWS, numPartitions=9).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 1000 = 1 THEN NULL WHEN id % 3 = 1 "
        "THEN 9007199254740993 + 2 * id ELSE 100 + floor(pow(id / 9000, 1.6)) END AS ip",
        *(
            f"int(pmod(hash(id, {size}), {size})) AS {name}"
            for name, size in CODE_CARDINALITIES.items()
        ),
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-08 00:00:00') AS click_time",
        "int(id % 7 = 0) AS is_attributed",
    )
    yield df.persist()
    df.unpersist()


def test_daily_counts_are_within_five_percent(clicks):
    valid_df = clicks.dropna().withColumn(
        "period", F.col("click_time").cast("date").cast("string")
    )
    time_features = F.weekday("click_time"), F.hour("click_time")
    example_key = F.struct(*BASE_FEATURES[:5], *time_features, "is_attributed")
    counts = F.count("*"), F.count_distinct("ip"), F.count_distinct(example_key)
    exact = valid_df.rollup("period").agg(*counts)
    exact = {period or "all": counts for period, *counts in exact.collect()}
    estimates = {
        period: counts
        for period, *counts in sketches.daily_distinct_counts(clicks).collect()
    }
    assert estimates.keys() == exact.keys()
    for period, counts in exact.items():
        assert estimates[period][0] == counts[0]
        assert estimates[period] == pytest.approx(counts, rel=0.05)


def test_heavy_hitters_include_all_frequent_ips_and_exclude_rare_ips(clicks):
    exact = dict(clicks.dropna().groupBy("ip").count().collect())
    num_clicks = sum(exact.values())
    heavy_hitters = sketches.heavy_hitter_ips(clicks).collect()
    frequent_ips = {ip for ip, count in exact.items() if count >= 0.002 * num_clicks}
    assert len(frequent_ips) > 10 and frequent_ips <= {row.ip for row in heavy_hitters}
    for ip, estimate, total in heavy_hitters:
        assert total == num_clicks and exact[ip] >= 0.001 * num_clicks
        assert estimate == pytest.approx(exact[ip], abs=0.001 * num_clicks)


def test_bin_edges_are_observed_values_near_exact_quantiles(clicks):
    examples_df = distinct_examples(clicks)
    table = examples_df.toArrow()
    edge_rows = sketches.quantile_edges(examples_df, BASE_FEATURES).collect()
    for feature in BASE_FEATURES:
        values, rows = np.sort(table[feature]), sorted(
            r for r in edge_rows if r.feature == feature
        )
        assert [(r.edge_no, r.examples) for r in rows] == [
            (edge_no, len(values)) for edge_no in range(1, 32)
        ]
        edges = np.array([row.edge for row in rows])
        ranks = np.arange(1, 32) / 32
        assert np.isin(edges, values).all() and (np.diff(edges) >= 0).all()
        assert (
            values.searchsorted(edges, "left") <= (ranks + 0.002) * len(values) + 1
        ).all()
        assert (
            values.searchsorted(edges, "right") >= (ranks - 0.002) * len(values) - 1
        ).all()
