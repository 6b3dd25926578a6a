import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clickscore.models import TreeEnsemble
from clickscore.operators import skew, trees
from clickscore.operators.prediction import with_prediction
from clickscore.operators.tree_shape import depth_of, with_depth
from clickscore.schema import CLUSTERED_FEATURES, TREE_NODES_SCHEMA
from tests.samples import (
    index_nodes,
    make_df,
    sort_rows,
    random_trees,
    rows_of,
    find_leaf,
)

FEATURES_SCHEMA = "row_no int, " + ", ".join(
    f"{name} bigint" for name in CLUSTERED_FEATURES
)


def feature_rows(count: int) -> list[tuple]:
    """Generate random feature rows: a third share the same values, and one has a null feature."""
    rng = random.Random(3)
    values = [[rng.randrange(-1, 12) for _ in CLUSTERED_FEATURES] for _ in range(count)]
    values += [values[0]] * (count // 2) + [[None, *values[1][1:]], [2**40] * 8]
    return [(row_no, *row) for row_no, row in enumerate(values)]


def expected_leaves(nodes: list[tuple], num_trees: int, row: tuple) -> list[tuple]:
    nodes_by_key = index_nodes(nodes)
    return [find_leaf(nodes_by_key, tree_no, row[1:]) for tree_no in range(num_trees)]


@pytest.fixture(params=["broadcast", "shuffled"])
def depth(request, monkeypatch) -> int:
    """Run a test on the broadcast and shuffle paths; the latter broadcasts only two tree levels."""
    if request.param == "shuffled":
        monkeypatch.setattr(trees, "BROADCAST_NODES", 50)
        monkeypatch.setattr(trees, "GROUP_NODES", 100)
        monkeypatch.setattr(trees, "GROUP_ROWS", 150)
    return 30


def test_forest_margin_is_positive_minus_negative_votes(spark, depth):
    forest, nodes = random_trees(spark, "RF", trees=6, depth=depth)
    rows = feature_rows(300)
    should_score = F.col("row_no") % 5 != 0
    scored_df = trees.with_tree_margin(
        make_df(spark, rows, FEATURES_SCHEMA), forest, "margin", should_score
    )
    for *row, margin in rows_of(scored_df):
        if None in row or row[0] % 5 == 0:
            assert margin is None
        else:
            assert margin == sum(
                2 * leaf[-1] - 1 for leaf in expected_leaves(nodes, 6, row)
            )
    assert scored_df.count() == len(rows)


def test_staged_margins_and_leaves_match_tree_traversal(spark, depth):
    model, nodes = random_trees(spark, "GBDT", trees=5, depth=depth)
    df = make_df(spark, feature_rows(100), FEATURES_SCHEMA).dropna()
    scored_df = trees.with_leaves(
        trees.with_staged_margins(df, model, "staged"), model, "leaves"
    )
    for *row, staged_margins, leaves in rows_of(scored_df):
        expected = expected_leaves(nodes, 5, row)
        assert leaves == [leaf[2] for leaf in expected]
        assert staged_margins == list(
            accumulate(leaf[1] * leaf[-1] for leaf in expected)
        )


def test_batch_without_scorable_rows_returns_nulls(spark, depth):
    model, _ = random_trees(spark, "GBDT", trees=3, depth=depth)
    df = make_df(spark, [(0, None, *[1] * 7)], FEATURES_SCHEMA)
    scored_df = trees.with_leaves(with_prediction(df, model), model, "leaves")
    assert rows_of(scored_df.select("result", "leaves")) == [(None, None)]


def test_tied_vote_predicts_zero(spark):
    leaves = [
        (tree_no, 1.0, 0, -1, 0.0, 0, -1, -1, float(tree_no)) for tree_no in (0, 1)
    ]
    forest = TreeEnsemble(
        "RF", CLUSTERED_FEATURES, make_df(spark, leaves, TREE_NODES_SCHEMA), 2, 2
    )
    assert (
        with_prediction(make_df(spark, [(0,) * 9], FEATURES_SCHEMA), forest)
        .first()
        .result
        == 0
    )


def test_node_depth_counts_edges_from_root(spark):
    forest, nodes = random_trees(spark, "RF", trees=3, depth=30)
    depths = {(tree_no, 0): 0 for tree_no in range(3)}
    for tree_no, _, node_no, feature, _, _, left, right, _ in sorted(
        nodes, key=lambda n: n[2]
    ):
        if feature >= 0:
            depths[tree_no, left] = depths[tree_no, right] = (
                depths[tree_no, node_no] + 1
            )
    actual_df = with_depth(forest.nodes).select("tree_no", "node_no", "depth")
    assert rows_of(actual_df) == sorted((*key, depth) for key, depth in depths.items())
    assert max(depths.values()) == 30


@pytest.mark.parametrize("table_rows", [None, 3])
def test_lookup_join_matches_left_join_with_skewed_keys(spark, monkeypatch, table_rows):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    rows = [
        (row_id, key)
        for row_id, key in enumerate([1] * 30 + [None] * 20 + [2, 2, 3, 4])
    ]
    lookup = {1: "one", None: "none", 3: "three"}
    joined_df = skew.lookup_join(
        make_df(spark, rows, "id int, key int"),
        make_df(spark, lookup.items(), "key int, name string"),
        ["key"],
        table_rows,
    )
    assert rows_of(joined_df) == sort_rows(
        (row_id, key, lookup.get(key)) for row_id, key in rows
    )


def test_large_forest_scoring_avoids_shuffling_each_row_per_tree(
    spark, monkeypatch, stages_of
):
    splits = [(i, i % 8, 4.0, 0, 2 * i + 1, 2 * i + 2, 0.0) for i in range(31)]
    leaves = [(i, -1, 0.0, 0, -1, -1, float(i % 2)) for i in range(31, 63)]
    nodes = [(tree_no, 1.0, *node) for tree_no in range(20) for node in splits + leaves]
    forest = TreeEnsemble(
        "RF",
        CLUSTERED_FEATURES,
        make_df(spark, nodes, TREE_NODES_SCHEMA),
        20,
        len(nodes),
    )
    feature_cols = {
        name: F.xxhash64("id", F.lit(name)) % 10 for name in CLUSTERED_FEATURES
    }
    df = spark.range(0, 20_000, 1, 3).withColumns(feature_cols)
    actual = []
    expected = rows_of(trees.with_tree_margin(df, forest, "margin"))
    monkeypatch.setattr(trees, "BROADCAST_NODES", 200)
    monkeypatch.setattr(trees, "GROUP_NODES", 300)
    monkeypatch.setattr(trees, "BLOCK_VISITS", 70_000, raising=False)
    stages = stages_of(
        lambda: actual.extend(rows_of(trees.with_tree_margin(df, forest, "m")))
    )
    assert actual == expected
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * 20_000
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 15 * 20 * 20_000


def test_heap_index_depth_is_exact_without_binary_string_conversion(spark):
    expected = [
        (2**depth - 1 + offset, depth)
        for depth in range(31)
        for offset in (0, 2**depth - 1)
    ]
    depth = depth_of(F.col("place"))
    assert (
        rows_of(make_df(spark, expected, "place int, depth int").select("place", depth))
        == expected
    )
    assert "bin(" not in str(depth)
