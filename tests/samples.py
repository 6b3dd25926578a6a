"""Synthetic clicks and models, and reference implementations for verifying results."""

import csv
import random
import re
from datetime import datetime, timedelta
from itertools import chain, repeat
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clickscore.models import Clusters, LinearModel, TreeEnsemble
from clickscore.schema import CLUSTERED_FEATURES, TRAIN_CLICKS_SCHEMA, TREE_NODES_SCHEMA
from clickscore.settings import Settings
from clickscore.sources.literals import create_small_dataframe

MONDAY = datetime(2024, 3, 4)
TRAIN_HEADER = ",".join(TRAIN_CLICKS_SCHEMA.names)
SCORE_HEADER = "click_id,ip,app,device,os,channel,click_time"
CLUSTERS = Clusters(((1.0, 4.0), (3.0, 12.0), (5.0, 20.0)))

# Predicts 1 exactly when the app code exceeds the channel code.
APP_OVER_CHANNEL = LinearModel(
    "LRlbfgs", CLUSTERED_FEATURES, (0, 1.0, 0, 0, -1.0, 0, 0, 0)
)


def make_df(spark: SparkSession, rows, schema=TRAIN_CLICKS_SCHEMA) -> DataFrame:
    return create_small_dataframe(
        spark, rows, schema if isinstance(schema, str) else schema.toDDL()
    )


def make_click(ip=1, app=1, device=1, os=1, channel=1, hours=0.0, label=0) -> tuple:
    """Build a ``TRAIN_CLICKS_SCHEMA`` row with a click time ``hours`` after Monday 00:00."""
    click_time = None if hours is None else MONDAY + timedelta(hours=hours)
    return (ip, app, device, os, channel, click_time, None, label)


def noisy_clicks(count: int, seed: int = 1) -> list[tuple]:
    """Generate IP-skewed clicks with noisy app/hour-based labels, plus duplicate and invalid rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        ip = 7 if rng.random() < 1 / 3 else rng.randrange(1000)
        app, hours = rng.randrange(12), rng.randrange(168)
        label = int((app >= 8 and hours % 24 >= 9) != (rng.random() < 0.05))
        codes = rng.randrange(3), rng.randrange(5), rng.randrange(40)
        rows.append(make_click(ip, app, *codes, hours, label))
    return [
        *rows,
        *rows[:20],
        make_click(ip=None),
        make_click(hours=None),
        make_click(label=9),
        make_click(label=None),
    ]


def example_rows(clicks: list[tuple]) -> list[tuple]:
    """Convert valid clicks to sorted, deduplicated training examples."""
    return sorted(
        {
            (*codes, click_time.weekday(), click_time.hour, label)
            for *codes, click_time, _, label in clicks
            if None not in (*codes, click_time) and label in (0, 1)
        }
    )


def to_csv_text(rows: list[tuple], header: str = TRAIN_HEADER) -> str:
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    return "\n".join([header, *lines]) + "\n"


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = zip(
        *(column.to_pylist() for column in result.toArrow().columns), strict=True
    )
    return sort_rows(rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_output(output_dir: Path) -> list[dict[str, str]]:
    """Read all CSV part files in a directory, using each file's own header."""
    part_files = sorted(output_dir.glob("*.csv"))
    assert part_files
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def parse_csv_lines(text: str) -> list[tuple[int, str, dict[str, str]]]:
    """Parse each data line into (line number, raw text, fields by name) with Python's csv module."""
    numbered_lines = [
        (line_no, line)
        for line_no, line in enumerate(re.split(r"\r?\n", text), 1)
        if line
    ]
    # The csv module treats a lone CR as a line terminator, but here it is an ordinary character.
    parsed = [next(csv.reader([line.replace("\r", "?")])) for _, line in numbered_lines]
    return [
        (
            line_no,
            line,
            dict(
                reversed(list(zip(parsed[0], chain(fields, repeat("")), strict=False)))
            ),
        )
        for (line_no, line), fields in zip(numbered_lines[1:], parsed[1:], strict=True)
    ]


def parse_value(column_name: str, text: str | None):
    if column_name.endswith("_time"):
        try:
            timestamp = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return timestamp if str(timestamp) == text else None
    bound = 2**63 if column_name in ("ip", "click_id") else 2**31
    is_valid = re.fullmatch("-?[0-9]+", text or "") and -bound <= int(text) < bound
    return int(text) if is_valid else None


def random_trees(
    spark: SparkSession, model_type: str, trees: int, depth: int, seed: int = 1
) -> tuple[TreeEnsemble, list[tuple]]:
    """Return unbalanced trees with numeric and categorical splits, and their shuffled node rows."""
    rng = random.Random(seed)
    nodes = []

    def build_subtree(
        tree_no: int, node_ids, remaining_depth: int, is_rightmost: bool
    ) -> int:
        node_id = next(node_ids)
        weight = 1.0 if model_type == "RF" or tree_no == 0 else 0.1
        if remaining_depth == 0 or (not is_rightmost and rng.random() < 0.55):
            value = (
                float(rng.randrange(2)) if model_type == "RF" else rng.uniform(-1, 1)
            )
            nodes.append((tree_no, weight, node_id, -1, 0.0, 0, -1, -1, value))
            return node_id
        mask = rng.randrange(1, 2**10) if rng.random() < 0.2 else 0
        threshold = 0.0 if mask else float(rng.randrange(10))
        children = [
            build_subtree(
                tree_no, node_ids, remaining_depth - 1, is_rightmost and is_right
            )
            for is_right in (False, True)
        ]
        nodes.append(
            (
                tree_no,
                weight,
                node_id,
                rng.randrange(8),
                threshold,
                mask,
                *children,
                0.0,
            )
        )
        return node_id

    for tree_no in range(trees):
        build_subtree(
            tree_no, iter(range(0, 10**9, 3)), 0 if tree_no == 1 else depth, True
        )
    rng.shuffle(nodes)
    nodes_df = make_df(spark, nodes, TREE_NODES_SCHEMA)
    return (
        TreeEnsemble(model_type, CLUSTERED_FEATURES, nodes_df, trees, len(nodes)),
        nodes,
    )


def find_leaf(nodes: dict[tuple[int, int], tuple], tree_no: int, features) -> tuple:
    """Traverse a tree to the leaf for ``features``; ``nodes`` is keyed by tree and node number."""
    node = nodes[tree_no, 0]
    while node[3] >= 0:
        _, _, _, feature, threshold, mask, left, right, _ = node
        value = features[feature]
        goes_left = (
            (value >= 0 and mask >> int(value) & 1) if mask else value <= threshold
        )
        node = nodes[tree_no, left if goes_left else right]
    return node


def index_nodes(nodes) -> dict[tuple[int, int], tuple]:
    return {(node[0], node[2]): tuple(node) for node in nodes}


def reference_gradient_descent(
    x: np.ndarray, y: np.ndarray, settings: Settings
) -> tuple[np.ndarray, int]:
    weights = np.zeros(x.shape[1])
    signed_labels = 2 * y - 1
    for iteration in range(1, settings["iterations"] + 1):
        margin = x @ weights
        step_size = settings["step"] / iteration**0.5
        if settings.model_type == "SVM":
            margin_gradient = -signed_labels * (signed_labels * margin < 1)
        else:
            margin_gradient = np.exp(-np.logaddexp(0, -margin)) - y
        previous_weights = weights
        weights = (
            1 - settings["regParam"] * step_size
        ) * weights - step_size * margin_gradient @ x / len(y)
        tolerance = settings["convergenceTol"] * max(np.linalg.norm(weights), 1)
        if iteration > 1 and np.linalg.norm(weights - previous_weights) < tolerance:
            break
    return weights, iteration


def newton_logistic(x: np.ndarray, y: np.ndarray, l2: float = 0.0) -> np.ndarray:
    """Return the exact minimiser of the mean log loss plus an L2 penalty on standardised weights."""
    std = x.std(axis=0, ddof=1)
    x_scaled, weights = x / std, np.zeros(x.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x_scaled @ weights))
        hessian = x_scaled.T * (probs * (1 - probs)) @ x_scaled / len(y) + l2 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, x_scaled.T @ (probs - y) / len(y) + l2 * weights
        )
    return weights / std


def mean_log_loss(x: np.ndarray, y: np.ndarray, weights) -> float:
    return float(np.logaddexp(0, -(2 * y - 1) * (x @ np.array(weights))).mean())
