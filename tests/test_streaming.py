"""Test each streaming query with checkpoint restarts and a replay of an already written batch."""

import gzip
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from clickscore.operators import trees
from clickscore.operators.features import distinct_examples, with_cluster
from clickscore.operators.prediction import Scorer
from clickscore.plans.scoring import score_each_click, score_profiles
from clickscore.schema import TRAIN_CLICKS_SCHEMA, UPLOADS_SCHEMA
from clickscore.streaming import monitoring, online_learning, profiles, shards, uploads
from tests.samples import (
    APP_OVER_CHANNEL,
    CLUSTERS,
    MONDAY,
    make_click,
    to_csv_text,
    example_rows,
    make_df,
    mean_log_loss,
    newton_logistic,
    noisy_clicks,
    random_trees,
    rows_of,
)

CLICKS = [row for row in noisy_clicks(1500) if row[5] is None or row[5].weekday() == 0]
LATE_CLICKS = [(*row[:5], row[5] - timedelta(weeks=9), *row[6:]) for row in CLICKS[:30]]
INPUT_BATCHES = [CLICKS[:120], [make_click(ip=None)], CLICKS[80:] + LATE_CLICKS]
ALL_INPUT_ROWS = [row for batch in INPUT_BATCHES for row in batch]


class FileStreamSource:
    """Manage the input directory and checkpoint of a file-based streaming query."""

    def __init__(self, spark, folder: Path, schema=TRAIN_CLICKS_SCHEMA):
        self.spark, self.schema = spark, schema
        self.arrivals = str(folder / "arrivals")
        self.checkpoint = str(folder / "checkpoint")

    def deliver(self, rows) -> None:
        make_df(self.spark, rows, self.schema).coalesce(1).write.mode("append").parquet(
            self.arrivals
        )

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.arrivals)

    def run(self, batches, start_query) -> None:
        """Run the query after writing each batch, then replay the last one as in crash recovery."""
        for rows in batches:
            self.deliver(rows)
            start_query().awaitTermination()
        self.lose_last_commit()
        replay_query = start_query()
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == len(batches) - 1

    def lose_last_commit(self) -> None:
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_profiles_are_scored_once_despite_late_duplicates(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output_dir = str(tmp_path / "out")
    scorer = Scorer(random_trees(spark, "RF", trees=3, depth=6)[0], CLUSTERS)
    source.run(
        INPUT_BATCHES,
        lambda: profiles.score_new_profiles(
            source.stream(), scorer, output_dir, source.checkpoint
        ),
    )
    expected_df = score_profiles(make_df(spark, ALL_INPUT_ROWS), scorer)
    assert rows_of(profiles.read_scored_profiles(spark, output_dir)) == rows_of(
        expected_df
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_clicks_update_hourly_metrics(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    scorer = Scorer(APP_OVER_CHANNEL, CLUSTERS)
    metrics = monitoring.HourlyMetrics(spark, str(tmp_path / "hours"))
    source.run(
        INPUT_BATCHES,
        lambda: monitoring.monitor_accuracy(
            source.stream(), scorer, metrics, source.checkpoint
        ),
    )
    valid_rows = [row for row in ALL_INPUT_ROWS if example_rows([row])]
    clicks = Counter(row[5] for row in valid_rows)
    attributed = Counter(row[5] for row in valid_rows if row[7])
    predicted = Counter(row[5] for row in valid_rows if row[1] > row[4])
    correct = Counter(row[5] for row in valid_rows if (row[1] > row[4]) == row[7])
    assert rows_of(metrics.read()) == sorted(
        (hour, count, attributed[hour], predicted[hour], correct[hour] / count)
        for hour, count in clicks.items()
    )


def test_monitoring_supports_non_broadcast_forest_and_resets_counts_for_new_query(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path)
    metrics = monitoring.HourlyMetrics(spark, str(tmp_path / "hours"))
    valid_rows = [row for row in CLICKS if example_rows([row])]
    source.deliver(valid_rows)
    forest_scorer = Scorer(random_trees(spark, "RF", trees=3, depth=6)[0], CLUSTERS)
    [predicted] = (
        score_each_click(make_df(spark, valid_rows), forest_scorer)
        .groupBy()
        .sum("result")
        .first()
    )
    monkeypatch.setattr(
        trees, "BROADCAST_NODES", forest_scorer.classifier.num_nodes - 1
    )
    for name, scorer in {
        "linear": Scorer(APP_OVER_CHANNEL, CLUSTERS),
        "forest": forest_scorer,
    }.items():
        checkpoint = str(tmp_path / name)
        monitoring.monitor_accuracy(
            source.stream(), scorer, metrics, checkpoint
        ).awaitTermination()
    totals_df = metrics.read().groupBy().sum("click_count", "predicted")
    assert rows_of(totals_df) == [(len(valid_rows), predicted)]


def test_late_arriving_upload_does_not_overwrite_newer_result(spark, store, tmp_path):
    store.save(CLUSTERS)
    store.save(APP_OVER_CHANNEL)

    def make_upload(
        upload_id: int, hours: int, name: str, apps: list[int], model_type="LRlbfgs"
    ) -> tuple:
        text = to_csv_text([make_click(app=app, channel=2) for app in apps])
        return (upload_id, MONDAY + timedelta(hours=hours), name, model_type, text)

    batches = [
        [
            make_upload(1, 5, "a.csv", [1, 3, 3, 4]),
            make_upload(2, 5, "b.csv", [3]),
            make_upload(3, 5, "c.csv", [3]),
        ],
        [
            make_upload(4, 9, "a.txt", [3]),
            make_upload(5, 9, "a.csv", [3], model_type="Bayes"),
        ],
        [
            make_upload(6, 4, "a.csv", [9]),
            make_upload(7, 5, "b.csv", []),
            make_upload(8, 1, "d.csv", [1]),
        ],
    ]
    source = FileStreamSource(spark, tmp_path, UPLOADS_SCHEMA)
    results = uploads.get_upload_results_table(spark, str(tmp_path / "results"))
    source.run(
        batches,
        lambda: uploads.track_upload_results(
            source.stream(), store, results, source.checkpoint
        ),
    )
    assert rows_of(results.read().drop("model_type", "uploaded_at")) == [
        ("a.csv", 1, 3, 2),
        ("b.csv", 7, 0, 0),
        ("c.csv", 3, 1, 1),
        ("d.csv", 8, 1, 0),
    ]


def test_new_files_add_only_new_examples(spark, tmp_path):
    class CsvStreamSource(FileStreamSource):
        def deliver(self, content: bytes) -> None:
            folder = Path(self.arrivals)
            folder.mkdir(exist_ok=True)
            (folder / f"log [{len(list(folder.iterdir()))}] ü.csv").write_bytes(content)

    # The second file contains synthetic, deliberately malformed bytes.
    file_contents = [to_csv_text(rows).encode() for rows in INPUT_BATCHES]
    file_contents[1] = b'\xff\xfe"\x00,\n\x80"""\n'
    source = CsvStreamSource(spark, tmp_path)
    table = shards.get_example_table(spark, str(tmp_path / "examples"))
    source.run(
        file_contents,
        lambda: shards.watch_shards(spark, source.arrivals, table, source.checkpoint),
    )
    assert rows_of(table.read()) == example_rows(ALL_INPUT_ROWS)


def test_corrupt_gzip_file_is_skipped_until_repaired(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    small_gzip = gzip.compress(to_csv_text([make_click(1)]).encode())
    # The last two files are synthetic and deliberately corrupt.
    files = {"a.csv.gz": small_gzip, "b.csv": to_csv_text([make_click(2)]).encode()}
    large_gzip = gzip.compress(
        to_csv_text([make_click(ip) for ip in range(10, 5000)]).encode()
    )
    files |= {"cut.csv.gz": large_gzip[:-20], "plain.csv.gz": b"not an archive"}
    Path(source.arrivals).mkdir()
    for name, content in files.items():
        Path(source.arrivals, name).write_bytes(content)
    table = shards.get_example_table(spark, str(tmp_path / "examples"))
    shards.watch_shards(
        spark, source.arrivals, table, source.checkpoint
    ).awaitTermination()
    assert rows_of(table.read()) == example_rows([make_click(1), make_click(2)])
    assert [Path(path).name for path in shards.list_skipped_files(table)] == list(
        files
    )[2:]

    Path(source.arrivals, "cut.csv.gz").write_bytes(
        gzip.compress(to_csv_text([make_click(3)]).encode())
    )
    Path(source.arrivals, "_hidden.csv").write_text(
        to_csv_text([make_click(3), make_click(4)])
    )
    shards.watch_shards(
        spark, source.arrivals, table, source.checkpoint
    ).awaitTermination()
    assert rows_of(table.read()) == example_rows(
        [make_click(ip) for ip in (1, 2, 3, 4)]
    )
    assert [Path(path).name for path in shards.list_skipped_files(table)] == [
        "plain.csv.gz"
    ]


def test_online_learning_progress_is_empty_before_first_valid_click(spark, tmp_path):
    assert online_learning.read_progress(spark, str(tmp_path / "progress")).isEmpty()


def test_online_learning_approaches_batch_fit_and_skips_replayed_batches(
    spark, store, tmp_path
):
    stale_model = replace(
        APP_OVER_CHANNEL, model_type="LRsgd", weights=(1e-3, -0.1, 0, 0, 0.05, 0, 0, 0)
    )
    store.save(CLUSTERS)
    store.save(stale_model)
    batches = [noisy_clicks(1500, seed) for seed in range(5)]
    batches.insert(2, [make_click(label=None)])
    source = FileStreamSource(spark, tmp_path)
    learner = online_learning.OnlineLearner(
        store, str(tmp_path / "progress"), source.checkpoint
    )
    source.run(batches, lambda: learner.start(source.stream()))

    progress = sorted(
        online_learning.read_progress(spark, learner.progress_dir).collect()
    )
    assert [row.batch_id for row in progress] == [0, 1, 3, 4, 5]
    assert len(list(Path(store.path, "LRsgd", "commits").glob("*.json"))) == 1 + len(
        progress
    )
    assert store.load("LRsgd").weights == tuple(progress[-1].weights)
    assert progress[0].log_loss == pytest.approx(progress[0].first_log_loss)

    holdout_df = with_cluster(
        distinct_examples(make_df(spark, noisy_clicks(3000, seed=99))), CLUSTERS
    )
    matrix = np.array(rows_of(holdout_df), dtype=float)
    x, y = matrix[:, :8], matrix[:, 8]
    losses = [
        mean_log_loss(x, y, w)
        for w in (stale_model.weights, *(row.weights for row in progress))
    ]
    assert losses == sorted(losses, reverse=True)
    assert losses[-1] < mean_log_loss(x, y, newton_logistic(x, y)) + 0.03
