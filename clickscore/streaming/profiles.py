"""Deduplicate streaming clicks by profile and score each profile once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickscore.operators.features import distinct_profiles
from clickscore.operators.prediction import Scorer
from clickscore.streaming.batches import start_foreach_batch

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def score_new_profiles(
    clicks: DataFrame,
    scorer: Scorer,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append predictions for previously unseen profiles to ``output_dir``.

    A profile can recur weeks later, so there is no watermark and deduplication state never
    expires. The state grows with the number of distinct profiles, so it is kept on disk in RocksDB.
    Each batch overwrites its own partition, which makes replays idempotent.
    """

    def write_batch(profiles: DataFrame, batch_id: int) -> None:
        scorer.score(profiles).write.mode("overwrite").parquet(
            f"{output_dir}/batch_id={batch_id}"
        )

    with _temporary_conf_defaults(clicks.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_foreach_batch(
            distinct_profiles(clicks), write_batch, checkpoint_dir, interval
        )


def read_scored_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).drop("batch_id")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs; a query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
