"""Per-step Spark config overrides that leave the shared session unchanged."""

import math
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SMALL_TASK_BYTES = "8m"


def session_with(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session that shares the cache of ``spark`` and copies its config, with overrides."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A repeated getOrCreate() records cluster configs that cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def file_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session that caps file listing parallelism to avoid one listing task per file."""
    parallelism = 2 * spark.sparkContext.defaultParallelism
    return session_with(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def with_settings(df: DataFrame, overrides: Mapping[str, str | int]) -> DataFrame:
    """Bind ``df`` to a new session with the given config overrides."""
    return bind_to_session(df, session_with(df.sparkSession, overrides))


def with_small_partitions(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Configure small partitions for queries that buffer each task's input in a hash table or sort.

    Shuffles get at least one partition per ``rows_per_partition`` rows of ``df``, and neither files
    nor partitions are coalesced beyond a few megabytes. Task count grows instead of task size.
    """
    configured_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    overrides = {
        "spark.sql.shuffle.partitions": max(
            configured_partitions, math.ceil(df.count() / rows_per_partition)
        ),
        "spark.sql.files.maxPartitionBytes": _SMALL_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_TASK_BYTES,
    }
    return with_settings(df, overrides)


def rebalance_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance ``df`` for a write partitioned by ``partition_col``.

    Rows are shuffled by value, and skewed partitions are split. File creation is the bottleneck,
    so partitions are not coalesced just because they are small.
    """
    overrides = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    return with_settings(df, overrides).hint("rebalance", partition_col)


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``df`` to another session on the same SparkContext."""
    # A union belongs to the session of its left side, and the optimiser prunes an empty side.
    return session.createDataFrame([], df.schema).limit(0).union(df)
