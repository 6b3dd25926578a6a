"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    table_row_count: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with one narrow row per key. The join is null-safe.

    The table is broadcast if ``table_row_count`` is known and small. Otherwise only the entries for
    hot keys are broadcast, and the remaining rows use a shuffle join in which no key exceeds
    ``1 / HOT_KEYS`` of all rows. That path scans ``rows`` three times, so materialise it first.
    """
    if table_row_count is not None and table_row_count <= BROADCAST_ROWS:
        lookup = table.select(
            *(F.col(k).alias(f"{k}_there") for k in join_keys),
            *_value_columns(table, join_keys),
        )
        join_conditions = [
            F.col(key).eqNullSafe(F.col(f"{key}_there")) for key in join_keys
        ]
        joined = rows.join(F.broadcast(lookup), join_conditions, "left")
        return joined.select(*rows.columns, *_value_columns(table, join_keys))

    key = F.struct(*join_keys).alias("lookup_key")
    keyed_rows = rows.select(key, "*")
    keyed_table = table.select(key, *_value_columns(table, join_keys))
    key_counts = (
        keyed_rows.groupBy("lookup_key").count().orderBy(F.desc("count"), "lookup_key")
    )
    hot_keys = key_counts.limit(HOT_KEYS).select("lookup_key")
    hot_entries = keyed_table.join(F.broadcast(hot_keys), "lookup_key", "left_semi")
    hot_rows = keyed_rows.join(F.broadcast(hot_keys), "lookup_key", "left_semi")
    cold_rows = keyed_rows.join(F.broadcast(hot_keys), "lookup_key", "left_anti")
    return (
        hot_rows.join(F.broadcast(hot_entries), "lookup_key", "left")
        .unionByName(cold_rows.join(keyed_table, "lookup_key", "left"))
        .drop("lookup_key")
    )


def _value_columns(table: DataFrame, join_keys: Sequence[str]) -> list[str]:
    return [name for name in table.columns if name not in join_keys]
