"""Count keys generated in Python, pre-aggregating them so Spark does not see every occurrence."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchCounter = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]]


def sum_by_key(
    df: DataFrame, count: BatchCounter, schema: str, max_buffered_rows: int = 1_500_000
) -> DataFrame:
    """Apply ``count`` to each partition and sum the resulting tables by their first column.

    Each task aggregates its buffer when it reaches ``max_buffered_rows`` rows, and flushes it if
    it is still at least half full.
    """
    partial_sums = df.mapInArrow(
        partial(_sum_in_partition, count, max_buffered_rows), schema
    )
    key_col, *count_cols = partial_sums.columns
    return partial_sums.groupBy(key_col).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _sum_in_partition(
    count: BatchCounter, max_buffered_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for table in count(batches):
        buffer.append(table)
        if sum(map(len, buffer)) >= max_buffered_rows:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) >= max_buffered_rows // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()
    # The Python worker is reused across tasks and would otherwise retain this memory.
    buffer.clear()
    pa.default_memory_pool().release_unused()


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    key_col, *count_cols = tables[0].column_names
    grouped = pa.concat_tables(tables).group_by(key_col, use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in count_cols])
    return pa.table(
        {key_col: sums[key_col]} | {name: sums[f"{name}_sum"] for name in count_cols}
    )
