"""Sum fixed-size arrays over a DataFrame when there are too many values for one column each."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate maximum fan-in: the number of partial sums merged by one task or by the driver.
MERGED_TASKS = 64

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


class TreeAggregator:
    """Sums the batches in each partition, then merges the partial sums by tree aggregation.

    If ``large`` is set, the final merge also runs on an executor, so the driver collects only one
    array.
    """

    def __init__(self, rows: DataFrame, large: bool = False):
        self._rows = rows
        self._collected = 1 if large else MERGED_TASKS
        self._tasks = rows.rdd.getNumPartitions()

    def of(self, measure: BatchAggregator) -> np.ndarray:
        """Sum ``measure`` over all batches. It must return a flat array of doubles per batch."""

        def merge(partial_sums: pa.RecordBatch | pa.Table) -> np.ndarray:
            return sum(
                np.frombuffer(total.as_buffer()) for total in partial_sums["total"]
            )

        partial_sums_df = _sum_per_partition(self._rows, measure)
        num_partitions = self._tasks
        while num_partitions > self._collected:
            num_partitions = math.ceil(num_partitions / MERGED_TASKS)
            partial_sums_df = _sum_per_partition(
                partial_sums_df.repartition(num_partitions), merge
            )
        return merge(partial_sums_df.toArrow())


def _sum_per_partition(rows: DataFrame, measure: BatchAggregator) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(measure, batches))
        if np.ndim(total):
            yield pa.record_batch({"total": [total.tobytes()]})

    return rows.mapInArrow(sum_batches, "total binary")
