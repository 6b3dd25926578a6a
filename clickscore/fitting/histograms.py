"""Histograms of integer features over all rows, with bounded size for any value distribution."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first pass divides a feature's span into at most 2^12 buckets. Each later pass subdivides
# any bucket with multiple distinct values and more than 1/512 of the rows into 2^8 buckets.
_FIRST_BITS, _FURTHER_BITS = 12, 8
_MAX_BUCKET_FRACTION = 1 / 512


class HistogramBucket(NamedTuple):
    """A bucket's maximum value and row count."""

    top: int
    count: int


def compute_histograms(
    rows: DataFrame, features: Sequence[str], spans: Sequence[int], num_rows: int
) -> list[list[HistogramBucket]]:
    """Return each feature's buckets in ascending order; ``spans`` holds each feature's max - min.

    Counts are exact, so unlike a sample or a quantile sketch, they do not depend on partitioning.
    """
    histograms = [[] for _ in features]
    shifts = [max(span.bit_length() - _FIRST_BITS, 0) for span in spans]
    pending_filters = {i: F.lit(True) for i in range(len(features))}
    while pending_filters:
        values = {i: F.col(features[i]).cast("bigint") for i in pending_filters}
        entries = (
            F.when(
                pending_filters[i],
                F.array(F.lit(i), F.shiftright(value, shifts[i]), value),
            )
            for i, value in values.items()
        )
        entry = F.col("cell")
        exploded = rows.select(F.explode(F.array(*entries)).alias("cell")).where(
            entry.isNotNull()
        )
        bucket_stats = exploded.groupBy(entry[0], entry[1]).agg(
            F.min(entry[2]), F.max(entry[2]), F.count("*")
        )
        oversized = {}
        for i, bucket_no, min_value, max_value, count in bucket_stats.collect():
            if min_value < max_value and count > _MAX_BUCKET_FRACTION * num_rows:
                oversized.setdefault(i, []).append(bucket_no)
            else:
                histograms[i].append(HistogramBucket(max_value, count))
        pending_filters = {
            i: F.shiftright(values[i], shifts[i]).isin(oversized[i]) for i in oversized
        }
        shifts = [max(shift - _FURTHER_BITS, 0) for shift in shifts]
    return [sorted(buckets) for buckets in histograms]
