"""Deterministic sampling based on hashes of row values.

Unlike ``rand()``, the results are stable across repartitioning and task retries. Samples with
different salts or seeds are independent.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# The CDF of the Poisson distribution with mean 1, evaluated at 0, 1, 2 and so on.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def seeded_hash(salt: str, seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *columns)


def to_bucket(hash_col: Column, num_buckets: int) -> Column:
    """Map a hash to a bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(hash_col, F.lit(num_buckets)).cast("int")


def to_uniform(hash_col: Column) -> Column:
    """Map a hash to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) * 2.0**-53


def to_poisson(hash_col: str) -> Column:
    """Map a hash to a Poisson(1) count: the row's weight in a bootstrap sample."""
    thresholds = (int((2 * probability - 1) * 2**63) for probability in _POISSON_CDF)
    return F.expr(
        " + ".join(f"int({hash_col} >= {threshold})" for threshold in thresholds)
    )
