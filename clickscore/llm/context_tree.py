"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over n-gram count tables.

A *gram* is a long with a byte in its lowest 8 bits and the preceding bytes in the higher bits. The
byte is decomposed into eight binary decisions. A *node* encodes one decision in one context: the
higher bits hold the context bytes, and the lowest 8 hold a 1 followed by the bits decided so far.
Dropping the oldest byte gives its parent. A node has at most 256 children, so there are no hot keys.

Each node models its counts either by their Krichevsky-Trofimov estimate or by its children, with
equal priors. A prediction mixes the estimates of all depths by the resulting posterior weights.
"""

import math
import operator
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.tables import write_scratch_table, stored

MAX_DEPTH = 6


def score_ngrams(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Add ``score``, log10 P(byte | context), to a materialised table of ``gram`` and ``count``.

    N-grams with a count of 0 are also scored and do not affect the other scores.
    """
    decisions_df = _to_bit_decisions(ngrams_df)
    bit_counts = (
        F.sum(F.when(F.col("bit") == bit, F.col("count")).otherwise(0))
        for bit in (0, 1)
    )
    leaves_df = (
        decisions_df.groupBy("node").agg(*bit_counts).toDF("node", "zeros", "ones")
    )
    with ExitStack() as stack:

        def materialise_level(level_df: DataFrame) -> DataFrame:
            return stack.enter_context(write_scratch_table(level_df, "context-nodes"))

        levels = [
            materialise_level(leaves_df).withColumns(
                {"log_weighted": _log_kt_estimate(), "own": F.lit(1.0)}
            )
        ]
        for context_bytes in reversed(range(depth)):
            levels.append(
                materialise_level(_aggregate_parent_level(levels[-1], context_bytes))
            )

        mixture_df = _mix_level_probabilities(levels.pop(), F.lit(0.0), F.lit(1.0))
        for context_bytes in range(depth):
            parents_df = mixture_df.toDF("parent", "p_one", "rest").hint("shuffle_hash")
            level_df = (
                levels.pop()
                .withColumn("parent", _parent_node(context_bytes))
                .join(parents_df, "parent")
            )
            mixture_df = _mix_level_probabilities(
                level_df, F.col("p_one"), F.col("rest")
            )

        p_bit = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(1 - F.col("p_one"))
        predictions_df = decisions_df.join(mixture_df.hint("shuffle_hash"), "node")
        scores_df = predictions_df.groupBy("gram", "count").agg(
            F.sum(F.log10(p_bit)).alias("score")
        )
        return stored(scores_df, "gram-scores")


def _to_bit_decisions(ngrams_df: DataFrame) -> DataFrame:
    exploded_df = ngrams_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("step")
    )
    node = F.expr("(gram & ~255L) | shiftright((gram & 255) | 256, 8 - step)")
    bit = F.getbit("gram", 7 - F.col("step"))
    return exploded_df.select("gram", "count", node.alias("node"), bit.alias("bit"))


def _parent_node(context_bytes: int) -> Column:
    return F.col("node").bitwiseAND(256 ** (context_bytes + 1) - 1)


def _aggregate_parent_level(children_df: DataFrame, context_bytes: int) -> DataFrame:
    """Compute each parent's counts, weighted log probability and KT estimate's posterior weight."""
    totals_df = children_df.groupBy(_parent_node(context_bytes).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_split"),
    )
    log_kt = F.col("log_own")
    log_split = F.col("log_split")
    log_sum = F.greatest(log_kt, log_split) + F.log1p(F.exp(-F.abs(log_kt - log_split)))
    return totals_df.withColumn("log_own", _log_kt_estimate()).select(
        "node",
        "zeros",
        "ones",
        (log_sum - math.log(2)).alias("log_weighted"),
        F.exp(log_kt - log_sum).alias("own"),
    )


def _mix_level_probabilities(
    level_df: DataFrame, p_one: Column, remaining_weight: Column
) -> DataFrame:
    """Add each node's estimate to the mixture, using the weight remaining after shorter contexts."""
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    return level_df.select(
        "node",
        (p_one + remaining_weight * F.col("own") * estimate).alias("p_one"),
        (remaining_weight * (1 - F.col("own"))).alias("rest"),
    )


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov (KT) probability of a node's zero and one counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``x + 8``, where it is accurate to 11 digits."""
    z = x + 8
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z_squared) / z_squared) / z_squared
    ) / z
    rising_factorial = reduce(operator.mul, (x + i for i in range(8)))
    return (
        (z - 0.5) * F.ln(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.ln(rising_factorial)
    )
