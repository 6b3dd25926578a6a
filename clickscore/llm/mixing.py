"""Mix sources to target weights using pivotal dependent rounding (Deville and Tille, 1998).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Independent Bernoulli sampling would meet the target only in expectation. Instead,
documents are paired, and probability mass (weighted by word count) is transferred between them
until one probability reaches 0 or 1. The direction is randomized so that each document keeps its
expected copy count, and the pair's probability-weighted word total is preserved exactly.

Pairing runs as a tree reduction. Each node leaves at most one document unrounded and passes it to
its parent. The last document of a source is rounded to the nearest integer, so each source is
within half a document of its target.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.arrays import mix64, split_words, text_chunks
from clickscore.llm.tables import broadcast_if_small, stored, text_or_empty

NODE_ROWS = 1024

# Rows that match on these columns are exact duplicates and are rounded as one sampling unit.
_IDENTITY_COLUMNS = ("source", "doc_id", "draw", "variant")
_REPEAT_CHUNK_SIZE = 10_000


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sorted_sources = docs.select("source").distinct().sort(F.asc_nulls_last("source"))
    # Number sources within each partition to avoid moving them all to a single task.
    index_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id() % 2**33,
    }
    sources = stored(sorted_sources.withColumns(index_cols), "sources")
    sizes = Counter(dict(sources.groupBy("part").count().collect()))
    offsets = accumulate(
        (sizes[partition] for partition in range(max(sizes, default=0))), initial=0
    )
    global_index = F.lit(list(offsets))[F.col("part")] + F.col("place")
    weight = F.lit([float(value) for value in cycle])[global_index % len(cycle)]
    return sources.select("source", weight.alias("weight"))


class Mixture:
    """Per-document copy counts that make each source's word count follow its weight.

    ``weights`` has ``source`` and ``weight`` columns; missing sources get weight 0. The total word
    budget is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its
    own size, and any excess is redistributed. Results are deterministic given the input and ``seed``.

    Null is treated as a separate source. Null and empty texts have size 0 and are still sampled at
    their source's rate. Duplicate rows are each counted, and ``doc_id`` may be null. Documents are
    never truncated. Other columns have no effect. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 0,
        *,
        node_rows: int = NODE_ROWS,
    ):
        if budget < 0 or max_epochs <= 0 or node_rows < 2:
            raise ValueError(
                "budget must be at least 0, max_epochs above 0, and node_rows above 1"
            )
        text = text_or_empty().alias("text")
        self._rows = docs.select(
            *_identity_columns(seed), text, F.struct("*").alias("row")
        )
        texts = self._rows.drop("row")
        doc_sizes = texts.mapInArrow(
            _count_words, texts.drop("text").schema.toDDL() + ", size long"
        )
        units = doc_sizes.groupBy(*_IDENTITY_COLUMNS, "size").agg(
            F.count("*").alias("n_rows")
        )
        units = stored(units, "mixture-units")
        targets = stored(
            _compute_source_targets(units, weights, budget, max_epochs),
            "source-targets",
        )
        self._units = _round_copy_counts(units, targets, node_rows)

    def plan(self) -> DataFrame:
        """Return one row per input row, with its ``copies`` and sampled word count (``taken``).

        The other columns are ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
        """
        rows = _repeat_rows(self._units, "n_rows")
        copies = F.expr("copies div n_rows + int(repeat_no < copies % n_rows)")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, each repeated according to its copy count."""
        join_key = F.struct(*_IDENTITY_COLUMNS).alias("identity")
        unique_rows = self._rows.select(join_key, "row").dropDuplicates(["identity"])
        copy_counts = self._units.select(join_key, "copies").hint("shuffle_hash")
        return _repeat_rows(unique_rows.join(copy_counts, "identity"), "copies").select(
            "row.*"
        )


def _identity_columns(seed: int) -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        F.col("source").cast("string"),
        doc_id.alias("doc_id"),
        F.xxhash64(F.lit(seed), doc_id, "text").alias("draw"),
        F.xxhash64(F.to_json(F.struct("*").dropFields("text"))).alias("variant"),
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        word_counts = np.diff(split_words(chunk["text"])[1])
        yield chunk.drop_columns("text").append_column("size", pa.array(word_counts))


def _join_on_source(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    condition = F.col("source").eqNullSafe(F.col("its_source"))
    joined = left_df.join(
        right_df.withColumnRenamed("source", "its_source"), condition, "left"
    )
    return joined.drop("its_source")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget across sources by weighted water-filling, up to each one's cap."""
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.count("*").alias("n_units"),
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stored(_join_on_source(sizes, source_weights), "source-sizes")
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(
                F.col("source_size") * float(budget)
                - F.when(is_capped, cap).otherwise(0)
            ),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _round_copy_counts(
    units: DataFrame, targets: DataFrame, node_rows: int
) -> DataFrame:
    """Round each sampling unit's expected copy count to an integer ``copies`` column."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected = F.col("n_rows") * rate
    pending = _join_on_source(units, broadcast_if_small(targets)).withColumns(
        {
            "copies": F.floor(expected),
            "chance": expected - F.floor(expected),
            "node": F.pmod("draw", F.ceil(F.col("n_units") / node_rows)),
        }
    )
    rounded_levels = []
    n_remaining = targets.agg(F.max("n_units")).first()[0] or 0
    while n_remaining > 1:
        level_df = stored(_round_level(pending, len(rounded_levels)), "rounding-level")
        rounded_levels.append(level_df.where("chance in (0, 1)"))
        pending = level_df.where("chance not in (0, 1)")
        pending = pending.withColumn("node", F.expr(f"node div {node_rows}"))
        n_remaining = -(-n_remaining // node_rows)
    rounded = reduce(DataFrame.unionByName, [*rounded_levels, pending])
    return rounded.withColumn(
        "copies", F.col("copies") + F.round("chance").cast("long")
    )


def _round_level(pending: DataFrame, level: int) -> DataFrame:
    def round_group(units: pa.Table) -> pa.Table:
        return _round_node(level, units)

    return pending.groupBy("source", "node").applyInArrow(round_group, pending.schema)


def _round_node(level: int, units: pa.Table) -> pa.Table:
    """Round pairs of similarly sized units until at most one probability is fractional."""
    units = units.sort_by(
        [(name, "ascending") for name in ("size", "draw", "doc_id", "variant")]
    )
    sizes = units["size"].to_numpy()
    probs = units["chance"].to_numpy().copy()
    draws = mix64(units["draw"].to_numpy().view(np.uint64) + np.uint64(level))
    probs[sizes == 0] = (draws / 2.0**64 < probs)[sizes == 0]
    while len(fractional := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        draws = mix64(draws)
        expected_words = probs[left] * sizes[left] + probs[right] * sizes[right]
        max_prob = np.minimum(expected_words / sizes[left], 1)
        min_prob = np.maximum((expected_words - sizes[right]) / sizes[left], 0)
        left_wins = (
            draws[left] / 2.0**64 * (max_prob - min_prob) < probs[left] - min_prob
        )
        winner = np.where(left_wins, left, right)
        loser = np.where(left_wins, right, left)
        probs[winner] = np.minimum(expected_words / sizes[winner], 1)
        probs[loser] = np.clip((expected_words - sizes[winner]) / sizes[loser], 0, 1)
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat rows ``count_col`` times with a ``repeat_no``, exploding twice to bound array size."""
    last_index = F.col(count_col) - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_REPEAT_CHUNK_SIZE))
    indices = F.sequence(
        "repeat_no", F.least(F.col("repeat_no") + _REPEAT_CHUNK_SIZE - 1, last_index)
    )
    chunks = df.where(last_index >= 0).withColumn("repeat_no", F.explode(chunk_starts))
    return chunks.withColumn("repeat_no", F.explode(indices))
