"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Input partitions are the leaves of a binomial tree. Each holds its digests as sorted runs, one per
hash bucket. In every round, each group of ``fan_in`` nodes merges its runs into its first node,
keeping the top-ranked row for each text. A text therefore appears at most once per run, however
many duplicates it has, and bucketing keeps the runs short regardless of input size.

Two entries are duplicates only if their SHA-256 digests match along with two independent collision
checks: the byte length and a second hash. The texts themselves are never shuffled.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.tables import stored, text_or_empty

RUN_ENTRIES = 2048

# Each leaf gets one bit in a 64-bit mask that tracks which leaves contain a given text.
_LEAVES = 64

KeepPolicy = Literal["smallest", "largest"]


def mark_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    *,
    fan_in: int = 4,
    run_entries: int = RUN_ENTRIES
) -> DataFrame:
    """Mark the row to keep in each group of identical texts, by smallest or largest ``doc_id``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary
    SHA-256 ``digest``. Null text is treated as empty, and a null ``doc_id`` ranks last. Exactly one
    row per text is kept, even if entire rows are duplicated. Texts are hashed without truncation.
    Other columns are ignored, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    keyed = docs.select(
        F.col("doc_id").cast("long"),
        _text_key().alias("key"),
        F.monotonically_increasing_id().alias("row_no"),
        F.pmod(F.spark_partition_id(), F.lit(_LEAVES)).alias("leaf"),
    )
    rows = stored(keyed, "digests")
    runs = _build_leaf_runs(rows, keep, max(256, math.ceil(rows.count() / run_entries)))
    stride = 1
    while stride < _LEAVES:
        stride *= fan_in
        runs = _merge_round(runs, stride)

    # A plain ``inline`` would add a filter on ``run``, re-evaluating the merge for every entry.
    duplicates = runs.select(F.inline_outer("run")).where(F.col("group_size") > 1)
    # Include the leaf in the join key to reduce skew from heavily duplicated texts.
    all_leaves = F.sequence(F.lit(0), F.lit(_LEAVES - 1))
    leaves = F.filter(all_leaves, lambda leaf: F.getbit("leaves", leaf) == 1)
    best_rows = duplicates.select(
        "key", "best", "group_size", F.explode(leaves).alias("leaf")
    )
    return rows.join(best_rows.hint("shuffle_hash"), ["key", "leaf"], "left").select(
        "doc_id",
        F.coalesce("best.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("best.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
        F.col("key.digest").alias("digest"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows that ``mark_duplicates`` marks as kept, with all input columns."""
    kept_ids = (
        mark_duplicates(docs, keep)
        .where("kept")
        .select(F.struct("doc_id", "digest").alias("id"))
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _digest())
    rows = docs.select(join_key.alias("id"), F.struct("*").alias("row")).dropDuplicates(
        ["id"]
    )
    return rows.join(kept_ids, "id", "left_semi").select("row.*")


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _text_key() -> Column:
    text = text_or_empty()
    collision_checks = F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias(
        "hash"
    )
    return F.struct(_digest(), *collision_checks)


def _build_leaf_runs(rows: DataFrame, keep: KeepPolicy, n_buckets: int) -> DataFrame:
    # The merge keeps the minimum ``best``, so bitwise NOT is used to reverse the id order.
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        rank.isNull().alias("unnamed"), rank.alias("rank"), "row_no", "doc_id"
    )
    entries = rows.groupBy("leaf", "key").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    entry = F.struct(
        "key", "best", "group_size", F.expr("shiftleft(1L, leaf)").alias("leaves")
    )
    bucket = F.pmod(F.col("key.hash"), F.lit(n_buckets)).alias("range_no")
    return entries.groupBy(bucket, F.col("leaf").alias("node")).agg(
        F.sort_array(F.collect_list(entry)).alias("run")
    )


def _merge_round(runs: DataFrame, stride: int) -> DataFrame:
    """Merge the runs of each group of ``stride`` nodes into the group's first node."""
    parent_node = (F.col("node") - F.col("node") % stride).alias("node")
    # Spark sorts arrays of structs with a natural merge sort, so presorted runs are only merged.
    merged = runs.groupBy("range_no", parent_node).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("entries")
    )
    entries = F.col("entries")
    boundaries = F.col("cuts")

    def is_key_boundary(index: Column) -> Column:
        return ~F.get(entries, index)["key"].eqNullSafe(
            F.get(entries, index - 1)["key"]
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        duplicates = F.slice(
            entries, start + 2, boundaries[group_index + 1] - start - 1
        )
        return F.aggregate(duplicates, entries[start], _merge_duplicate)

    with_boundaries = merged.withColumn(
        "cuts", F.filter(F.sequence(F.lit(0), F.size(entries)), is_key_boundary)
    )
    run = F.transform(F.slice(boundaries, 1, F.size(boundaries) - 1), merge_group)
    return with_boundaries.select("range_no", "node", run.alias("run"))


def _merge_duplicate(winner: Column, duplicate: Column) -> Column:
    merged = winner.withField(
        "group_size", winner["group_size"] + duplicate["group_size"]
    )
    return merged.withField("leaves", winner["leaves"].bitwiseOR(duplicate["leaves"]))
