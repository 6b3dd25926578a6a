import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickscore.llm import exact_dedup
from clickscore.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    uses_python_udf,
    with_clashing_columns,
)


def make_corpus_with_duplicates():
    rng = random.Random(0)
    rows = [(n, rng.choice(["hot", f"text {rng.randrange(300)}"])) for n in range(800)]
    long_text = "x" * 2_000_000
    return (
        rows
        + EDGE_CASE_ROWS
        + [(None, "hot"), (850, long_text + "a"), (851, long_text + "b")]
    )


def brute_force_exact_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    results = Counter()
    for text, ids in ids_by_text.items():
        keep_id = choose((n for n in ids if n is not None), default=None)
        for i, doc_id in enumerate(ids):
            is_kept = i == ids.index(keep_id)
            results[
                doc_id, keep_id, len(ids), is_kept, sha256(text.encode()).digest()
            ] += 1
    return results


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 3), ("largest", max, 4)]
)
def test_mark_duplicates_matches_brute_force_across_partitions(
    spark, keep, choose, fan_in
):
    rows = make_corpus_with_duplicates()
    docs = with_clashing_columns(documents(spark, rows)).repartition(70)
    marked_df = mark_duplicates(docs, keep, fan_in=fan_in)
    assert bag(marked_df) == brute_force_exact_dedup(rows, choose)
    assert not uses_python_udf(marked_df)


def test_hash_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: F.lit(b"collision").alias("digest")
    )
    marked_df = mark_duplicates(documents(spark, [(1, "ab"), (2, "ba"), (3, "ab")]))
    assert bag(marked_df.select("doc_id", "keep_id")) == Counter(
        [(1, 1), (2, 2), (3, 1)]
    )


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert bag(deduped_df.select("doc_id", "text")) == Counter(
        set(EDGE_CASE_ROWS) - {(901, "")}
    )


def test_empty_input(spark):
    assert mark_duplicates(documents(spark, [])).count() == 0
