import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickscore.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    ascii_lower,
    null_last,
    random_text,
    uses_python_udf,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def normalize_line(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force_line_dedup(rows):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: null_last(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize_line(line), doc_id)
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            raw_line
            for raw_line in lines
            if len(normalize_line(raw_line)) < 10
            or first_doc_ids[normalize_line(raw_line)] == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def make_corpus_with_duplicate_lines():
    rng = random.Random(0)
    pool = [random_text(rng, rng.randrange(4)) for _ in range(150)]
    pool += [
        "ÉCOLE du soir",
        "École DU soir",
        "école du soir",
        "éééééééé9",
        "éééééééé10",
        "a" * 10,
    ]

    def make_line():
        padded = rng.choice(["{}", " {}\r", "\t{}\x0b\x0c", " {}"]).format(
            rng.choice(pool)
        )
        return padded.replace("a", rng.choice("aA"))

    return [
        (n, "\n".join(make_line() for _ in range(rng.randrange(12))))
        for n in range(200)
    ]


@pytest.mark.parametrize("batches, fan_in", [(1, 2), (6, 2)])
def test_line_dedup_matches_brute_force_for_any_batch_count(spark, batches, fan_in):
    rows = (
        make_corpus_with_duplicate_lines()
        + EDGE_CASE_ROWS
        + [(None, "École DU soir"), (999, "is there twice over")]
    )
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_lines", F.lit("replaced")
    )
    deduped_df = drop_repeated_lines(docs, batches=batches, fan_in=fan_in)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    assert bag(deduped_df.select(*RESULT_COLUMNS)) == brute_force_line_dedup(rows)
    assert not uses_python_udf(deduped_df)


def test_handles_documents_with_many_lines(spark):
    text = "\n".join(f"line number {n}" for n in range(100_000))
    rows = [(2, text + "\nan ending of its own"), (1, text)]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert bag(deduped_df.where("length(text) > 0")) == brute_force_line_dedup(rows)


def test_index_deduplicates_incrementally_and_compacts_runs(spark):
    rows = make_corpus_with_duplicate_lines()
    with LineIndex(fan_in=2) as index:
        deduped_batches = [
            index.add(documents(spark, rows[start : start + 40]))
            for start in range(0, 200, 40)
        ]
        assert index.levels == [2, 0]
    assert sum(map(bag, deduped_batches), Counter()) == brute_force_line_dedup(rows)
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
