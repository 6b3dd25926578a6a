import html
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from clickscore.llm import queries, queries_sql
from tests.duck import assert_same_table

SQL_BY_QUERY = {
    queries.near_copy_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small, query):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{small.folder}/documents.parquet"))
    expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, small.folder).toArrow(), expected)


def test_page_texts_extracts_article_blocks(spark, small):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = (
        queries.page_texts(spark, small.folder)
        .join(small.table("pages"), "page_id")
        .collect()
    )
    assert len(pages) == small.table("pages").count()
    assert all(
        page.text == extract_article_text(page.html) and page.n_chars == len(page.text)
        for page in pages
    )


def test_toxicity_model_beats_majority_baseline_on_held_out_documents(spark, small):
    scores_df = queries.toxicity_scores(spark, small.folder).where("held_out")
    rows = scores_df.join(small.table("labels"), "doc_id").collect()
    assert (
        sum(row.predicted != row.toxic for row in rows)
        <= sum(row.toxic for row in rows) / 2
    )


def test_quality_predictions_match_labels_when_base_rules_pass(spark, small):
    predictions_df = queries.quality_verdicts(spark, small.folder).where(
        "NOT base_failed"
    )
    rows = (
        predictions_df.drop("quality").join(small.table("labels"), "doc_id").collect()
    )
    assert sum(row.kept == row.quality for row in rows) >= 0.99 * len(rows) > 0


def test_tokenization_round_trips_all_documents(spark, tiny):
    assert queries.token_ids(spark, tiny.folder).where("round_trip").count() == 200


def test_substring_dedup_removes_all_bytes_of_exact_duplicates(spark, tiny):
    docs_df = tiny.table("documents")
    duplicates_df = (
        docs_df.groupBy("text").count().where("count > 1 AND length(text) >= 400")
    )
    deduplicated_df = queries.deduplicated_strings(spark, tiny.folder)
    rows = deduplicated_df.join(docs_df.join(duplicates_df, "text"), "doc_id").collect()
    assert rows and all(
        (row.n_removed, row.n_spans) == (row.n_bytes, 1) for row in rows
    )


def test_substring_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic data: two shared 60-word passages (359 and 419 bytes) and one unique text.
    short, long, unique = (
        " ".join(f"{prefix}{n:03}" for n in range(60))
        for prefix in ("ab", "cde", "fgh")
    )
    texts = [f"A{short}B", f"C{short}D", f"E{long}F", f"G{long}H", unique]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.deduplicated_strings(spark, str(tmp_path)).collect())
    assert [row.n_bytes for row in rows] == list(map(len, texts))
    assert [row.n_removed for row in rows] == [0, 0, 419, 419, 0]
