import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickscore.llm.tokenization import decode, load_vocabulary
from clickscore.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

BOILERPLATE_LINE = "a line that every document ends with"
PIPELINE_EDGE_CASE_ROWS = [
    *EDGE_CASE_ROWS,
    (998, random_text(random.Random(1), 200_000)),
    (999, "is there twice over"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus where every tenth document is toxic and id 101 is a near-duplicate of id 1."""
    rng = random.Random(0)
    path = str(tmp_path_factory.mktemp("corpus"))
    # "grobnak" is a synthetic placeholder for a toxic word.
    texts = {n: random_text(rng, 80) + " grobnak" * (n % 10 == 0) for n in range(100)}
    texts[101] = texts[1] + " more"
    rows = [(n, f"{text}\n{BOILERPLATE_LINE}") for n, text in texts.items()]
    with_metadata_columns(documents(spark, rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(n, int(n % 10 == 0)) for n in range(90)]
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return path


def with_metadata_columns(docs):
    return docs.withColumns(
        {"source": F.lit("web"), "n_chars": F.length("text").cast("long")}
    )


def test_pipeline_applies_all_stages(spark, folder):
    output_rows = decode(
        corpus_pipeline.run(spark, folder), load_vocabulary()
    ).collect()
    assert {row.doc_id for row in output_rows} == {n for n in range(100) if n % 10}
    assert {row.doc_id for row in output_rows if BOILERPLATE_LINE in row.text} == {1}
    assert len(output_rows) == pytest.approx(135, abs=1)
    assert all(row.round_trip for row in output_rows)


@pytest.mark.parametrize("rows", [PIPELINE_EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_preserve_schema(spark, folder, tmp_path, rows):
    source = F.when(F.col("doc_id") > 903, "web")
    docs = with_clashing_columns(
        with_metadata_columns(documents(spark, rows))
    ).withColumn("source", source)
    docs = docs.withColumn("n_lines", F.lit("its own"))
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == expected_dtypes
        assert docs.where(
            "NOT n_chars <=> length(text) OR n_lines != 'its own'"
        ).isEmpty()
        assert docs.isEmpty() == (not rows)
    assert corpus_pipeline.encode_documents(spark, docs, folder).count() == docs.count()
