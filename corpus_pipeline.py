"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents`` and ``labels`` tables. All stages but the last preserve their input columns,
regardless of name. Every stage processes text without truncation, accepts nulls in any column, and
returns empty output for empty input. Duplicate rows count as near-duplicates, so only one is kept,
provided the text contains at least one word.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.jaccard_join import JaccardJoin
from clickscore.llm.line_dedup import drop_repeated_lines
from clickscore.llm.queries import fit_toxicity_model, build_standard_mixture
from clickscore.llm.tokenization import encode, load_vocabulary
from clickscore.llm.toxicity import drop_toxic
from clickscore.sources.dataset import Dataset
from clickscore.sources.scratch import ScratchFolder, scratch_space


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a classifier fitted on ``labels``. Null text is scored as empty."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that appear in an earlier document and update ``n_chars`` for affected rows.

    All rows are kept, even if their text becomes empty. Null text stays null.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("rest")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", passthrough))
    row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("rest.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, plus all rows with no words."""
    return JaccardJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet the per-source targets. Copies keep the same id."""
    return build_standard_mixture(docs).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids. Null or empty text yields no tokens."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("tokenization", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage.

    A stage's intermediate tables and scratch input are deleted as soon as its output is written.
    """
    docs = Dataset(spark, sf_dir).table("documents")
    previous_output = None
    for name, stage in STAGES:
        output = ScratchFolder(spark, name)
        with scratch_space():
            stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs
