"""Corpus queries over a directory of Parquet tables: ``documents``, ``labels`` and ``pages``.

Each query takes ``(spark, data_dir)`` and returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.exact_dedup import mark_duplicates
from clickscore.llm.html_extraction import extract_main_text
from clickscore.llm.jaccard_join import JaccardJoin
from clickscore.llm.language_model import score_documents
from clickscore.llm.line_dedup import drop_repeated_lines
from clickscore.llm.mixing import Mixture, cyclic_weights
from clickscore.llm.quality import classify_quality, train_quality_model
from clickscore.llm.substring_dedup import remove_repeated_strings
from clickscore.llm.tables import with_small_batches, stored, text_or_empty
from clickscore.llm.text_statistics import text_statistics
from clickscore.llm.tokenization import encode, load_vocabulary
from clickscore.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from clickscore.sources.dataset import Dataset


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents")


def _is_held_out(n_buckets: int) -> Column:
    """Hold out one of ``n_buckets`` hash buckets of ``doc_id``, plus all rows with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0, F.lit(True)
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on an 80% training split of the labels."""
    labels = Dataset(spark, data_dir).table("labels").where(~_is_held_out(5))
    return train_toxicity(_read_documents(spark, data_dir), labels)


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with cyclic weights (3, 1, 2), a 150% word budget and at most two epochs."""
    return Mixture(docs, cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode(_read_documents(spark, data_dir), load_vocabulary())


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.75 on 5-word shingles)."""
    return JaccardJoin(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).components()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with identical text."""
    marked = mark_duplicates(_read_documents(spark, data_dir), keep="largest")
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 90% of the corpus."""
    return score_documents(_read_documents(spark, data_dir), training=~_is_held_out(10))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents with the heuristic rules and a model trained on the quality labels."""
    statistics = stored(
        text_statistics(_read_documents(spark, data_dir)), "text-statistics"
    )
    model = train_quality_model(statistics, Dataset(spark, data_dir).table("labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified = classify_quality(statistics, model)
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(Dataset(spark, data_dir).table("pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from training."""
    score = toxicity_score(fit_toxicity_model(spark, data_dir)).alias("score")
    docs = with_small_batches(_read_documents(spark, data_dir))
    scored = docs.select("doc_id", _is_held_out(5).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture takes from each document."""
    return build_standard_mixture(
        _read_documents(spark, data_dir).select("doc_id", "text", "source")
    ).plan()


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return removal counts and a hash of the kept bytes."""
    n_removed = F.expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)")
    return remove_repeated_strings(_read_documents(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
