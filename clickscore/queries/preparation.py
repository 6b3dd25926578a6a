"""Queries that validate the input tables and build training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.operators import features, file_checks, folds, sketches, validation
from clickscore.plans import ingestion
from clickscore.schema import BASE_FEATURES, CLUSTERED_FEATURES
from clickscore.sources.csv_blocks import text_blocks
from clickscore.sources.dataset import Dataset
from clickscore.sources.scratch import new_scratch_path


def validate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each click table's valid rows, and its invalid rows by failure reason."""
    data = Dataset(spark, data_dir)
    train_counts, score_counts = (
        validation.count_validation_results(data.table(name), labelled).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, labelled in (("train_clicks", True), ("score_clicks", False))
    )
    return train_counts.unionByName(score_counts)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes, weekday, hour and label of every labelled click, including invalid ones."""
    return features.select_features(
        Dataset(spark, data_dir).train_clicks, labelled=True
    )


def scoring_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct profiles of the new clicks, which are the input to scoring."""
    return features.distinct_profiles(Dataset(spark, data_dir).score_clicks)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct examples, with the deployed cluster feature, to a table."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "examples")
    return ingestion.write_examples(
        data.train_clicks, data.store().load_clusters(), path
    )


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's label and eight-feature vector, in the order saved models expect."""
    data = Dataset(spark, data_dir)
    examples = features.distinct_examples(data.train_clicks)
    clustered = features.with_cluster(examples, data.store().load_clusters())
    return features.labelled_vectors(clustered, CLUSTERED_FEATURES)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to one of five cross-validation folds."""
    return folds.with_fold(
        features.distinct_examples(Dataset(spark, data_dir).train_clicks)
    )


def quarantine_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training files' valid lines and return the quarantined lines with their errors."""
    blocks = text_blocks(
        Dataset(spark, data_dir).train_shards.select("file_name", "file_text")
    )
    output_dir = new_scratch_path(spark, "shards")
    return ingestion.quarantine_lines(
        blocks, f"{output_dir}/clicks", f"{output_dir}/quarantine"
    )


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file."""
    texts = Dataset(spark, data_dir).uploads.select("upload_id", "file_text")
    return file_checks.infer_column_types(
        text_blocks(texts.where(F.col("file_text").isNotNull()))
    )


def merge_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train_clicks examples with their click counts, then upsert those from the shards."""
    data = Dataset(spark, data_dir)
    counts = ingestion.ExampleCounts(spark, new_scratch_path(spark, "example-counts"))
    counts.start(data.train_clicks)
    counts.merge_texts(data.train_shards)
    return counts.read()


def estimate_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IPs and examples per day, to size a training run."""
    return sketches.daily_distinct_counts(Dataset(spark, data_dir).train_clicks)


def estimate_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely click farms: heavy-hitter IPs with at least 0.2% of all labelled clicks."""
    return sketches.heavy_hitter_ips(Dataset(spark, data_dir).train_clicks)


def estimate_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins per feature, roughly the resolution tree models use."""
    examples = features.distinct_examples(Dataset(spark, data_dir).train_clicks)
    return sketches.quantile_edges(examples, BASE_FEATURES)
