"""Score uploads as they arrive, using Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscore.operators.admission import OUTPUT_KEY, get_latest_accepted, recency_key
from clickscore.plans.uploads import score_requests, summarise_files
from clickscore.sources.model_store import ModelSource
from clickscore.sources.scratch import cached
from clickscore.sources.updatable_table import UpdatableTable
from clickscore.streaming.batches import start_foreach_batch

_RESULTS_SCHEMA = (
    "file_name string, model_type string, upload_id bigint, uploaded_at timestamp_ntz, "
    "profiles bigint, predicted bigint"
)


def get_upload_results_table(spark: SparkSession, path: str) -> UpdatableTable:
    """Return the table holding the latest result for each file name and model type."""
    return UpdatableTable(spark, path, _RESULTS_SCHEMA, OUTPUT_KEY, _get_latest_results)


def _get_latest_results(results: DataFrame) -> DataFrame:
    latest = F.max(F.struct("uploaded_at", "upload_id", "profiles", "predicted")).alias(
        "latest"
    )
    return results.groupBy(*OUTPUT_KEY).agg(latest).select(*OUTPUT_KEY, "latest.*")


def track_upload_results(
    uploads: DataFrame,
    store: ModelSource,
    results: UpdatableTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score the latest accepted upload per file name and model type and upsert into ``results``.

    An upload is scored only if it is newer than the stored one, so late-arriving uploads and
    replayed micro-batches have no effect. Rejected uploads are skipped.
    """
    clusters = store.load_clusters()
    models = store.load_classifiers(store.classifier_names())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(get_latest_accepted(batch_df, list(models))) as latest_df:
            stored_df = results.read_matching(latest_df).select(
                *OUTPUT_KEY, recency_key().alias("stored")
            )
            updates_df = (
                latest_df.join(stored_df, list(OUTPUT_KEY), "left")
                .where(F.col("stored").isNull() | (recency_key() > F.col("stored")))
                .drop("stored")
            )
            scored_df = score_requests(updates_df, clusters, models)
            summaries_df = summarise_files(
                scored_df, *OUTPUT_KEY, "upload_id", "uploaded_at"
            )
            results.append(summaries_df)

    return start_foreach_batch(uploads, process_batch, checkpoint_dir, interval)
