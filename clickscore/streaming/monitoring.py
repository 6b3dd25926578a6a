"""Monitor a deployed classifier's accuracy on a stream of labelled clicks."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscore.functions.calendar import truncate_to_hour
from clickscore.operators.features import with_calendar
from clickscore.operators.prediction import Scorer
from clickscore.operators.validation import filter_valid_clicks
from clickscore.schema import LABEL
from clickscore.sources.filesystem import FileSystem
from clickscore.sources.updatable_table import UpdatableTable
from clickscore.streaming.batches import start_foreach_batch

_COUNT_COLUMNS = ("click_count", "attributed", "predicted", "correct")
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp_ntz, stream_no int, " + ", ".join(
    f"{n} bigint" for n in _COUNT_COLUMNS
)


class HourlyMetrics:
    """A table of hourly metrics, aggregated from per-batch counts.

    A stream with a new checkpoint reprocesses its input, so its counts replace those of earlier
    streams for every hour it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpdatableTable(
            spark, path, _HOURLY_COUNTS_SCHEMA, ["hour_start"], _sum_counts
        )

    def read(self) -> DataFrame:
        accuracy = (F.col("correct") / F.col("click_count")).alias("accuracy")
        return self._table.read().select("hour_start", *_COUNT_COLUMNS[:-1], accuracy)

    def add(self, scored_df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append hourly counts for a batch of scored clicks, skipping already committed batches."""
        commit = self._table.latest()
        last_batch_ids = self._table.notes(commit).get("last_batches", {})
        if batch_id <= last_batch_ids.get(stream_id, -1):
            return
        last_batch_ids = {**last_batch_ids, stream_id: batch_id}
        counts = scored_df.groupBy(
            truncate_to_hour(F.col("click_time")).alias("hour_start")
        ).agg(
            F.lit(list(last_batch_ids).index(stream_id)).alias("stream_no"),
            F.count("*").alias("click_count"),
            F.sum(LABEL).alias("attributed"),
            F.sum("result").alias("predicted"),
            F.count_if(F.col("result") == F.col(LABEL)).alias("correct"),
        )
        self._table.append(counts, {"last_batches": last_batch_ids}, commit)


def _sum_counts(counts: DataFrame) -> DataFrame:
    latest_stream_no = F.max("stream_no").over(Window.partitionBy("hour_start"))
    latest_df = counts.withColumn("newest", latest_stream_no).where(
        "stream_no = newest"
    )
    return latest_df.groupBy("hour_start", "stream_no").agg(
        *(F.sum(n).alias(n) for n in _COUNT_COLUMNS)
    )


def monitor_accuracy(
    clicks: DataFrame,
    scorer: Scorer,
    metrics: HourlyMetrics,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``metrics`` with hourly clicks, installs, predicted installs and accuracy.

    The query is stateless and has no watermark, so late clicks are never dropped. Each micro-batch
    is scored as a static DataFrame, so models of any size are supported.
    """
    fs = FileSystem(clicks.sparkSession)

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(fs.read_text(f"{checkpoint_dir}/metadata"))["id"]
        metrics.add(scorer.score(batch_df), stream_id, batch_id)

    labelled_df = with_calendar(filter_valid_clicks(clicks, labelled=True))
    return start_foreach_batch(labelled_df, update_metrics, checkpoint_dir, interval)
