"""Incrementally ingest a directory of training files into the deduplicated examples table."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickscore.operators.features import distinct_examples
from clickscore.plans.ingestion import SLOT_FIRST_KEY
from clickscore.schema import EXAMPLE_SCHEMA, TRAIN_CLICKS_SCHEMA
from clickscore.sessions import file_scan_session
from clickscore.sources.click_csv import parse_clicks
from clickscore.sources.csv_blocks import read_file_blocks
from clickscore.sources.csv_files import is_compressed, is_hidden, list_files
from clickscore.sources.filesystem import FileEntry, escape_glob
from clickscore.sources.scratch import scratch_space
from clickscore.sources.updatable_table import UpdatableTable
from clickscore.streaming.batches import start_foreach_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_READ_ERRORS = (Py4JJavaError, PySparkException)

_log = logging.getLogger(__name__)


def get_example_table(spark: SparkSession, path: str) -> UpdatableTable:
    return UpdatableTable(spark, path, EXAMPLE_SCHEMA, SLOT_FIRST_KEY)


def list_skipped_files(examples: UpdatableTable) -> list[str]:
    """Return the paths of unreadable archives, which are retried in every micro-batch."""
    return examples.notes().get("skipped", [])


def watch_shards(
    spark: SparkSession,
    input_dir: str,
    examples: UpdatableTable,
    checkpoint_dir: str,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Start a stream that inserts unseen examples from ``input_dir`` into ``examples``.

    The stream carries only file paths. The batch reader parses each file using its own header,
    splits large files and drops invalid lines. Replaying a micro-batch is idempotent.

    Spark's file source reports neither hidden files nor repairs to corrupt archives, so both
    are checked at startup and in every micro-batch.
    """
    path_stream = (
        file_scan_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
        .load(escape_glob(input_dir))
        .select("path")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _ingest_pending_files(
            examples, input_dir, {path for (path,) in batch_df.collect()}
        )

    with scratch_space():
        _ingest_pending_files(examples, input_dir, announced=set())
    return start_foreach_batch(path_stream, process_batch, checkpoint_dir, interval)


def _ingest_pending_files(
    examples: UpdatableTable, input_dir: str, announced: set[str]
) -> None:
    """Ingest files reported by the stream and new or resized hidden files; retry skipped files.

    A corrupt archive would fail on every retry, so it is recorded in the table metadata and
    skipped. Uncompressed files cannot be corrupt in that way, so a read error on one fails the
    stream until it is restarted.
    """
    spark, metadata = examples.spark, examples.notes()
    all_files = list_files(spark, escape_glob(input_dir))
    hidden_sizes = {file.path: file.size for file in all_files if is_hidden(file)}
    changed_paths = {
        path for path, _ in hidden_sizes.items() - metadata.get("hidden", {}).items()
    }
    retry_paths = set(metadata.get("skipped", []))
    pending_paths = announced | changed_paths | retry_paths
    if not pending_paths:
        return
    files = [file for file in all_files if file.path in pending_paths]

    def ingest_excluding(skipped: set[str]) -> None:
        blocks = read_file_blocks(
            spark, [file for file in files if file.path not in skipped]
        )
        examples_df = distinct_examples(parse_clicks(blocks, TRAIN_CLICKS_SCHEMA))
        examples.insert_new(
            examples_df, {"hidden": hidden_sizes, "skipped": sorted(skipped)}
        )

    corrupt_paths = _find_unreadable_files(
        spark, [file for file in files if file.path in retry_paths]
    )
    try:
        ingest_excluding(corrupt_paths)
    except _READ_ERRORS:
        archives = [
            file
            for file in files
            if is_compressed(file) and file.path not in corrupt_paths
        ]
        if not (new_corrupt_paths := _find_unreadable_files(spark, archives)):
            raise
        ingest_excluding(corrupt_paths | new_corrupt_paths)


def _find_unreadable_files(spark: SparkSession, files: Sequence[FileEntry]) -> set[str]:
    """Bisect ``files`` to find the paths of those that cannot be read in full."""
    try:
        if files:
            read_file_blocks(spark, files).count()
        return set()
    except _READ_ERRORS:
        if len(files) == 1:
            _log.warning("skipping %s until it can be read", files[0].path)
            return {files[0].path}
    return _find_unreadable_files(spark, files[::2]) | _find_unreadable_files(
        spark, files[1::2]
    )
