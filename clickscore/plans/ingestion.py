"""Ingest clicks and incoming files into training tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.models import Clusters
from clickscore.operators.features import (
    count_clicks_per_example,
    distinct_examples,
    with_cluster,
)
from clickscore.operators.file_checks import validate_training_lines
from clickscore.schema import EXAMPLE_SCHEMA, EXAMPLE_KEY, SLOT, TRAIN_CLICKS_SCHEMA
from clickscore.sources.click_csv import parse_clicks
from clickscore.sources.commit_log import Commit
from clickscore.sources.csv_blocks import (
    read_file_blocks,
    file_key_columns,
    text_blocks,
)
from clickscore.sources.csv_files import list_files
from clickscore.sources.filesystem import escape_glob
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.outputs import write_table
from clickscore.sources.scratch import ScratchTable
from clickscore.sources.updatable_table import UpdatableTable

# Sort example tables by hour of the week first, since an incoming batch spans only a few hours.
SLOT_FIRST_KEY = (*SLOT, *(name for name in EXAMPLE_KEY if name not in SLOT))

_LEDGER_SCHEMA = "file_name string"


def write_examples(
    clicks: DataFrame, clusters: Clusters | None, path: str
) -> DataFrame:
    """Write the distinct examples, with the cluster feature if clusters are given."""
    return write_table(with_cluster(distinct_examples(clicks), clusters), path)


def quarantine_lines(
    blocks: DataFrame, clicks_path: str, quarantine_path: str
) -> DataFrame:
    """Split the data lines of training files into a typed table and a quarantine table.

    Both tables are overwritten. Returns the quarantine table, which records each invalid line's
    location, text, first failing column and failure reason.
    """
    key_columns = file_key_columns(blocks)
    is_invalid = F.col("reason").isNotNull()
    with ScratchTable(validate_training_lines(blocks), "checked-lines") as lines:
        write_table(
            lines.where(~is_invalid).select(*key_columns, *TRAIN_CLICKS_SCHEMA.names),
            clicks_path,
        )
        invalid_lines = lines.where(is_invalid).select(
            *key_columns, "line_no", "line_text", "column_name", "reason"
        )
        return write_table(invalid_lines, quarantine_path)


class ExampleCounts:
    """A table of click counts per example, updated incrementally from incoming files.

    ``change_type`` compares a row with the initial load: unchanged, updated or inserted. Merged
    file names are committed together with their counts, so each file is counted exactly once,
    even if it is redelivered or a run fails. A merge writes only the new batch's counts, which
    are added to the existing counts at read time (merge-on-read).
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = f"{EXAMPLE_SCHEMA}, click_count bigint, change_type string"
        self._table = UpdatableTable(spark, path, schema, SLOT_FIRST_KEY, _merge_counts)

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, clicks: DataFrame) -> None:
        """Run the initial load, unless the table already exists."""
        if not self._table.latest().version:
            counts = count_clicks_per_example(clicks)
            self._table.append(counts.withColumn("change_type", F.lit("unchanged")))

    def merge_texts(self, files: DataFrame) -> None:
        """Merge (``file_name``, ``file_text``) rows, skipping file names already merged."""
        commit = self._table.latest()
        new_files = files.join(self._merged_names(commit), "file_name", "left_anti")
        if not new_files.isEmpty():
            texts = new_files.groupBy("file_name").agg(
                F.max("file_text").alias("file_text")
            )
            self._merge(
                new_files.select("file_name").distinct(), text_blocks(texts), commit
            )

    def merge_folder(self, folder: str) -> None:
        """Merge the new files in ``folder``. Files whose names were already merged are not read."""
        commit = self._table.latest()
        files = list_files(self._spark, escape_glob(folder))
        file_names = create_small_dataframe(
            self._spark, ([file.name] for file in files), _LEDGER_SCHEMA
        )
        new_files = file_names.join(
            self._merged_names(commit), "file_name", "left_anti"
        )
        if new_names := {name for (name,) in new_files.collect()}:
            blocks = read_file_blocks(
                self._spark, [file for file in files if file.name in new_names]
            )
            self._merge(new_files, blocks, commit)

    def _merged_names(self, commit: Commit) -> DataFrame:
        ledger_path = self._table.notes(commit).get("ledger")
        if ledger_path is None:
            return create_small_dataframe(self._spark, [], _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{escape_glob(self._table.path)}/{ledger_path}"
        )

    def _merge(self, file_names: DataFrame, blocks: DataFrame, commit: Commit) -> None:
        ledger_path = f"merged-files/{uuid.uuid4().hex}"
        all_names = file_names.unionByName(self._merged_names(commit)).hint("rebalance")
        all_names.write.parquet(f"{self._table.path}/{ledger_path}")
        batch_counts = count_clicks_per_example(
            parse_clicks(blocks, TRAIN_CLICKS_SCHEMA)
        )
        inserts = batch_counts.withColumn("change_type", F.lit("inserted"))
        self._table.append(inserts, {"ledger": ledger_path}, commit)


def _merge_counts(counts: DataFrame) -> DataFrame:
    all_inserted, all_unchanged = (
        F.bool_and(F.col("change_type") == c) for c in ("inserted", "unchanged")
    )
    change_type = (
        F.when(all_inserted, "inserted")
        .when(all_unchanged, "unchanged")
        .otherwise("updated")
    )
    return counts.groupBy(*EXAMPLE_KEY).agg(
        F.sum("click_count").alias("click_count"), change_type.alias("change_type")
    )
