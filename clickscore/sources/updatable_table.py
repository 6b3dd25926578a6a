"""A merge-on-read Parquet table updated through atomic, append-only commits."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscore.sources.commit_log import Commit, CommitLog
from clickscore.sources.filesystem import escape_glob
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.scratch import cached

# Number of directories in one size tier that triggers compaction.
MAX_FOLDERS = 8

# Maximum cardinality of a key column in a batch for its values to be pushed down as a scan filter.
FILTER_VALUES = 1000

CommitMetadata = Mapping[str, Any]


class UpdatableTable:
    """A merge-on-read table that writes each update to a new directory, sorted by ``key``.

    Reads apply ``merge_fn``, which must return one row per key and be associative. Compaction is
    size-tiered, so each row is rewritten a logarithmic number of times and a small update never
    rewrites a large table.

    Each commit lists the active directories and includes the writer's metadata, so data and
    progress are committed atomically. Concurrency control is optimistic: an update fails if another
    was committed after it began. Unreferenced directories are left for a retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._combine = merge_fn
        self._log = CommitLog(spark, path)

    def latest(self) -> Commit:
        """Return the latest commit; version 0 means the table does not exist yet."""
        return self._log.latest()

    def notes(self, commit: Commit | None = None) -> CommitMetadata:
        return (commit or self.latest()).content.get("notes", {})

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, defaulting to the latest version."""
        return self._read(list(_folder_row_counts(commit or self.latest())))

    def read_matching(self, rows: DataFrame, commit: Commit | None = None) -> DataFrame:
        """Read the stored rows whose keys appear in ``rows``, which should be cached.

        Files are sorted by key, which enables data skipping during the scan.
        """
        counts = rows.agg(*map(F.approx_count_distinct, self._key)).first()
        filter_cols = [
            name for name, count in zip(self._key, counts) if count <= FILTER_VALUES
        ]
        existing_df = self.read(commit)
        if filter_cols:
            for name, values in zip(
                filter_cols, rows.agg(*map(F.collect_set, filter_cols)).first()
            ):
                existing_df = existing_df.where(F.col(name).isin(values))
        # Keep the batch on the right so Spark can broadcast it when statistics show it is small.
        return existing_df.join(rows, self._key, "left_semi")

    def insert_new(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Insert the rows whose keys are not already in the table."""
        commit = self.latest()
        with cached(rows):
            self.append(
                rows.join(self.read_matching(rows, commit), self._key, "left_anti"),
                notes,
                commit,
            )

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        commit: Commit | None = None,
    ) -> None:
        """Append rows with unique keys. ``commit`` is the version they are based on, if any."""
        commit = commit or self.latest()
        sizes = _folder_row_counts(commit) | self._write(rows)
        while to_compact := _find_folders_to_compact(sizes):
            unchanged = {
                folder: size
                for folder, size in sizes.items()
                if folder not in to_compact
            }
            sizes = unchanged | self._write(self._read(to_compact))
        content = {"sizes": sizes, "notes": {**self.notes(commit), **(notes or {})}}
        if content != commit.content:
            self._log.append(content, commit)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self._schema)
        paths = (f"{escape_glob(self.path)}/{folder}" for folder in folders)
        df = self.spark.read.schema(self._schema).parquet(*paths)
        return self._combine(df).select(*self._columns) if len(folders) > 1 else df

    def _write(self, rows: DataFrame) -> dict[str, int]:
        folder = f"data/{uuid.uuid4().hex}"
        rows.select(*self._columns).sort(*self._key).write.parquet(
            f"{self.path}/{folder}"
        )
        row_count = self._read([folder]).count()
        return {folder: row_count} if row_count else {}


def _folder_row_counts(commit: Commit) -> dict[str, int]:
    """Return the row count of each directory referenced by the commit."""
    return commit.content["sizes"] if commit.version else {}


def _find_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    tiers = {folder: int(math.log(size, MAX_FOLDERS)) for folder, size in sizes.items()}
    groups = (
        [folder for folder in tiers if tiers[folder] == tier]
        for tier in set(tiers.values())
    )
    return next((folders for folders in groups if len(folders) >= MAX_FOLDERS), [])
