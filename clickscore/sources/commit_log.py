"""Versioned JSON commit records that track the current data files."""

import json
import re
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from clickscore.sources.filesystem import FileSystem

_RECORD_NAME = re.compile(r"\d+\.json")


class Commit(NamedTuple):
    version: int
    content: dict[str, Any]


NO_COMMIT = Commit(0, {})


class CommitLog:
    """An append-only log. Writers stage data in new directories, then publish a commit record.

    Partial writes are therefore invisible to readers, and existing files are never modified.
    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark)
        self._folder = f"{folder}/commits"

    def latest(self) -> Commit:
        """Return the latest commit, or ``NO_COMMIT`` if the log is empty.

        Versions are consecutive, so an exponential search needs only O(log n) existence checks.
        """
        version, step = self._oldest_version(), 1
        if not version:
            return NO_COMMIT
        while self._files.exists(self._record(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._files.exists(self._record(version + step))
        return Commit(version, json.loads(self._files.read_text(self._record(version))))

    def append(self, content: dict[str, Any], after: Commit) -> Commit:
        """Commit the version following ``after``; fail if that version already exists."""
        self._files.publish_text(self._record(after.version + 1), json.dumps(content))
        return Commit(after.version + 1, content)

    def _oldest_version(self) -> int:
        """Return the oldest retained version, or 0 if the log is empty.

        The directory is listed only if the log is new or a retention job has removed early commits.
        """
        if self._files.exists(self._record(1)):
            return 1
        record_names = filter(
            _RECORD_NAME.fullmatch, self._files.names_in(self._folder)
        )
        return int(next(record_names, "0").removesuffix(".json"))

    def _record(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
