"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*); isDirectory=(?:true|false; length=(\d+));", re.S
)


class FileEntry(NamedTuple):
    """A fully qualified path and its size in bytes (None for a directory)."""

    path: str
    size: int | None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class FileSystem:
    """Hadoop wrapper for listings and small metadata files. Table I/O always goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Convert a qualified path to the URI format of Spark's ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        entries = self.entries_in(directory) if self.exists(directory) else []
        return sorted(entry.name for entry in entries)

    def entries_in(self, directory: str) -> list[FileEntry]:
        fs, hadoop_path = self._locate(directory)
        return self._entries(fs.listStatus(hadoop_path))

    def matching(self, pattern: str) -> list[FileEntry]:
        """List the files and directories that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return self._entries(fs.globStatus(hadoop_path))

    def file_sizes(self, directory: str, pattern: str) -> dict[str, int]:
        """Map qualified path to size in bytes for the files in a directory that match a glob."""
        entries = self.matching(f"{escape_glob(directory)}/{pattern}")
        return {path: size for path, size in entries if size is not None}

    def _entries(self, statuses) -> list[FileEntry]:
        """Fetch statuses as one string and parse it, since per-field JVM calls are much slower."""
        if not statuses:
            return []
        listing = self._jvm.scala.Predef.genericWrapArray(statuses).mkString("\0")
        fields = (
            _FILE_STATUS_PATTERN.search(status).groups()
            for status in listing.split("\0")
        )
        return [FileEntry(path, size and int(size)) for path, size in fields]

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of a file, decompressing it based on its extension."""
        codecs = self._jvm.org.apache.spark.io.HadoopCodecStreams
        stream = codecs.createInputStream(self._conf, self._path(path))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def last_byte(self, file: FileEntry) -> int:
        fs, hadoop_path = self._locate(file.path)
        stream = fs.open(hadoop_path)
        try:
            stream.seek(file.size - 1)
            return stream.read()
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        fs, target_path = self._locate(path)
        temp_path = self._path(target_path.getParent(), f"draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"another writer has already published {path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)
