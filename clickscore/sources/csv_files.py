"""Resolve paths and glob patterns to input files."""

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import SparkSession

from clickscore.sources.filesystem import FileEntry, FileSystem

# File extensions that Spark recognises as compressed.
COMPRESSED_NAME = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

# Sidecar files written by Spark and Hadoop: commit markers, checksums and in-progress copies.
MARKER_NAME = r"(?s)^(_SUCCESS|_(started|committed)_\d+|_(common_)?metadata|\..*\.crc|.*\._COPYING_)$"

Paths = str | Sequence[str]


def list_files(spark: SparkSession, paths: Paths) -> list[FileEntry]:
    """List files for the given paths or globs, including empty and hidden files but not markers.

    Each directory is listed once. Only partition subdirectories such as ``day=3`` are traversed.
    """
    fs, files = FileSystem(spark), []
    for pattern in [paths] if isinstance(paths, str) else paths:
        if not (matches := fs.matching(pattern)):
            raise FileNotFoundError(f"nothing matches {pattern}")
        files += _walk_files(fs, matches)
    return [file for file in files if not re.match(MARKER_NAME, file.name)]


def _walk_files(fs: FileSystem, entries: Iterable[FileEntry]) -> Iterator[FileEntry]:
    for entry in entries:
        if entry.size is not None:
            yield entry
        else:
            children = fs.entries_in(entry.path)
            files_and_partitions = (
                child
                for child in children
                if child.size is not None or "=" in child.name
            )
            yield from _walk_files(fs, files_and_partitions)


def is_hidden(file: FileEntry) -> bool:
    """Return whether Spark skips this file name: a ``.`` prefix, or a ``_`` prefix and no ``=``."""
    return file.name.startswith(".") or (
        file.name.startswith("_") and "=" not in file.name
    )


def is_compressed(file: FileEntry) -> bool:
    return bool(re.search(COMPRESSED_NAME, file.name))
