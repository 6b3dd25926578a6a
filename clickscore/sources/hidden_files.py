"""Read CSV files that Spark's file sources skip as hidden, such as ``_march.csv``."""

import io
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from clickscore.sources.csv_files import is_compressed
from clickscore.sources.filesystem import FileEntry
from clickscore.sources.literals import create_small_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANGES_SCHEMA = "file_name string, uri string, codec string, start bigint, end bigint"
_CHUNKS_SCHEMA = "file_name string, file_text string, lines_skipped bigint"

# File extensions that differ from their Arrow codec names.
_CODECS = {"gz": "gzip", "zst": "zstd"}


def arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a URI that Arrow file systems accept."""
    return quote(path, safe="/:@").replace("s3a://", "s3://", 1)


def read_in_chunks(
    spark: SparkSession,
    files: Sequence[FileEntry],
    piece_bytes: int,
    number_lines: bool,
    strip_mark: bool,
) -> DataFrame:
    """Read files on the executors, returning ``file_name`` and ``file_text`` for each chunk.

    Each chunk holds the start of its file through the header, followed by a block of data lines.
    If a file is compressed or ``number_lines`` is set, one task reads it sequentially, so
    ``lines_skipped`` gives the number of lines between the header and the chunk. Otherwise the
    file is split across tasks by byte range.
    """
    ranges = []
    for file in files:
        extension = file.name.rpartition(".")[2].lower()
        codec = _CODECS.get(extension, extension) if is_compressed(file) else None
        step = sys.maxsize if number_lines or codec else piece_bytes
        offsets = range(0, file.size, step)
        ranges += [
            (file.name, arrow_uri(file.path), codec, start, start + step)
            for start in offsets
        ]
    read_fn = partial(_read_ranges, piece_bytes, strip_mark)
    return create_small_dataframe(spark, ranges, _RANGES_SCHEMA).mapInArrow(
        read_fn, _CHUNKS_SCHEMA
    )


def _read_ranges(
    piece_bytes: int, strip_mark: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = fs.FileSystem.from_uri(split["uri"])
        raw = filesystem.open_input_file(path)
        stream = (
            pa.CompressedInputStream(raw, split["codec"]) if split["codec"] else raw
        )
        with io.BufferedReader(stream) as file:
            bom = (
                file.read(3)
                if strip_mark and file.peek(3).startswith(BOM_UTF8)
                else b""
            )
            header, lines_skipped = _read_through_header(file), 0
            for lines in _read_lines_in_range(
                file, len(bom + header), split["start"], split["end"], piece_bytes
            ):
                chunk = [
                    [split["file_name"]],
                    [(header + lines).decode(errors="replace")],
                    [lines_skipped],
                ]
                yield pa.record_batch(
                    chunk, ["file_name", "file_text", "lines_skipped"]
                )
                lines_skipped += lines.count(b"\n")


def _read_through_header(file: io.BufferedReader) -> bytes:
    lines = [file.readline()]
    while lines[-1] in (b"\n", b"\r\n"):
        lines.append(file.readline())
    return b"".join(lines)


def _read_lines_in_range(
    file: io.BufferedReader, position: int, start: int, end: int, piece_bytes: int
) -> Iterator[bytes]:
    """Yield one or more chunks of whole lines that start in the range, from ``position`` on."""
    if start > position:
        position = file.seek(start - 1) + len(file.readline())
    while True:
        lines = file.read(max(min(piece_bytes, end - position), 0))
        if lines and not lines.endswith(b"\n"):
            lines += file.readline()
        yield lines
        position += len(lines)
        if position >= end or not file.peek(1):
            return
