"""Split CSV files into blocks of lines, each with the header of its source file.

Spark's CSV source applies one column order to all files and silently misaligns files with a
different order. This module reads each file using its own header. Every input produces the same
schema: the file key columns, followed by

``header``         the column names; empty if the file has no header line
``first_line_no``  the 1-based line number of the block's first line within the file
``lines``          lines that follow the header, including empty ones
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscore.concurrency import map_concurrently
from clickscore.functions import csv_text
from clickscore.functions.file_names import decode_file_name
from clickscore.sessions import bind_to_session, file_scan_session, session_with
from clickscore.sources.csv_files import is_compressed, is_hidden
from clickscore.sources.filesystem import FileEntry, FileSystem, escape_glob
from clickscore.sources.hidden_files import read_in_chunks
from clickscore.sources.literals import create_small_dataframe
from clickscore.sources.scratch import materialise

BLOCK_COLUMNS = ("header", "first_line_no", "lines")
BLOCK_LINES = 2000

# Uncompressed files up to this size are read whole, others line by line, with equivalent results.
WHOLE_FILE_BYTES = 8 * 1024 * 1024

# Header or split metadata is broadcast up to this size, enough for 100 TB of input in 128 MB
# splits. Above it, the metadata is attached to the lines with a shuffle join.
BROADCAST_BYTES = 400 * 1024 * 1024

_HEAD_BYTES = 4096


def file_key_columns(blocks_df: DataFrame) -> list[str]:
    """Return the columns that identify a block's source file."""
    return [name for name in blocks_df.columns if name not in BLOCK_COLUMNS]


def text_blocks(files: DataFrame) -> DataFrame:
    """Split the full file contents in each row's ``file_text`` into blocks, keeping other columns.

    Blocks are repartitioned before parsing so that a large file is spread across many tasks.
    """
    blocks_df = _split_into_blocks(files)
    return blocks_df.repartition(*file_key_columns(blocks_df), "first_line_no")


def read_file_blocks(
    spark: SparkSession,
    files: Sequence[FileEntry],
    *,
    numbered: bool = False,
    strip_mark: bool = False
) -> DataFrame:
    """Read files from ``list_files`` into blocks keyed by ``file_name``, at least one per file.

    ``first_line_no`` is reliable only if ``numbered`` is set, which scans large files twice.
    A byte-order mark is part of the first column's name, unless ``strip_mark`` is set.
    """
    session = file_scan_session(spark)
    files_by_reader = defaultdict(list)
    for file in files:
        files_by_reader[_select_reader(file)].append(file)
    block_dfs = [
        reader(session, reader_files, _ReadOptions(numbered, strip_mark))
        for reader, reader_files in (files_by_reader or {_read_empty_files: []}).items()
    ]
    return bind_to_session(reduce(DataFrame.unionByName, block_dfs), spark)


class _ReadOptions(NamedTuple):
    numbered: bool
    strip_mark: bool


def _select_reader(file: FileEntry):
    if not file.size:
        return _read_empty_files
    if is_hidden(file):
        return _read_hidden_files
    return (
        _read_files_by_line
        if file.size > WHOLE_FILE_BYTES or is_compressed(file)
        else _read_whole_files
    )


def _read_empty_files(
    spark: SparkSession, files: Sequence[FileEntry], _: _ReadOptions
) -> DataFrame:
    rows = ((file.name, "") for file in files)
    return _split_into_blocks(
        create_small_dataframe(spark, rows, "file_name string, file_text string")
    )


def _read_whole_files(
    spark: SparkSession, files: Sequence[FileEntry], reading: _ReadOptions
) -> DataFrame:
    raw_df = spark.read.text([escape_glob(file.path) for file in files], wholetext=True)
    file_text = (
        csv_text.strip_bom(F.col("value")) if reading.strip_mark else F.col("value")
    )
    file_name = decode_file_name(F.col("_metadata.file_name"))
    return _split_into_blocks(
        raw_df.select(file_name.alias("file_name"), file_text.alias("file_text"))
    )


def _read_hidden_files(
    spark: SparkSession, files: Sequence[FileEntry], reading: _ReadOptions
) -> DataFrame:
    blocks_df = _split_into_blocks(
        read_in_chunks(spark, files, WHOLE_FILE_BYTES, *reading)
    )
    line_no = F.col("first_line_no") + F.col("lines_skipped")
    return blocks_df.withColumn("first_line_no", line_no).drop("lines_skipped")


def _split_into_blocks(files: DataFrame) -> DataFrame:
    key_cols = [name for name in files.columns if name != "file_text"]
    file_text = F.col("file_text")
    body_start = F.col("body_from")
    file_lines_df = files.select(
        *key_cols,
        csv_text.header_line(file_text).alias("header"),
        (csv_text.header_line_no(file_text) + 1).alias("body_from"),
        csv_text.split_lines(file_text).alias("all_lines"),
    ).withColumn("header", csv_text.column_names(F.col("header")))
    block_starts = F.sequence(
        body_start, F.greatest(F.size("all_lines"), body_start), F.lit(BLOCK_LINES)
    )
    blocks = F.transform(
        block_starts,
        lambda start: F.struct(
            start.cast("bigint").alias("first_line_no"),
            F.slice("all_lines", start, BLOCK_LINES).alias("lines"),
        ),
    )
    return file_lines_df.select(*key_cols, "header", F.inline_outer(blocks))


class _FileBoundaries(NamedTuple):
    """File metadata unavailable to a line scan: the header and whether the last byte is a CR."""

    file_path: str
    file_name: str
    header: str
    header_no: int
    ends_in_cr: bool


_FILE_BOUNDARIES_SCHEMA = "file_path string, file_name string, header string, header_no bigint, ends_in_cr boolean"


def _read_files_by_line(
    spark: SparkSession, files: Sequence[FileEntry], reading: _ReadOptions
) -> DataFrame:
    """Read each file's boundary metadata, then scan the files into single-line blocks."""
    file_boundaries = map_concurrently(
        spark, partial(_read_file_boundaries, FileSystem(spark), reading), files
    )
    files_by_builder = defaultdict(dict)
    for file, boundaries in zip(files, file_boundaries, strict=True):
        needs_line_numbers = (
            reading.numbered or boundaries.header_no > 1 or boundaries.ends_in_cr
        )
        files_by_builder[
            _numbered_line_blocks if needs_line_numbers else _unnumbered_line_blocks
        ][file] = boundaries
    block_dfs = (
        builder(
            _scan_lines(spark, list(group)),
            create_small_dataframe(spark, group.values(), _FILE_BOUNDARIES_SCHEMA),
        )
        for builder, group in files_by_builder.items()
    )
    return reduce(DataFrame.unionByName, block_dfs)


def _read_file_boundaries(
    fs: FileSystem, reading: _ReadOptions, file: FileEntry
) -> _FileBoundaries:
    n_bytes = _HEAD_BYTES
    while True:
        head = fs.head(file.path, n_bytes)
        text = head.decode(
            "utf-8-sig" if reading.strip_mark else "utf-8", errors="replace"
        )
        lines = text.replace("\r\n", "\n").split("\n")
        header_no = next(
            (line_no for line_no, line in enumerate(lines, 1) if line), len(lines)
        )
        if header_no < len(lines) or len(head) < n_bytes:
            break
        n_bytes *= 16
    ends_in_cr = not is_compressed(file) and fs.last_byte(file) == ord("\r")
    return _FileBoundaries(
        fs.uri(file.path), file.name, lines[header_no - 1], header_no, ends_in_cr
    )


def _scan_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read lines with their split offset and a ``row_id`` whose low 33 bits index into the split.

    Each split runs in its own task, and split boundaries are deterministic across scans.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_core = (
        sum(file.size for file in files) // spark.sparkContext.defaultParallelism + 1
    )
    split_bytes = min(max(bytes_per_core, WHOLE_FILE_BYTES // 2), max_partition_bytes)
    overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
    }
    paths = [escape_glob(file.path) for file in files]
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return (
        session_with(spark, overrides)
        .read.text(paths, lineSep="\n")
        .select(
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_path"),
            F.monotonically_increasing_id().alias("row_id"),
            line.alias("with_cr"),
            line_without_cr.alias("line"),
        )
    )


def _unnumbered_line_blocks(lines: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    is_header = (F.col("split_start") == 0) & (F.col("row_id") % 2**33 == 0)
    headers_df = _with_parsed_header(boundaries_df)
    headers = {tuple(header) for (header,) in headers_df.select("header").collect()}
    # If all files share a header, a literal lets Spark resolve column indexes once, not per line.
    header = (
        F.lit(list(*headers)).cast("array<string>")
        if len(headers) == 1
        else F.col("header")
    )
    return lines.join(headers_df, "file_path").select(
        "file_name",
        header.alias("header"),
        F.lit(None).cast("bigint").alias("first_line_no"),
        F.array(F.when(~is_header, F.col("line"))).alias("lines"),
    )


def _numbered_line_blocks(lines: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Build single-line blocks with line numbers, using an extra scan to count lines per split."""
    splits_df = lines.groupBy("split_start", "file_path").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("size")
    )
    file_window = Window.partitionBy("file_path")
    lines_before = F.sum("size").over(file_window.orderBy("split_start")) - F.col(
        "size"
    )
    position_cols = {
        "shift": lines_before + 1 - F.col("first_row_id"),
        "last_no": F.sum("size").over(file_window),
    }
    splits_df = materialise(
        splits_df.withColumns(position_cols).join(boundaries_df, "file_path"),
        "csv-splits",
    )
    line_no = F.col("row_id") + F.col("shift")
    keep_trailing_cr = F.col("ends_in_cr") & (line_no == F.col("last_no"))
    line = F.when(keep_trailing_cr, F.col("with_cr")).otherwise(F.col("line"))
    return lines.join(
        _with_parsed_header(splits_df), ["split_start", "file_path"]
    ).select(
        "file_name",
        "header",
        line_no.alias("first_line_no"),
        F.array(F.when(line_no > F.col("header_no"), line)).alias("lines"),
    )


def _with_parsed_header(table: DataFrame) -> DataFrame:
    """Parse ``header`` into column names, and broadcast the table if it is small enough."""
    [estimated_bytes] = table.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    parsed_df = table.withColumn("header", csv_text.column_names(F.col("header")))
    return (
        F.broadcast(parsed_df)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else parsed_df
    )
