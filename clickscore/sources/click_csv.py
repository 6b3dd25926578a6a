"""Parse CSV files into typed clicks, resolving columns by header name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscore.functions import csv_text
from clickscore.sources.csv_blocks import read_file_blocks, file_key_columns
from clickscore.sources.csv_files import Paths, list_files


def explode_lines(blocks_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode blocks into one row per line, with ``line_no``, ``line`` and its split ``fields``.

    ``line`` is null for an empty line and for a file without lines, so every file keeps a row.
    The ``extra_cols`` expressions are evaluated once per block.
    """
    key_cols = file_key_columns(blocks_df)
    blocks_df = blocks_df.select(*key_cols, *extra_cols, "first_line_no", "lines")
    passthrough_cols = blocks_df.columns[:-2]
    return (
        blocks_df.select(
            *passthrough_cols, "first_line_no", F.posexplode_outer("lines")
        )
        .select(
            *passthrough_cols,
            (F.col("first_line_no") + F.col("pos")).alias("line_no"),
            F.when(F.col("col") != "", F.col("col")).alias("line"),
        )
        .withColumn("fields", csv_text.split_fields(F.col("line")))
    )


def parse_lines(
    blocks_df: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Parse the rows from ``explode_lines`` into the schema's columns; malformed values are null.

    To help diagnose nulls, ``header`` is retained and ``<column>_text`` holds each unparsed field.
    """
    index_cols = [
        (F.array_position("header", name) - 1).cast("int").alias(f"{name}_place")
        for name in schema.names
    ]
    passthrough_cols = [*file_key_columns(blocks_df), "header", "line_no", "line"]
    text_cols = [f"{name}_text" for name in schema.names]
    field_cols = [
        F.get("fields", F.col(f"{name}_place")).alias(f"{name}_text")
        for name in schema.names
    ]
    raw_df = (
        explode_lines(blocks_df, "header", *index_cols)
        .select(*passthrough_cols, *field_cols)
        .select(
            *passthrough_cols,
            *(csv_text.unquote(F.col(name)).alias(name) for name in text_cols),
        )
    )
    parser = csv_text.read_value_leniently if lenient else csv_text.read_value
    parsed_cols = {
        field.name: parser(F.col(f"{field.name}_text"), field.dataType)
        for field in schema
    }
    return _with_pushdown_barrier(raw_df, parsed_cols)


def parse_clicks(
    blocks_df: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Return one row per data line, with the file key columns followed by the schema's columns."""
    parsed_df = parse_lines(blocks_df, schema, lenient).where(F.col("line").isNotNull())
    return parsed_df.select(*file_key_columns(blocks_df), *schema.names)


def read_clicks(
    spark: SparkSession, paths: Paths, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Read all data lines from the given files or directories, regardless of column order.

    ``lenient`` mode strips a byte-order mark and accepts the numbers and timestamps that Spark's
    schema inference would, such as ``2024-03-01T10:00:00``.
    """
    blocks_df = read_file_blocks(spark, list_files(spark, paths), strip_mark=lenient)
    return parse_clicks(blocks_df, schema, lenient)


def _with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a generator to block predicate pushdown on them.

    If pushed down, each predicate of a downstream filter would split and parse the line again.
    """
    generator = F.inline_outer(F.array(F.struct(*columns)))
    return df.withColumns(dict(columns)).select(*df.columns, generator)
