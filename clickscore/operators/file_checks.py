"""Validation and type inference for incoming CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from clickscore.functions import csv_text
from clickscore.operators.validation import has_binary_label
from clickscore.schema import LABEL, LABELLED_CLICK_COLUMNS, TRAIN_CLICKS_SCHEMA
from clickscore.sources.click_csv import explode_lines, parse_lines
from clickscore.sources.csv_blocks import file_key_columns


def validate_training_lines(blocks: DataFrame) -> DataFrame:
    """Parse each data line and add the ``column_name`` and ``reason`` of its first error.

    Both are null for valid training lines. The raw text is retained only for invalid lines.
    """

    def check_column(name: str) -> Column:
        reason = (
            F.when(~F.array_contains("header", name), "not_in_header")
            .when(F.coalesce(f"{name}_text", F.lit("")) == "", "missing")
            .otherwise("unreadable")
        )
        return F.when(F.col(name).isNull(), _error_struct(name, reason))

    label_error = F.when(~has_binary_label(), _error_struct(LABEL, F.lit("bad_label")))
    lines = parse_lines(blocks, TRAIN_CLICKS_SCHEMA).where(F.col("line").isNotNull())
    lines = lines.withColumn(
        "fault", F.coalesce(*map(check_column, LABELLED_CLICK_COLUMNS), label_error)
    )
    line_text = F.when(F.col("fault").isNotNull(), F.col("line")).alias("line_text")
    return lines.select(
        *file_key_columns(blocks),
        "line_no",
        *TRAIN_CLICKS_SCHEMA.names,
        line_text,
        "fault.*",
    )


def _error_struct(column_name: str, reason: Column) -> Column:
    return F.struct(F.lit(column_name).alias("column_name"), reason.alias("reason"))


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column position."""
    keys = file_key_columns(blocks)
    value = F.col("value")
    type_checks = {
        "int": csv_text.read_value(value, IntegerType()).isNotNull(),
        "bigint": csv_text.read_value(value, LongType()).isNotNull(),
        "double": csv_text.is_decimal(value),
        "timestamp": csv_text.read_value(value, TimestampNTZType()).isNotNull(),
    }
    # Short-circuit on the first matching type, since an int is also a valid bigint and double.
    type_rank = F.coalesce(
        *(F.when(check, rank) for rank, check in enumerate(type_checks.values())),
        F.lit(len(type_checks)),
    )
    type_names = [*type_checks, "string"]
    min_rank, max_rank = F.min("rank"), F.max("rank")
    is_numeric = max_rank <= type_names.index("double")
    inferred = F.when(
        is_numeric | (min_rank == max_rank), F.lit(type_names)[max_rank]
    ).otherwise("string")
    cells = (
        explode_lines(blocks, "header")
        .select(*keys, "fields", F.posexplode("header").alias("place", "column_name"))
        .withColumn("value", F.get("fields", F.col("place")))
        .withColumn("value", csv_text.unquote(value))
        .withColumn("rank", F.when(value != "", type_rank))
    )
    return cells.groupBy(
        *keys, (F.col("place") + 1).alias("column_no"), "column_name"
    ).agg(F.count("rank").alias("filled_values"), inferred.alias("inferred_type"))
