"""Write tables and predictions, overwriting previous output."""

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from clickscore.functions.file_names import safe_folder_name
from clickscore.sessions import rebalance_by
from clickscore.sources.filesystem import FileSystem, escape_glob

OUTPUT_PARTITION = "output"

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d+.*|_SUCCESS(\.crc)?|_temporary|spark-staging-.*)"
)


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only Spark output.

    Overwriting clears the directory, so a mistyped path could otherwise delete inputs or a store.
    """
    for name in FileSystem(rows.sparkSession).names_in(path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(f"{path} is not an earlier output: it holds {name!r}")
    return rows.write.mode("overwrite")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def write_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the predictions as CSV and read them back."""
    # Cast timestamps to strings so that fractional seconds are written only when non-zero.
    timestamp_cols = [
        f.name for f in predictions.schema if isinstance(f.dataType, TimestampNTZType)
    ]
    csv_df = predictions.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    safe_overwrite_writer(csv_df, path).csv(path, header=True)
    return predictions.sparkSession.read.csv(
        escape_glob(path), predictions.schema, header=True
    )


def write_named_predictions(predictions: DataFrame, output_dir: str) -> None:
    """Write one CSV partition per ``output_name`` using dynamic partition overwrite.

    Each output goes to ``output=<sanitised name>``; other partitions are left untouched.
    Rows with a null ``result`` are dropped. An output with no remaining rows is written as a
    header-only file, so that its partition does not retain stale data.
    """
    columns = [name for name in predictions.columns if name != "output_name"]
    partition_col = safe_folder_name(F.col("output_name")).alias(OUTPUT_PARTITION)
    scored_df = rebalance_by(
        predictions.where(F.col("result").isNotNull()), "output_name"
    )
    _partitioned_writer(scored_df.select(partition_col, *columns)).csv(
        output_dir, header=True
    )

    counts_df = predictions.groupBy("output_name").agg(F.count("result").alias("size"))
    empty_outputs_df = counts_df.where("size = 0").repartition(
        counts_df.sparkSession.sparkContext.defaultParallelism
    )
    headers_df = empty_outputs_df.select(
        partition_col, *(F.lit(name).alias(name) for name in columns)
    )
    _partitioned_writer(headers_df).csv(output_dir, header=False)


def _partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(OUTPUT_PARTITION)
