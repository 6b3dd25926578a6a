"""Intermediate table and column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.sessions import with_settings
from clickscore.sources.scratch import ScratchTable

BROADCAST_ROWS = 1_000_000

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Upstream shuffle files can be as large as the corpus and are not needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 16 * 1024**2


def with_small_batches(rows: DataFrame) -> DataFrame:
    """Return ``rows`` in a session that limits Arrow batches to a few megabytes."""
    return with_settings(rows, _SMALL_BATCH_CONF)


def _write(rows: DataFrame, path: str) -> None:
    writer = with_settings(rows, _SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )


def write_scratch_table(rows: DataFrame, purpose: str) -> ScratchTable:
    """Write ``rows`` to shared storage as compressed Parquet and clean up their shuffle files."""
    return ScratchTable(rows, purpose, _write)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in shared storage and read them back, so they survive executor loss."""
    return write_scratch_table(rows, purpose).read()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small; else joins shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
