"""Temporary storage in a directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_space", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``; only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root_dir = tempfile.mkdtemp(prefix="clickscore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/clickscore/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory on shared storage that provides an unused ``path`` to write to.

    Deleted by ``discard``, or otherwise when the enclosing ``scratch_space`` or application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        scratch_dir = new_scratch_path(spark, prefix)
        self.path = f"{scratch_dir}/content"
        self._spark = spark
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        self._system = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        if scope := _scope.get():
            scope.callback(self.discard)
        else:
            self._system.mkdirs(self._folder)
            self._system.deleteOnExit(self._folder)

    def discard(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


class ScratchTable(ScratchFolder):
    """A DataFrame materialised to shared temporary storage, so that it survives executor loss.

    As a context manager, it returns the stored DataFrame and deletes the directory on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        prefix: str,
        write_fn: Callable[[DataFrame, str], None] = _write_parquet,
    ):
        super().__init__(rows.sparkSession, prefix)
        write_fn(rows, self.path)
        self._schema = rows.schema

    def __enter__(self) -> DataFrame:
        return self.read()

    def __exit__(self, *_) -> None:
        self.discard()

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self.path)


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block when it exits.

    Lazy results may still depend on those tables, so write or show them inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage for reuse."""
    return ScratchTable(rows, prefix).read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
