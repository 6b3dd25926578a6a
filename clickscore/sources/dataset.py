"""Access to the Parquet tables of click logs, delivered files and published models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickscore.sources.filesystem import escape_glob
from clickscore.sources.model_tables import PublishedStore

BATCH_STORE = "batch"
WEB_STORE = "web"

# Maximum micro-batch size, which limits how much of a backlog is reprocessed after a failure.
BATCH_BYTES = 64 * 1024**3


class Dataset:
    """A directory of tables, each stored as a file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Read the table as a file stream with an explicit schema."""
        # A file stream requires a directory or a glob; a glob also matches single-file tables.
        pattern = f"{escape_glob(self.folder)}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        return reader.parquet(pattern)

    @property
    def train_clicks(self) -> DataFrame:
        return self.table("train_clicks")

    @property
    def score_clicks(self) -> DataFrame:
        return self.table("score_clicks")

    @property
    def train_shards(self) -> DataFrame:
        return self.table("train_shards")

    @property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    def store(self, name: str = BATCH_STORE) -> PublishedStore:
        return PublishedStore(self.spark, self.folder, name)

    def stores(self) -> list[PublishedStore]:
        return PublishedStore.all_in(self.spark, self.folder)
