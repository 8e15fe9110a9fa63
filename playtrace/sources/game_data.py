"""Access to one game's input tables, stored as `<folder>/<table>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playtrace.operators.decode import Decoder
from playtrace.sinks.workspace import new_folder
from playtrace.sources.folders import write_files
from playtrace.sources.schemas import TABLE_SCHEMAS


class GameData:
    """Reads the input tables with their declared schemas and decodes the log into events."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def as_folder(self, table: str, folder: str | None = None) -> str:
        """Export each table row as a file in `folder`, which defaults to a new directory."""
        folder = folder or new_folder(self.spark, table)
        write_files(self.table(table).toDF("file_name", "content"), folder)
        return folder

    def log(self) -> DataFrame:
        return self.table("action_log")

    def labels(self) -> DataFrame:
        return self.table("churn_labels")

    @cached_property
    def decoder(self) -> Decoder:
        # Despite its name, the dictionary's log_detail_code holds the action's category.
        actions = self.table("action_dictionary")
        return Decoder(
            actions.withColumnRenamed("log_detail_code", "log_detail_name"),
            self.table("code_dictionary"),
        )

    def events(self) -> DataFrame:
        """Return log rows for known actions, with action name, result code, `micros` and `date`."""
        return self.decoder.events(self.log())

    def named_events(self) -> DataFrame:
        """Return the same rows as `events`, without the cost of decoding result codes."""
        return self.decoder.named_events(self.log())
