"""Base class for streaming jobs: checkpointing, triggers and state store configuration."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtrace.session import defaults

# Late data is never dropped, so state is never evicted and must be kept off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one directory.

    Restarting with the same directory resumes from the checkpoint. Spark may then replay the last
    micro-batch, so every job's writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark = spark
        self.out = out

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the latest completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. '10 seconds'), or availableNow if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.out}/progress"
        )
        # A query copies the session config at startup, so these settings can be temporary.
        with defaults(self.spark, _STATE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
