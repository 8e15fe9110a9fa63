"""Streaming log ingestion jobs: file landing, deduplication and decoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtrace.operators.decode import with_event_time
from playtrace.plans.event_tables import CONSOLIDATED_ROWS_PER_FILE
from playtrace.plans.landing import LandingArea
from playtrace.session import defaults
from playtrace.sinks.record_set import RecordSet
from playtrace.sources.schemas import CONSOLIDATED_SCHEMA, LOG_FIELDS
from playtrace.streaming.job import StreamJob

# Each scan task sorts its records by date in memory, where they take about 20 times their Parquet
# size. With Spark's default 128 MB partitions, that sort would spill to disk.
SCAN_BYTES_PER_TASK = 16 * 2**20


class FileLanding(StreamJob):
    """Ingests each gzip CSV log in a file stream once and quarantines corrupt files."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        super().__init__(spark, out)
        self.area = LandingArea(spark, f"{out}/landed")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.area.land_batch)

    def result(self) -> DataFrame:
        return self.area.read().rows


class Deduplication(StreamJob):
    """Appends each distinct record in a log stream once, however late its duplicates arrive.

    Each micro-batch is deduplicated with an aggregation, so partial aggregation reduces heavily
    duplicated records in every task. Spark's streaming `dropDuplicates` would shuffle all
    duplicates of a record to a single task.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        super().__init__(spark, out)
        self.records = RecordSet(spark, f"{out}/records")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        log_with_date = with_event_time(stream).select(*LOG_FIELDS, "date")
        return log_with_date.writeStream.foreachBatch(self.records.add)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with defaults(
            self.spark, {"spark.sql.files.maxPartitionBytes": str(SCAN_BYTES_PER_TASK)}
        ):
            return super().start(stream, trigger_interval)

    def result(self) -> DataFrame:
        return self.records.read().select(*LOG_FIELDS)


class Consolidation(StreamJob):
    """Appends an event stream to the consolidated table with exactly-once semantics."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = stream.select(*CONSOLIDATED_SCHEMA.names).writeStream.format("parquet")
        return sink.options(
            path=self._table_path, maxRecordsPerFile=CONSOLIDATED_ROWS_PER_FILE
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(CONSOLIDATED_SCHEMA).parquet(self._table_path)

    @property
    def _table_path(self) -> str:
        return f"{self.out}/consolidated"
