"""Land gzipped CSV logs as Parquet with string columns, recording each row's source file."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when
from pyspark.sql.types import MapType, StringType, StructType

from playtrace.paths import list_finished_subfolders, is_finished, mark_finished
from playtrace.sinks.parquet import store
from playtrace.sinks.workspace import materialize_with_metrics
from playtrace.sources.csv_files import (
    DAMAGED,
    LOG_SUFFIX,
    READABLE,
    inspect_files,
    origin_columns,
    read_valid_files,
)
from playtrace.sources.folders import repartition_by_size, total_scan_bytes
from playtrace.sources.schemas import LOG_SCHEMA, LOG_FIELDS, text_schema

logger = logging.getLogger(__name__)

EXTRA_COLUMNS = "extra_columns"

_TEXT_MAP = MapType(StringType(), StringType())
_ROWS_SCHEMA = text_schema("file_name", *LOG_FIELDS).add(EXTRA_COLUMNS, _TEXT_MAP)
_FILES_SCHEMA = text_schema("file_name", "status")


class LandingResult(NamedTuple):
    """The landed `rows` and their source `files`, with the status of each file."""

    rows: DataFrame
    files: DataFrame


def filter_log_files(files: DataFrame) -> DataFrame:
    """Select log files by suffix, excluding in-progress uploads and unrelated files."""
    return files.filter(col("file_name").endswith(LOG_SUFFIX))


def inspect_and_quarantine(
    files: DataFrame, out: str, valid_files: DataFrame | None = None
) -> DataFrame:
    """Record each log file's status in `<out>/files` and copy corrupt ones to `<out>/quarantine`.

    Any additional `valid_files` are recorded as readable without being opened.
    """
    inspected = inspect_files(filter_log_files(files), quarantine=f"{out}/quarantine")
    if valid_files is not None:
        readable = valid_files.withColumn("status", lit(READABLE))
        inspected = inspected.select(*readable.columns).union(readable)
    stored = store(inspected, f"{out}/files")
    if corrupt_count := stored.filter(col("status") == DAMAGED).count():
        logger.warning(
            "%d unreadable log files were quarantined in %s", corrupt_count, out
        )
    return stored


def land(files: DataFrame, out: str) -> LandingResult:
    """Land the log files in `<out>/rows`, overwriting earlier output. Sources are not modified.

    A corrupt file yields no rows. Columns other than the log fields go into the `extra_columns`
    map, so the table's schema stays stable when headers change. Only files that yielded no rows
    are inspected, to distinguish corrupt files from empty ones.
    """
    log_files = filter_log_files(files)
    rows = store(read_valid_files(log_files, LOG_FIELDS, EXTRA_COLUMNS), f"{out}/rows")
    join_keys = origin_columns(log_files)
    loaded_files = rows.select(*join_keys).distinct()
    files_without_rows, valid_files = (
        log_files.join(loaded_files, join_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return LandingResult(
        rows, inspect_and_quarantine(files_without_rows, out, valid_files)
    )


def read_log(spark: SparkSession, *folders: str) -> DataFrame:
    """Read folders of landed rows as one log, filling a null `source_file` from `file_name`."""
    rows = spark.read.schema(
        StructType([*LOG_SCHEMA, _ROWS_SCHEMA["file_name"]])
    ).parquet(*folders)
    return rows.withColumn("source_file", coalesce("source_file", "file_name")).drop(
        "file_name"
    )


class LandingArea:
    """Lands files in batches, with exactly-once semantics across job restarts.

    A batch's completion marker is written after its rows. Readers ignore a folder without a
    marker, and the next run overwrites it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def land_batch(self, files: DataFrame, batch_id: int) -> None:
        """Land the files under `batch_id`, unless that batch is already complete."""
        out = f"{self.folder}/{batch_id:010d}"
        if not is_finished(self.spark, out):
            land(files, out)
            mark_finished(self.spark, out)

    def land_pending(self, files: DataFrame, max_files: int | None = None) -> int:
        """Land the log files that are not in any completed batch, and return their count.

        If `max_files` is set, land at most that many and leave the rest for the next run.
        """
        batches = list_finished_subfolders(self.spark, self.folder)
        pending = filter_log_files(files).join(
            self.read().files, "file_name", "left_anti"
        )
        if max_files is not None:
            pending = pending.limit(max_files)
        pending, metrics = materialize_with_metrics(
            pending, count("*").alias("files"), total_scan_bytes().alias("bytes")
        )
        if metrics["files"]:
            batch_id = int(batches[-1]) + 1 if batches else 0
            self.land_batch(repartition_by_size(pending, metrics["bytes"]), batch_id)
        return metrics["files"]

    def read(self) -> LandingResult:
        """Read the rows and file statuses of all completed batches."""
        batches = [
            f"{self.folder}/{name}"
            for name in list_finished_subfolders(self.spark, self.folder)
        ]
        return LandingResult(
            self.spark.read.schema(_ROWS_SCHEMA).parquet(
                *(f"{batch}/rows" for batch in batches)
            ),
            self.spark.read.schema(_FILES_SCHEMA).parquet(
                *(f"{batch}/files" for batch in batches)
            ),
        )


def count_rows_per_file(landed: LandingResult) -> DataFrame:
    """Return each file's status, with its row count and distinct `seq` count in the landed data."""
    counts = landed.rows.groupBy("file_name").agg(
        count("*").alias("row_count"), count_distinct("seq").alias("seq_count")
    )
    status = when(col("status") == DAMAGED, "quarantined").otherwise("landed")
    file_statuses = landed.files.select("file_name", status.alias("status"))
    return file_statuses.join(counts, "file_name", "left").fillna(0)
