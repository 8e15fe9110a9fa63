"""Ingest delivered archives into a landed log and a label table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtrace.concurrency import run_concurrently
from playtrace.plans.landing import LandingResult, land
from playtrace.sinks.parquet import store
from playtrace.sources.archives import (
    LABEL_FILE,
    LABELS,
    LOGS,
    classify_archives,
    top_level_files,
    unpack,
)
from playtrace.sources.csv_files import inspect_files, read_columns
from playtrace.sources.folders import repartition_by_size, total_scan_bytes
from playtrace.sources.schemas import LABEL_FIELDS

logger = logging.getLogger(__name__)


class ExtractionResult(NamedTuple):
    log: LandingResult
    labels: DataFrame


def extract(files: DataFrame, out: str) -> ExtractionResult:
    """Unpack archives, then write their logs to `<out>/landed` and labels to `<out>/labels`."""
    members = unpack_archives(classify_archives(files), f"{out}/unpacked")
    log, labels = run_concurrently(
        files.sparkSession,
        lambda: land_logs(members, f"{out}/landed"),
        lambda: load_labels(members, f"{out}/labels"),
    )
    return ExtractionResult(log, labels)


def unpack_archives(archives: DataFrame, out: str) -> DataFrame:
    """Unpack into `<out>/logs` and `<out>/labels`; `<out>/members` lists files and failures."""
    members = store(unpack(archives, out), f"{out}/members")
    if error_count := members.filter("error IS NOT NULL").count():
        logger.warning(
            "%d unreadable archives or files are in %s/members", error_count, out
        )
    return members


def land_logs(members: DataFrame, out: str) -> LandingResult:
    """Land the unpacked logs with `archive_name` and `file_name` as lineage columns."""
    return land(_repartition_files(top_level_files(members, LOGS)), out)


def load_labels(members: DataFrame, out: str) -> DataFrame:
    """Load all unpacked label files into one table of string columns at `<out>/rows`."""
    files = top_level_files(members, LABELS).filter(col("file_name") == LABEL_FILE)
    inspected = store(inspect_files(files), f"{out}/files")
    return store(read_columns(inspected, LABEL_FIELDS).drop("file_name"), f"{out}/rows")


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files by size so that a large archive's members are spread across tasks."""
    (total_bytes,) = files.agg(total_scan_bytes()).first()
    return repartition_by_size(files, total_bytes)
