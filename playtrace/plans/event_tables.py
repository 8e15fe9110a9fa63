"""Write the event tables used by feature jobs and analysts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from playtrace.names import ACCOUNT, ACTION
from playtrace.operators.decode import Decoder
from playtrace.sinks.parquet import store

logger = logging.getLogger(__name__)

CONSOLIDATED_ROWS_PER_FILE = 100_000


class TypedEvents(NamedTuple):
    rows: DataFrame
    unreadable_times: int


def consolidate(
    log: DataFrame,
    decoder: Decoder,
    path: str,
    rows_per_file: int = CONSOLIDATED_ROWS_PER_FILE,
) -> DataFrame:
    """Decode and write the log in a single pass, without a shuffle."""
    return store(decoder.consolidate(log), path, rows_per_file=rows_per_file)


def store_typed_events(events: DataFrame, path: str) -> TypedEvents:
    """Write events with typed timestamps, partitioned by date to allow partition pruning.

    Rebalancing evens out file sizes: small partitions share a task and skewed ones are split.
    """
    typed = events.selectExpr(
        "seq",
        ACCOUNT,
        ACTION,
        "code",
        "timestamp_micros(micros) AS event_time",
        "date AS event_date",
        "trunc(date, 'month') AS event_month",
    )
    stored = store(
        typed.hint("rebalance", "event_date"), path, partition_by=["event_date"]
    )
    if invalid_time_count := stored.filter("event_date IS NULL").count():
        logger.warning(
            "%d events with an unreadable time are stored without a date",
            invalid_time_count,
        )
    return TypedEvents(stored.select(*typed.columns), invalid_time_count)
