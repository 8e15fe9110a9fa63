"""Entry points that run the streaming jobs over all available input in a data directory.

Each job stores its output and checkpoint under `out`, which defaults to a new directory on shared
storage. Rerunning with the same `out` resumes from the checkpoint and processes only new files.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtrace.operators.decode import Decoder
from playtrace.sinks.workspace import new_folder
from playtrace.sources.game_data import GameData
from playtrace.sources.schemas import LOG_FIELDS
from playtrace.streaming.counters import AccountProfiles, DailyCounts, LeaveRateWindows
from playtrace.streaming.ingest import Consolidation, Deduplication, FileLanding
from playtrace.streaming.inputs import read_file_stream, read_table_stream
from playtrace.streaming.job import StreamJob
from playtrace.streaming.sessions import InactivityAlerts, PlaySessions
from playtrace.streaming.tilt_alerts import TiltAlerts

# Number of micro-batches used to ingest the backlog of log files.
FILE_BATCHES = 3


def stream_land_log_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor the directory of gzip CSV logs and ingest each file exactly once."""
    data = GameData(spark, data_dir)
    out = out or new_folder(spark, "stream")
    files_per_batch = math.ceil(data.table("log_files").count() / FILE_BATCHES)
    files_df = read_file_stream(
        spark, data.as_folder("log_files", f"{out}/inbox"), files_per_batch
    )
    return FileLanding(spark, out).catch_up(files_df).select("file_name", *LOG_FIELDS)


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the action log, then restart and deduplicate the redelivered events."""
    data = GameData(spark, data_dir)
    job = Deduplication(spark, out or new_folder(spark, "stream"))
    job.start(read_table_stream(data, "action_log")).awaitTermination()
    return job.catch_up(read_table_stream(data, "action_log", "log_redelivery"))


def stream_consolidate_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode incoming log rows and append them to the consolidated table."""
    return _backfill(Consolidation, Decoder.events, GameData(spark, data_dir), out)


def stream_tilt_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit an alert for each leave event within ten seconds after a negative event."""
    return _backfill(TiltAlerts, Decoder.events, GameData(spark, data_dir), out)


def stream_daily_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update event counts per account and day."""
    return _backfill(DailyCounts, Decoder.events, GameData(spark, data_dir), out)


def stream_leave_rate_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate game-wide leave and negative events in one-hour windows with a 15-minute slide."""
    return _backfill(LeaveRateWindows, Decoder.events, GameData(spark, data_dir), out)


def stream_account_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each account's activity span, event count and active days."""
    return _backfill(
        AccountProfiles, Decoder.named_events, GameData(spark, data_dir), out
    )


def stream_play_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize the event stream, merging sessions when a late event closes the gap."""
    return _backfill(PlaySessions, Decoder.named_events, GameData(spark, data_dir), out)


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flag accounts that have been inactive for more than seven days."""
    return _backfill(
        InactivityAlerts, Decoder.named_events, GameData(spark, data_dir), out
    )


def _backfill(
    job_cls: type[StreamJob],
    decode: Callable[[Decoder, DataFrame], DataFrame],
    data: GameData,
    out: str | None,
) -> DataFrame:
    job = job_cls(data.spark, out or new_folder(data.spark, "stream"))
    return job.catch_up(decode(data.decoder, read_table_stream(data, "action_log")))
