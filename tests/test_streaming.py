"""Test that streams match batch results in any arrival order, across restarts and batch replays."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from playtrace.sources.schemas import LOG_SCHEMA
from playtrace.streaming import inputs, queries
from playtrace.streaming.counters import AccountProfiles, DailyCounts, LeaveRateWindows
from playtrace.streaming.ingest import Consolidation, Deduplication
from playtrace.streaming.inputs import read_log_stream
from playtrace.streaming.sessions import InactivityAlerts, PlaySessions
from playtrace.streaming.tilt_alerts import TiltAlerts
from tests.made_up import START, decoder, make_event, edge_case_log, write_game_data
from tests.support import assert_matches_sql, assert_rows

DEFINITIONS = {
    Consolidation: "consolidated_events",
    Deduplication: "distinct_records",
    TiltAlerts: "tilt_alerts",
    DailyCounts: "daily_event_counts",
    AccountProfiles: "account_profiles",
    LeaveRateWindows: "leave_rate_windows",
    PlaySessions: "sessions_with_leaves",
    InactivityAlerts: "inactivity_alerts",
}


def write_log_parquet(log: list[dict], path: Path) -> None:
    pq.write_table(pa.Table.from_pylist(log, to_arrow_schema(LOG_SCHEMA)), path)


class StreamingJobRunner:
    """Write one input file at a time and restart the streaming job after each."""

    def __init__(self, spark, job_type, base_dir: Path) -> None:
        self.spark = spark
        self.job_type = job_type
        self.folder = base_dir
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.decoder = decoder(spark)

    def deliver(self, log: list[dict]):
        file_count = len(list(self.inbox.iterdir()))
        path = self.inbox / f"{file_count}.parquet"
        write_log_parquet(log, path)
        # Backdate each file a month before the previous one, as copied files can have old mtimes.
        os.utime(path, (0, path.stat().st_mtime - file_count * 30 * 86400))
        return self.restart()

    def restart(self):
        stream_df = read_log_stream(self.spark, str(self.inbox))
        if self.job_type is not Deduplication:
            stream_df = self.decoder.events(stream_df)
        return self.job_type(self.spark, str(self.folder / "job")).catch_up(stream_df)

    def forget_last_commit(self) -> None:
        """Simulate a crash between writing a micro-batch's output and committing the batch."""
        commits_dir = self.folder / "job/progress/commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type", DEFINITIONS, ids=lambda job_type: job_type.__name__
)
def test_result_is_independent_of_arrival_order_restarts_and_replays(
    spark, tmp_path, job_type
):
    log = edge_case_log(seed=8, size=600)
    random.Random(9).shuffle(log)
    runner = StreamingJobRunner(spark, job_type, tmp_path)
    runner.deliver(log[:200])
    runner.deliver(log[200:400])
    runner.forget_last_commit()
    result_df = runner.deliver(log[400:])
    assert_matches_sql(
        result_df,
        DEFINITIONS[job_type],
        write_game_data(tmp_path / "game", action_log=log),
    )


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    log = edge_case_log(seed=13, size=300)
    reference_dir = write_game_data(tmp_path / "whole", action_log=log)
    split_dir = write_game_data(tmp_path / "split")
    log_path = Path(split_dir, "action_log.parquet")
    log_path.unlink()
    log_path.mkdir()
    for n in range(3):
        write_log_parquet(log[n::3], log_path / f"{n}.parquet")
    assert_matches_sql(
        queries.stream_tilt_alerts(spark, split_dir, out), "tilt_alerts", reference_dir
    )
    assert len(list(Path(out, "progress/commits").glob("[0-9]*"))) == 3


def test_alert_is_raised_when_trigger_arrives_late(spark, tmp_path):
    runner = StreamingJobRunner(spark, TiltAlerts, tmp_path)
    assert_rows(runner.deliver([make_event("a", 10, "LeaveWorld", seq="bye")]), [])
    alert = ("a", "die", "bye", START + timedelta(seconds=10))
    assert_rows(runner.deliver([make_event("a", 0, "Die")]), [alert])
    assert_rows(runner.deliver([make_event("a", 10, "Die")]), [alert])


def test_inactivity_alerts_are_closed_and_retracted(spark, tmp_path):
    def make_activity_event(account, day):
        return make_event(account, timedelta(day), "Mine")

    runner = StreamingJobRunner(spark, InactivityAlerts, tmp_path)
    alert = ("a", START, START + timedelta(7))
    assert_rows(
        runner.deliver([make_activity_event("a", 0), make_activity_event("b", 8)]),
        [(*alert, None)],
    )
    assert_rows(
        runner.deliver([make_activity_event("a", 9)]), [(*alert, START + timedelta(9))]
    )
    assert_rows(runner.deliver([make_activity_event("a", 4)]), [])
