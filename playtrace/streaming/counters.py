"""Streaming aggregations that maintain counts per account and day, per account, and game-wide."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    expr,
    timestamp_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from playtrace.features.activity import activity_totals, minutes_played
from playtrace.features.series import count_flagged_events, daily_measure_flags
from playtrace.functions.clock import duration_to_micros
from playtrace.names import ACCOUNT
from playtrace.operators.decode import (
    filter_has_account,
    filter_timeline_events,
    filter_valid_time,
)
from playtrace.operators.totals import merge_aggregates, initial_values
from playtrace.rules import DAILY_MEASURES, TILT, EventKind, TiltRule
from playtrace.sinks.record_set import RecordSet
from playtrace.sinks.stored_table import StoredTable
from playtrace.streaming.job import StreamJob


class DailyCounts(StreamJob):
    """Aggregates an event stream into counts per account and day for the daily series.

    These are distinct counts, so the job stores the event sequence numbers it has seen and
    recomputes only the days affected by each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        measures: Sequence[EventKind] = DAILY_MEASURES,
    ) -> None:
        super().__init__(spark, out)
        self.measures = measures
        self.marks = RecordSet(spark, f"{out}/marks")
        self.days = StoredTable(spark, f"{out}/days", key=[ACCOUNT, "date"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        flagged_events = daily_measure_flags(
            filter_timeline_events(stream), self.measures
        )
        return flagged_events.writeStream.foreachBatch(self._absorb)

    def result(self) -> DataFrame:
        return self.days.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_events = self.marks.append(batch_df.distinct(), batch_id)
        if self.days.exists():
            affected_events = self.marks.resembling(affected_events, self.days.key)
        self.days.upsert(count_flagged_events(affected_events))


class AccountProfiles(StreamJob):
    """Aggregates an event stream into per-account time span, event count, active days and months.

    The state per account is three numbers and a set of active dates, regardless of event volume.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        super().__init__(spark, out)
        self.profiles = StoredTable(spark, f"{out}/profiles", key=[ACCOUNT])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        totals = activity_totals()
        state = (
            filter_has_account(stream)
            .select(ACCOUNT, "date", *initial_values(totals))
            .groupBy(ACCOUNT)
            .agg(*merge_aggregates(totals), collect_set("date").alias("dates"))
        )
        months_expr = "array_distinct(transform(dates, date -> trunc(date, 'month')))"
        updates = state.select(
            ACCOUNT,
            expr("timestamp_micros(first_micros) AS first_time"),
            expr("timestamp_micros(last_micros) AS last_time"),
            minutes_played(),
            "activity_count",
            expr("bigint(size(dates)) AS frequency_days"),
            expr(f"bigint(size({months_expr})) AS frequency_months"),
        )
        return _create_upsert_writer(updates, self.profiles)

    def result(self) -> DataFrame:
        return self.profiles.read()


class LeaveRateWindows(StreamJob):
    """Counts game-wide events, leaves and tilt triggers in sliding windows over an event stream."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
        rule: TiltRule = TILT,
    ) -> None:
        super().__init__(spark, out)
        self.length = length
        self.slide = slide
        self.rule = rule
        self.windows = StoredTable(spark, f"{out}/windows", key=["window_start"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        length, slide = (
            f"{duration_to_micros(duration)} microseconds"
            for duration in (self.length, self.slide)
        )
        counts = (
            filter_valid_time(stream)
            .groupBy(window(timestamp_micros("micros"), length, slide))
            .agg(
                count("*").alias("event_count"),
                count_if(self.rule.is_outcome()).alias("leave_count"),
                count_if(self.rule.is_trigger()).alias("trigger_count"),
            )
        )
        updates = counts.selectExpr(
            "window.start AS window_start",
            "event_count",
            "leave_count",
            "trigger_count",
            "leave_count / event_count AS leave_share",
        )
        return _create_upsert_writer(updates, self.windows)

    def result(self) -> DataFrame:
        return self.windows.read()


def _create_upsert_writer(
    aggregated_df: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Create a stream writer that upserts each micro-batch's updated aggregates into `table`."""
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
