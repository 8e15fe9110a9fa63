"""Gap-based streaming jobs: sessionization and inactivity alerts for churn detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from playtrace.functions.clock import duration_to_micros
from playtrace.names import ACCOUNT, ACTION, LEAVE
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.keys import (
    broadcast_if_small,
    key_join_condition,
    semi_join_keys,
    anti_join_keys,
)
from playtrace.operators.spans import blocks, merge_spans
from playtrace.operators.totals import Total
from playtrace.rules import SESSION_GAP
from playtrace.sinks.stored_table import StoredTable
from playtrace.sinks.workspace import staged
from playtrace.streaming.job import StreamJob


class SpanMergeJob(StreamJob):
    """Maintains a table of activity spans per account, merging each micro-batch into it.

    A late event can extend a span or merge two at any time. Spark's session windows would either
    require a watermark or rewrite all sessions in every batch; this job rewrites only the spans
    that the batch's events could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        pause: timedelta,
        totals: Sequence[Total] = (),
    ) -> None:
        super().__init__(spark, out)
        self.pause = duration_to_micros(pause)
        self.totals = totals
        self.spans = StoredTable(spark, f"{out}/spans", key=[ACCOUNT, "first_micros"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = filter_timeline_events(stream_df).select(ACCOUNT, "micros", ACTION)
        return events_df.writeStream.foreachBatch(self._absorb)

    def _absorb(self, events_df: DataFrame, batch_id: int) -> None:
        with staged(blocks(events_df, self.pause, self.totals)) as new_df:
            self._take_in(new_df, str(batch_id))

    def _take_in(self, new_df: DataFrame, batch_label: str) -> None:
        if not self.spans.exists():
            self.spans.overwrite(self._merged(new_df), batch_label)
        elif not self.spans.has_applied(batch_label):
            with staged(self._stored_within_reach(new_df)) as affected_df:
                merged_df = self._merged(affected_df.unionByName(new_df))
                self.spans.upsert(merged_df, clear=affected_df, label=batch_label)

    def _merged(self, spans_df: DataFrame) -> DataFrame:
        return merge_spans(spans_df, self.pause, self.totals).drop("span_number")

    def _stored_within_reach(self, new_df: DataFrame) -> DataFrame:
        """Return stored spans the batch may affect, pruned by time and account before shuffling."""
        bound_exprs = [
            (F.min("first_micros") - self.pause).alias("since"),
            (F.max("last_micros") + self.pause).alias("until"),
        ]
        since, until = map(lit, new_df.agg(*bound_exprs).first())
        in_range = (col("last_micros") >= since) & (col("first_micros") <= until)
        pruned_df = semi_join_keys(
            self.spans.read().filter(in_range), _distinct_accounts(new_df), [ACCOUNT]
        )
        bounds_df = new_df.groupBy(col(ACCOUNT).alias("owner")).agg(*bound_exprs)
        overlaps = expr("last_micros >= since AND first_micros <= until")
        return pruned_df.join(
            bounds_df, key_join_condition(ACCOUNT, "owner") & overlaps, "left_semi"
        )


class PlaySessions(SpanMergeJob):
    """Groups an event stream into play sessions, including sessions that are still open."""

    def __init__(
        self, spark: SparkSession, out: str, pause: timedelta = SESSION_GAP
    ) -> None:
        totals = [
            Total("event_count", F.sum, lit(1)),
            Total("leave_count", F.sum, (col(ACTION) == LEAVE).cast("int")),
        ]
        super().__init__(spark, out, pause, totals)

    def result(self) -> DataFrame:
        return self.spans.read().selectExpr(
            ACCOUNT,
            "timestamp_micros(first_micros) AS session_start",
            "timestamp_micros(last_micros) AS session_end",
            "event_count",
            "leave_count",
        )


class InactivityAlerts(SpanMergeJob):
    """Emits an alert each time an account is inactive for longer than `threshold`.

    The clock is the maximum event time across the stream. An alert is closed by setting
    `returned_at` when the account returns, and retracted if a late event invalidates it.
    """

    def __init__(
        self, spark: SparkSession, out: str, threshold: timedelta = timedelta(days=7)
    ) -> None:
        super().__init__(spark, out, threshold)
        self.alerts = StoredTable(spark, f"{out}/alerts", key=[ACCOUNT, "last_seen"])
        self._clock = StoredTable(spark, f"{out}/clock", key=[])

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _take_in(self, new_df: DataFrame, batch_label: str) -> None:
        """Merge the batch, then recompute alerts for its accounts and any that just timed out.

        The clock is written last, so retrying an interrupted batch reprocesses the same accounts.
        """
        super()._take_in(new_df, batch_label)
        spans_df = self.spans.read()
        max_event_time = F.max("last_micros").alias("last_micros")
        if not self._clock.exists():
            clock_df = spans_df.agg(max_event_time)
            self.alerts.overwrite(self._due(spans_df, clock_df.scalar()))
        else:
            clock_df = (
                self._clock.read()
                .union(new_df.select("last_micros"))
                .agg(max_event_time)
            )
            previous, now = (
                lit(df.first()[0]).cast("long") for df in (self._clock.read(), clock_df)
            )
            timed_out = col("last_micros").between(
                previous - self.pause, now - self.pause - 1
            )
            with staged(
                spans_df.filter(timed_out).union(new_df).select(ACCOUNT).distinct()
            ) as affected_df:
                accounts_df = _distinct_accounts(affected_df)
                alerts_df = self._due(
                    semi_join_keys(spans_df, accounts_df, [ACCOUNT]), now
                )
                stored_df = semi_join_keys(self.alerts.read(), accounts_df, [ACCOUNT])
                stale_df = anti_join_keys(stored_df, alerts_df, self.alerts.key)
                self.alerts.upsert(
                    anti_join_keys(alerts_df, stored_df, alerts_df.columns),
                    clear=stale_df,
                )
        self._clock.overwrite(clock_df)

    def _due(self, spans_df: DataFrame, now: Column) -> DataFrame:
        """Compute alerts from the gap after each span; an account has about one span per alert."""
        next_start = lead("first_micros").over(
            Window.partitionBy(ACCOUNT).orderBy("last_micros")
        )
        return (
            spans_df.withColumn("next_micros", next_start)
            .filter(coalesce("next_micros", now) - col("last_micros") > self.pause)
            .selectExpr(
                ACCOUNT,
                "timestamp_micros(last_micros) AS last_seen",
                f"timestamp_micros(last_micros + {self.pause}) AS alert_time",
                "timestamp_micros(next_micros) AS returned_at",
            )
        )


def _distinct_accounts(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df.select(ACCOUNT).distinct())
