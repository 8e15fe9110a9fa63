"""Streaming tilt alerts, emitted as soon as both a leave event and its trigger have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    isnotnull,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playtrace.functions.clock import period_index, utc_date
from playtrace.functions.reshape import stack_columns
from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_timeline_events
from playtrace.rules import TILT, TiltRule, matches_any
from playtrace.sinks.record_set import RecordSet
from playtrace.sinks.workspace import staged
from playtrace.streaming.job import StreamJob


class TiltAlerts(StreamJob):
    """Emits one alert per tilt-induced leave and trigger kind, regardless of arrival order.

    State is keyed by account and time bucket, with buckets as wide as the tilt window. A leave
    counts as tilt if and only if the earliest trigger in its bucket is at or before it, or the
    latest trigger in the previous bucket is within the window. Two timestamps per kind therefore
    summarize all triggers, skewed accounts are spread across buckets, and no self-join is needed.
    """

    def __init__(self, spark: SparkSession, out: str, rule: TiltRule = TILT) -> None:
        super().__init__(spark, out)
        self.rule = rule
        self.alerts = RecordSet(spark, f"{out}/alerts")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        tilt_conditions = {
            kind: expr(
                f"`first_{kind}` <= micros OR micros - `last_{kind}` <= {self.rule.reach}"
            )
            for kind in self.rule.kinds
        }
        alerts_df = (
            self._buckets(stream_df)
            .selectExpr("* EXCEPT (leaves)", "inline(leaves)")
            .select(
                ACCOUNT,
                "seq",
                "micros",
                stack_columns(tilt_conditions, "kind", "tilts"),
            )
            .filter("tilts")
            .select(
                ACCOUNT,
                "kind",
                expr("seq AS leave_seq"),
                expr("timestamp_micros(micros) AS leave_time"),
                utc_date("micros").alias("date"),
            )
        )
        return alerts_df.writeStream.outputMode("update").foreachBatch(self._raise)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("date")

    def _raise(self, alerts_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so do it exactly once, even on replay.
        with staged(alerts_df) as staged_df:
            self.alerts.add(staged_df, batch_id)

    def _buckets(self, events_df: DataFrame) -> DataFrame:
        rule = self.rule
        is_leave = rule.is_outcome() & isnotnull("seq")
        bucket = period_index("micros", max(rule.reach, 1))
        buckets = when(rule.is_trigger(), array(bucket, bucket + 1)).otherwise(
            array(bucket)
        )
        bucketed_df = filter_timeline_events(
            events_df.filter(matches_any(rule.roles))
        ).select("*", posexplode(buckets).alias("lent", "bucket"))
        in_own_bucket = expr("lent = 0")
        leave_event = when(is_leave & in_own_bucket, struct("seq", "micros"))
        aggs = [collect_set(leave_event).alias("leaves")]
        for trigger in rule.triggers:
            trigger_time = when(trigger.matches(), col("micros"))
            aggs.append(
                F.min(when(in_own_bucket, trigger_time)).alias(f"first_{trigger.name}")
            )
            aggs.append(
                F.max(when(~in_own_bucket, trigger_time)).alias(f"last_{trigger.name}")
            )
        return bucketed_df.groupBy("bucket", ACCOUNT).agg(*aggs)
