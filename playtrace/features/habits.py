"""Per-account action distribution and event rate features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lag, lit, row_number

from playtrace.functions.clock import HOUR, MINUTE, period_index, utc_date
from playtrace.names import ACCOUNT, ACTION
from playtrace.operators.decode import filter_has_account, filter_timeline_events
from playtrace.operators.timeline import (
    PARTS_PER_SLICE,
    SLICE_KEY,
    slice_window,
    with_overlapping_slices,
    rolling_sum,
)


def action_mix(events: DataFrame) -> DataFrame:
    """Compute the event count, share and rank (most frequent first) of each action per account."""
    counts = (
        filter_has_account(events)
        .groupBy(ACCOUNT, ACTION)
        .agg(expr("count(*) AS event_count"))
    )
    rank_window = Window.partitionBy(ACCOUNT).orderBy(desc("event_count"), ACTION)
    account_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "share": col("event_count") / F.sum("event_count").over(account_window),
            "position": row_number().over(rank_window),
        }
    )


def hourly_activity_stats(events: DataFrame) -> DataFrame:
    """Compute the distinct event count, peak 60-second count and longest gap per account and hour.

    Each rolling window or gap is assigned to the clock hour in which it ends.
    """
    event_times = (
        filter_timeline_events(events)
        .select(ACCOUNT, "micros", ACTION)
        .distinct()
        .drop(ACTION)
    )
    event_stats = with_overlapping_slices(
        event_times, MINUTE, lit(True), HOUR // PARTS_PER_SLICE
    ).withColumns(
        {
            "minute_events": rolling_sum(lit(1), MINUTE),
            "pause": col("micros") - lag("micros").over(slice_window("micros")),
            "event_count": lit(1),
            "first_micros": col("micros"),
            "last_micros": col("micros"),
        }
    )
    slice_stats = _merge_spans(event_stats.filter("lent = 0"), *SLICE_KEY)
    slice_stats = _with_preceding_gap(
        slice_stats.withColumn("hour", period_index("first_micros", HOUR)), "hour"
    )
    return _with_preceding_gap(_merge_spans(slice_stats, ACCOUNT, "hour")).select(
        ACCOUNT,
        utc_date("first_micros").alias("date"),
        expr("int(pmod(hour, 24)) AS hour_of_day"),
        "event_count",
        "minute_events",
        "pause",
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        expr("sum(event_count) AS event_count"),
        expr("max(minute_events) AS minute_events"),
        expr("max(pause) AS pause"),
        expr("min(first_micros) AS first_micros"),
        expr("max(last_micros) AS last_micros"),
    )


def _with_preceding_gap(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Set `pause` to the greater of its value and the gap since the account's previous span."""
    span_window = Window.partitionBy(ACCOUNT, *partition_cols).orderBy("first_micros")
    gap = col("first_micros") - lag("last_micros").over(span_window)
    return spans.withColumn("pause", greatest("pause", gap))


def automation_signals(hourly_stats: DataFrame) -> DataFrame:
    """Compute per-account bot detection signals from `hourly_activity_stats`.

    Event bursts, many active hours per day and a lack of long gaps suggest automated play.
    """
    daily_stats = hourly_stats.groupBy(ACCOUNT, "date").agg(
        expr("sum(event_count) AS event_count"),
        expr("max(minute_events) AS minute_events"),
        expr("int(count(*)) AS hours"),
        expr("max(pause) AS pause"),
    )
    return daily_stats.groupBy(ACCOUNT).agg(
        expr("sum(event_count) AS event_count"),
        expr("max(minute_events) AS peak_minute_events"),
        expr("max(hours) AS peak_day_hours"),
        expr("max(pause) AS longest_pause_micros"),
    )
