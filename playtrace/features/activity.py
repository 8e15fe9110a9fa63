"""Per-account activity and frequency features.

Functions that take `days` need only the account and `date` columns, so they accept events or any
table with one row per active day. Their windows operate on one row per account and date, so
partition size is bounded by the date range regardless of an account's event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    expr,
    isnotnull,
    lag,
    row_number,
    trunc,
    when,
)

from playtrace.functions.clock import week_start, span_minutes, utc_date
from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_has_account, filter_timeline_events
from playtrace.operators.totals import Total, merge_aggregates, initial_values


def activity_totals() -> list[Total]:
    """Return aggregates for the first and last valid timestamps and the event count.

    The count covers events with a non-null `seq`, including duplicates.
    """
    micros = col("micros")
    return [
        Total("first_micros", F.min, micros),
        Total("last_micros", F.max, micros),
        Total("activity_count", F.sum, expr("bigint(seq IS NOT NULL)")),
    ]


def minutes_played() -> Column:
    """Return minutes from the first to the last event in `activity_totals`, including idle time."""
    return span_minutes("first_micros", "last_micros").alias("minutes_played")


def activity_span(events: DataFrame) -> DataFrame:
    """Return each account's first and last event times, duration and event count.

    Events with a null account are grouped into one additional row.
    """
    totals = activity_totals()
    spans = (
        events.select(ACCOUNT, *initial_values(totals))
        .groupBy(ACCOUNT)
        .agg(*merge_aggregates(totals))
    )
    return spans.select(
        ACCOUNT,
        expr("timestamp_micros(first_micros) AS first_time"),
        expr("timestamp_micros(last_micros) AS last_time"),
        utc_date("last_micros").alias("last_date"),
        minutes_played(),
        "activity_count",
    )


def with_month(days: DataFrame) -> DataFrame:
    """Add `month`, the first day of the month of `date`."""
    return days.withColumn("month", trunc("date", "month"))


def active_days_bitmask() -> Total:
    """Return an aggregate that encodes one month's active days as a bitmask."""
    return Total("day_bits", bit_or, expr("shiftleft(1L, dayofmonth(date))"))


def frequency_aggs() -> list[Column]:
    """Return aggregates that count active days and months.

    Expects one row per `month` with its `active_days_bitmask`.
    """
    active_day_count = when(isnotnull("month"), bit_count("day_bits")).otherwise(0)
    return [
        F.sum(active_day_count).alias("frequency_days"),
        count("month").alias("frequency_months"),
    ]


def frequency(days: DataFrame) -> DataFrame:
    """Count active days and active months per account.

    The bitmask reduces the shuffle to one row per account and month and avoids a distinct count.
    """
    totals = [active_days_bitmask()]
    day_masks = with_month(days).select(ACCOUNT, "month", *initial_values(totals))
    monthly_masks = day_masks.groupBy(ACCOUNT, "month").agg(*merge_aggregates(totals))
    return monthly_masks.groupBy(ACCOUNT).agg(*frequency_aggs())


def ranked_dates(days: DataFrame) -> DataFrame:
    """Rank each account's active dates, latest first. Null dates (invalid timestamps) rank last."""
    dates = (
        filter_has_account(days).selectExpr(ACCOUNT, "date AS distinct_date").distinct()
    )
    recency_window = Window.partitionBy(ACCOUNT).orderBy(
        desc_nulls_last("distinct_date")
    )
    return dates.withColumn("rank_number", row_number().over(recency_window))


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct dates on which each account has an event."""
    return filter_timeline_events(events).select(ACCOUNT, "date").distinct()


def active_weeks(events: DataFrame) -> DataFrame:
    """Return each account's distinct active weeks, identified by their Monday start dates."""
    return (
        filter_timeline_events(events)
        .select(ACCOUNT, week_start("date").alias("week"))
        .distinct()
    )


def day_streaks(events: DataFrame) -> DataFrame:
    """Summarize each account's consecutive-day streaks and the longest gap between them."""
    date_window = Window.partitionBy(ACCOUNT).orderBy("date")
    streaks = (
        active_days(events)
        .withColumn("idle_before", datediff("date", lag("date").over(date_window)) - 1)
        .withColumn("streak", count_if(expr("idle_before > 0")).over(date_window))
        .groupBy(ACCOUNT, "streak")
        .agg(expr("int(count(*)) AS days"), expr("max(idle_before) AS idle_before"))
    )
    return streaks.groupBy(ACCOUNT).agg(
        expr("int(count(*)) AS streak_count"),
        expr("max(days) AS longest_streak"),
        expr("max_by(days, streak) AS final_streak"),
        expr("coalesce(max(idle_before), 0) AS longest_break"),
    )
