"""Point-in-time account features as of each Monday."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, isnotnull, next_day, when

from playtrace.functions.clock import week_start, period_index, utc_date
from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.intervals import join_preceding
from playtrace.rules import SERIES_DAYS, TILT, TiltRule
from playtrace.sinks.workspace import materialize

SNAPSHOT_FEATURES = ("active_days", "idle_days", "leave_count", "tilt_count")


def latest_arrival_date(log: DataFrame) -> Column:
    """Return the UTC date of the log's latest `received_at` as a scalar subquery."""
    latest_arrival = log.agg(expr("unix_micros(max(received_at)) AS micros"))
    return latest_arrival.select(utc_date("micros")).scalar()


def weekly_snapshots(
    events: DataFrame, end_date: Column, rule: TiltRule = TILT, days: int = SERIES_DAYS
) -> DataFrame:
    """Compute account features over the last `days` as of each Monday 00:00 UTC up to `end_date`.

    An event is available from the first Monday after both its event time and its arrival time, so
    late-arriving data never changes a snapshot. Facts are aggregated once and then exploded to
    the cutoffs that include them, which avoids rescanning the log for each week.
    """
    is_leave = rule.is_outcome() & isnotnull("seq")
    is_trigger = rule.is_trigger()
    known_from = next_day(utc_date("greatest(micros, unix_micros(received_at))"), "Mon")
    facts = materialize(
        filter_timeline_events(events)
        .groupBy(
            ACCOUNT,
            "date",
            when(is_leave | is_trigger, col("micros")).alias("micros"),
            when(is_leave, col("seq")).alias("seq"),
            is_trigger.alias("is_trigger"),
        )
        .agg(F.min(known_from).alias("known_from"))
    )

    active_dates = facts.groupBy(ACCOUNT, "date").agg(
        expr("min(known_from) AS known_from")
    )
    activity = (
        _explode_by_cutoff(active_dates, days)
        .groupBy(ACCOUNT, "cutoff")
        .agg(
            expr("int(count(*)) AS active_days"),
            expr("datediff(cutoff, max(date)) AS idle_days"),
        )
    )
    leave_counts = (
        _explode_by_cutoff(_leaves_with_trigger_cutoffs(facts, rule), days)
        .groupBy(ACCOUNT, "cutoff", "seq")
        .agg(expr("bool_or(proven_from <= cutoff) AS tilted"))
        .groupBy(ACCOUNT, "cutoff")
        .agg(expr("count(*) AS leave_count"), expr("count_if(tilted) AS tilt_count"))
    )
    snapshots = activity.join(leave_counts, [ACCOUNT, "cutoff"], "left")
    return snapshots.fillna(0, ["leave_count", "tilt_count"]).filter(
        col("cutoff") <= end_date
    )


def _leaves_with_trigger_cutoffs(facts: DataFrame, rule: TiltRule) -> DataFrame:
    """Left-join leave events to the cutoffs (`proven_from`) when their triggers became available."""
    # Buckets are one tilt window wide: if any trigger in a bucket matches, its first or last does.
    triggers = (
        facts.filter("is_trigger")
        .groupBy(ACCOUNT, "known_from", period_index("micros", max(rule.reach, 1)))
        .agg(expr("array_distinct(array(min(micros), max(micros))) AS ends"))
        .selectExpr(
            ACCOUNT, "known_from AS proven_from", "explode(ends) AS earlier_micros"
        )
    )
    return join_preceding(facts.filter("seq IS NOT NULL"), triggers, rule.reach, "left")


def _explode_by_cutoff(facts: DataFrame, days: int) -> DataFrame:
    """Emit each fact once per Monday cutoff where it is available and in the lookback window."""
    return (
        facts.withColumn("last_cutoff", week_start(date_add("date", days)))
        .filter("known_from <= last_cutoff")
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_cutoff, known_from), 7)) AS later"
        )
        .withColumn("cutoff", date_add("known_from", "later"))
    )
