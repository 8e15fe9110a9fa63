"""Per-account feature queries with default settings over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from playtrace.features import (
    activity,
    churn_table,
    habits,
    series,
    sessions,
    snapshots,
    tilt,
)
from playtrace.operators.decode import filter_timeline_events
from playtrace.rules import TILT, TiltRule
from playtrace.sinks.parquet import store
from playtrace.sinks.workspace import new_folder
from playtrace.sources.game_data import GameData


def tilt_counts(spark: SparkSession, data_dir: str, rule: TiltRule = TILT) -> DataFrame:
    """Count leave events within ten seconds of a trigger for each account, labelled or not."""
    return tilt.tilt_counts(GameData(spark, data_dir).events(), rule)


def tilt_event_pairs(
    spark: SparkSession, data_dir: str, rule: TiltRule = TILT
) -> DataFrame:
    """Pair each trigger with every leave event that follows it within ten seconds."""
    return tilt.tilt_pairs(GameData(spark, data_dir).events(), rule)


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first and last event times, duration in minutes and event count."""
    return activity.activity_span(GameData(spark, data_dir).named_events())


def active_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's streaks of consecutive active days and the gaps between them."""
    return activity.day_streaks(GameData(spark, data_dir).named_events())


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths, leave events, broken items and lost duels per account and active day."""
    return series.daily_counts(
        filter_timeline_events(GameData(spark, data_dir).events())
    )


def time_series_forward_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 28-day series using only forward fill to avoid leaking future values."""
    return series.forward_filled_series(daily_event_counts(spark, data_dir))


def daily_tilt_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 28-day series of daily tilt counts per account and trigger kind."""
    return series.tilt_series(GameData(spark, data_dir).events())


def time_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 28-day series as one row of arrays per labelled account, for sequence models."""
    filled = series.filled_series(daily_event_counts(spark, data_dir))
    return series.series_arrays(filled, GameData(spark, data_dir).labels())


def recent_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 28 most recent active days with their counts."""
    return series.recent_active_days(daily_event_counts(spark, data_dir))


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's activity trend over the 28 days before its last active day."""
    return series.activity_trend(GameData(spark, data_dir).named_events())


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events at gaps of over 30 minutes and flag sessions that end in tilt."""
    return sessions.play_sessions(GameData(spark, data_dir).events())


def signed_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's signed-in time from matched sign-in and leave events."""
    return sessions.signed_in_time(GameData(spark, data_dir).named_events())


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's action distribution."""
    return habits.action_mix(GameData(spark, data_dir).named_events())


def automation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bot signals per account: peak events per minute, peak daily hours and longest gap."""
    hourly_stats = habits.hourly_activity_stats(
        GameData(spark, data_dir).named_events()
    )
    return habits.automation_signals(hourly_stats)


def churn_feature_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the tilt, activity, frequency and recency features, one row per account."""
    data = GameData(spark, data_dir)
    out = out or new_folder(spark, "features")
    return store(
        churn_table.churn_features(data.events(), data.labels()),
        f"{out}/churn_features",
    )


def weekly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time account features as of each Monday, for backtesting."""
    data = GameData(spark, data_dir)
    return snapshots.weekly_snapshots(
        data.events(), snapshots.latest_arrival_date(data.log())
    )
