"""Queries that run the game-wide reports on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from playtrace.analysis import (
    audience,
    churn,
    leaves,
    newcomers,
    patches,
    presence,
    sequences,
    tilt,
    triggers,
    views,
)
from playtrace.features.churn_table import churn_features
from playtrace.features.series import daily_counts, filled_series
from playtrace.features.tilt import tilt_counts
from playtrace.operators.decode import filter_timeline_events
from playtrace.sinks.parquet import store
from playtrace.sinks.workspace import new_folder
from playtrace.sources.game_data import GameData


def query_event_views(
    spark: SparkSession, data_dir: str, query: str = views.ACTIONS_BY_CHURN
) -> DataFrame:
    """Run SQL against `full_data` and `labels`; defaults to action counts by churn label."""
    data = GameData(spark, data_dir)
    views.register_views(data.decoder.consolidate(data.log()), data.labels())
    return spark.sql(query)


def tilt_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tilt counts across window sizes from one second to five minutes."""
    return tilt.window_sensitivity(GameData(spark, data_dir).events())


def daily_tilt_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the game-wide daily share of leaves classified as tilted."""
    return tilt.daily_trend(GameData(spark, data_dir).events())


def weekly_top_tilters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the most tilted leaves each week, for player support."""
    return tilt.top_tilters(GameData(spark, data_dir).events())


def tilt_rate_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave rate within the tilt window, by trigger kind and churn label."""
    data = GameData(spark, data_dir)
    return triggers.leave_rate_by_trigger(data.events(), data.labels())


def patch_tilt_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leave rates following trigger events before and after each game patch."""
    data = GameData(spark, data_dir)
    return patches.tilt_effect(data.events(), data.table("game_patches"))


def quick_leave_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave rate within the tilt window by action and result, to find candidate triggers."""
    return triggers.leave_rate_by_action(GameData(spark, data_dir).events())


def tilt_by_losing_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave rate within the tilt window, by number of consecutive duel losses."""
    return triggers.leave_rate_by_losing_streak(GameData(spark, data_dir).events())


def approx_leave_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from a trigger to the next leave, to validate the tilt window."""
    return triggers.leave_delay_quantiles(GameData(spark, data_dir).events())


def last_action_before_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's last action before each leave and the delay between the two."""
    return leaves.last_action_per_leave(GameData(spark, data_dir).events())


def return_after_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to the next sign-in after tilted and non-tilted leaves."""
    return leaves.time_to_return(GameData(spark, data_dir).events())


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action transition counts and probabilities across all accounts."""
    return sequences.transitions(GameData(spark, data_dir).named_events())


def patterns_before_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-action sequences that precede a leave, with their leave rates."""
    return sequences.runs_before_leave(GameData(spark, data_dir).named_events())


def leave_chance_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of leaving within one to ten steps of each action."""
    return sequences.leave_chances(GameData(spark, data_dir).named_events())


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, weekly and 28-day active accounts and new accounts."""
    return audience.active_accounts(GameData(spark, data_dir).named_events())


def approx_active_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one HyperLogLog sketch per date and estimate active accounts from the stored sketches."""
    sketches = audience.daily_sketches(GameData(spark, data_dir).named_events())
    out = out or new_folder(spark, "audience")
    return audience.estimate_active_accounts(store(sketches, f"{out}/daily_sketches"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each account's first active week."""
    return audience.cohort_retention(GameData(spark, data_dir).named_events())


def first_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of new accounts that return within a week, by first-day action."""
    return newcomers.first_day_retention(GameData(spark, data_dir).named_events())


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed accounts per week."""
    return presence.weekly_lifecycle(GameData(spark, data_dir).named_events())


def concurrent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and mean concurrent accounts per hour."""
    return presence.concurrent_accounts(GameData(spark, data_dir).named_events())


def action_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct accounts by action and result, with subtotals and a grand total."""
    return audience.action_code_totals(GameData(spark, data_dir).events())


def tilt_churn_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between ever having tilted and churn for each trigger kind."""
    data = GameData(spark, data_dir)
    return churn.tilt_association(tilt_counts(data.events()), data.labels())


def adjusted_tilt_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn risk ratios of tilted versus non-tilted accounts, adjusted for active days."""
    data = GameData(spark, data_dir)
    return churn.adjusted_risk(churn_features(data.events(), data.labels()))


def series_profile_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 28-day time series for churned and retained accounts."""
    data = GameData(spark, data_dir)
    series = filled_series(daily_counts(filter_timeline_events(data.events())))
    return churn.series_profile(series, data.labels())


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for tilted and non-tilted accounts, allowing for censored labels."""
    data = GameData(spark, data_dir)
    return churn.estimate_survival_curves(tilt_counts(data.events()), data.labels())


def feature_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn feature's mean by churn label and its correlation with churn."""
    data = GameData(spark, data_dir)
    return churn.feature_correlations(churn_features(data.events(), data.labels()))
