"""Outlier detection for accounts that may be bots or shared logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from playtrace.features.habits import action_mix, hourly_activity_stats
from playtrace.functions.reshape import stack_columns
from playtrace.names import ACCOUNT, ACTION
from playtrace.operators.keys import key_join_condition
from playtrace.sinks.workspace import materialize

# Pseudo-count for smoothing an account's action mix toward the global mix, so that accounts with
# few events do not look like outliers.
_PRIOR_EVENTS = 50

# Lower bound on a signal's log-scale spread, in case most accounts share the same value.
_MIN_SPREAD = 0.1

# The z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816


def score_outlier_accounts(events: DataFrame) -> DataFrame:
    """Return each account's signals, `unusual_score`, and largest contributor (`top_signal`).

    Each signal is converted to a robust z-score, so outliers do not inflate the scale, and clipped
    at 0. The score is the L2 norm of these z-scores. It is 0 if no signal exceeds its median;
    scores of about 5 or more are worth investigating.
    """
    activity_stats = (
        hourly_activity_stats(events)
        .groupBy(ACCOUNT, "date")
        .agg(
            expr("sum(event_count) AS events"),
            expr("max(minute_events) AS minute_events"),
            expr("bit_or(shiftleft(1L, hour_of_day)) AS hours"),
        )
        .groupBy(ACCOUNT)
        .agg(
            expr("avg(events) AS events_per_day"),
            expr("double(max(minute_events)) AS peak_minute_events"),
            expr("double(max(bit_count(hours))) AS peak_day_hours"),
            expr("double(bit_count(bit_or(hours))) AS clock_hours"),
        )
    )
    signals = materialize(
        _mix_divergence(events).join(activity_stats, ACCOUNT, "left").fillna(0)
    )
    names = signals.drop(ACCOUNT).columns

    percentiles_df = (
        signals.select(
            stack_columns({name: log1p(name) for name in names}, "signal", "value")
        )
        .groupBy("signal")
        .agg(percentile_approx("value", [0.5, 0.9]))
    )
    percentiles = dict(percentiles_df.collect())
    z_scores = {}
    for name in names:
        median, p90 = percentiles.get(name, (0, 0))
        spread = max((p90 - median) / _NORMAL_P90, _MIN_SPREAD)
        z_scores[name] = greatest((log1p(name) - median) / spread, lit(0))
    structs = (
        struct(z.alias("z"), lit(name).alias("name")) for name, z in z_scores.items()
    )
    top_signal = greatest(*structs)
    return signals.select(
        ACCOUNT,
        sqrt(sum(z * z for z in z_scores.values())).alias("unusual_score"),
        when(top_signal["z"] > 0, top_signal["name"]).alias("top_signal"),
        *names,
    )


def _mix_divergence(events: DataFrame) -> DataFrame:
    """Compute the smoothed chi-square divergence of each account's action mix from the mean mix."""
    mix = materialize(action_mix(events).drop("position"))
    account_count = mix.agg(F.sum("share")).scalar()
    baseline = mix.groupBy(col(ACTION).alias("action")).agg(
        F.sum("share").alias("weight")
    )
    baseline = baseline.select(
        "action", (col("weight") / account_count).alias("usual_share")
    )
    shrinkage_factor = f"sum(event_count) / (sum(event_count) + {_PRIOR_EVENTS})"
    chi_square = "greatest(sum(share * share / usual_share) - 1, 0)"
    return (
        mix.join(baseline, key_join_condition(ACTION, "action"))
        .groupBy(ACCOUNT)
        .agg(expr(f"pow({shrinkage_factor}, 2) * {chi_square} AS mix_divergence"))
    )
