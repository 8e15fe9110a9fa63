"""Leave rates and delays following trigger events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    when,
)

from playtrace.features.tilt import (
    follow_rate_aggs,
    distinct_role_timestamps,
    with_followed,
)
from playtrace.names import ACCOUNT, ACTION, BAD_RESULT, SOLO_DUEL, TEAM_DUEL
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.timeline import with_running_totals
from playtrace.operators.totals import Total
from playtrace.rules import OUTCOME, TILT, TiltRule
from playtrace.sinks.workspace import materialize
from playtrace.sources.labels import churn_by_account

PERCENTILES = (10, 25, 50, 75, 90, 99)


def leave_rate_by_trigger(
    events: DataFrame, labels: DataFrame, rule: TiltRule = TILT
) -> DataFrame:
    """Compute the share of triggers followed by a leave, by trigger kind and churn label."""
    is_outcome = col("kind") == OUTCOME
    per_account = (
        with_followed(distinct_role_timestamps(events, rule.roles), is_outcome, rule)
        .filter(~is_outcome)
        .groupBy(ACCOUNT, "kind")
        .agg(expr("count(*) AS triggers"), expr("count_if(followed) AS followed"))
    )
    return (
        per_account.join(churn_by_account(labels), ACCOUNT, "left")
        .groupBy("kind", "churn")
        .agg(
            expr("sum(triggers) AS trigger_count"),
            expr("sum(followed) AS followed_count"),
            expr("sum(followed) / sum(triggers) AS leave_rate"),
        )
    )


def leave_rate_by_action(events: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Compute the leave rate per action and result code, and its `lift` over the overall rate."""
    occurrences = (
        filter_timeline_events(events)
        .select(ACCOUNT, "micros", ACTION, "code")
        .distinct()
    )
    rates = materialize(
        with_followed(occurrences, rule.is_outcome(), rule)
        .filter(~rule.is_outcome())
        .groupBy(ACTION, "code")
        .agg(*follow_rate_aggs("occurrence_count"))
    )
    overall_rate = rates.agg(
        expr("sum(followed_count) / sum(occurrence_count)")
    ).scalar()
    return rates.withColumn("lift", try_divide("leave_rate", overall_rate))


def leave_rate_by_losing_streak(events: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Compute the leave rate after a duel, by losing streak length as of that duel."""
    is_duel = col(ACTION).isin(SOLO_DUEL, TEAM_DUEL)
    timeline = (
        filter_timeline_events(events.filter(is_duel | rule.is_outcome()))
        .groupBy(ACCOUNT, "micros")
        .agg(
            bool_or(rule.is_outcome()).alias("leaves"),
            bool_or(when(is_duel, expr(f"code <=> {BAD_RESULT}"))).alias("lost"),
        )
    )
    duels = materialize(
        with_followed(timeline, col("leaves"), rule).filter("lost IS NOT NULL")
    )
    # Streak length is the cumulative loss count minus its value at the most recent non-loss.
    with_losses = with_running_totals(
        duels, [Total("losses", F.sum, expr("bigint(lost)"))]
    )
    with_baseline = with_running_totals(
        with_losses, [Total("settled", F.max, expr("if(lost, 0, losses)"))]
    )
    return with_baseline.groupBy(expr("losses - settled AS streak")).agg(
        *follow_rate_aggs("duel_count")
    )


def leave_delay_quantiles(
    events: DataFrame,
    rule: TiltRule = TILT,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the delay from a trigger to the account's next leave, with no cutoff.

    Each percentile is an observed delay with a relative rank error of at most `rank_error`.
    """
    is_outcome = col("kind") == OUTCOME
    next_leave = Total("next_leave", F.min, when(is_outcome, col("micros")))
    delays = (
        with_running_totals(
            distinct_role_timestamps(events, rule.roles), [next_leave], from_end=True
        )
        .filter(~is_outcome & isnotnull("next_leave"))
        .selectExpr("kind", "next_leave - micros AS delay")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = delays.groupBy("kind").agg(
        count("*").alias("delay_count"),
        percentile_approx("delay", probabilities, int(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return summary.select(
        "kind", "delay_count", exploded.alias("percentile", "delay_micros")
    ).select("kind", "percentile", "delay_count", "delay_micros")
