"""Leave rates after a lost duel, by win probability and by the number of teammates who leave."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from playtrace.features.tilt import follow_rate_aggs, with_followed
from playtrace.names import ACCOUNT, BAD_RESULT, SOLO_DUEL, TEAM_DUEL
from playtrace.operators.decode import filter_timeline_events
from playtrace.rules import OUTCOME, TILT, EventKind, TiltRule, matches_any


def get_duel_losses(
    events_df: DataFrame, action: str, rule: TiltRule = TILT
) -> DataFrame:
    """Return one row per link and `loser` for a duel type, with `followed` set if they left right after.

    Losses without a valid timestamp are excluded.
    """
    defeat = EventKind("defeat", action, BAD_RESULT)
    leave = EventKind(OUTCOME, rule.outcome)
    timeline_df = filter_timeline_events(
        events_df.filter(matches_any([defeat, leave]))
    ).select(
        ACCOUNT,
        "micros",
        when(defeat.matches(), col("link_id")).alias("link_id"),
        rule.is_outcome().alias("leaves"),
    )
    return (
        with_followed(timeline_df.distinct(), col("leaves"), rule)
        .filter("link_id IS NOT NULL")
        .groupBy("link_id", col(ACCOUNT).alias("loser"))
        .agg(bool_or("followed").alias("followed"))
    )


def leave_rate_by_odds(
    events_df: DataFrame,
    scored_duels_df: DataFrame,
    rule: TiltRule = TILT,
    num_bins: int = 5,
) -> DataFrame:
    """Compute how often solo duel losers leave immediately, grouped by their win probability.

    `scored_duels_df` comes from `with_loser_win_probability`. Probability bins have equal width.
    """
    return (
        get_duel_losses(events_df, SOLO_DUEL, rule)
        .join(scored_duels_df, ["link_id", "loser"])
        .groupBy(expr(f"least(floor({num_bins} * chance), {num_bins - 1}) AS band"))
        .agg(*follow_rate_aggs("duel_count"))
        .selectExpr(
            f"band / {num_bins} AS chance_from",
            f"(band + 1) / {num_bins} AS chance_to",
            "* EXCEPT (band)",
        )
    )


def leave_rate_by_teammates(events_df: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Compute how often team duel losers leave immediately, grouped by how many teammates leave.

    Each team is aggregated to two counts, then unpivoted into rows for players who left and stayed.
    """
    teams_df = (
        get_duel_losses(events_df, TEAM_DUEL, rule)
        .groupBy("link_id")
        .agg(count("*").alias("losers"), count_if("followed").alias("leavers"))
    )
    unpivoted_df = teams_df.selectExpr(
        "losers - 1 AS teammates",
        "stack(2, leavers - 1, leavers, leavers, leavers, losers - leavers, 0L)"
        " AS (teammates_leaving, players, followed)",
    )
    return (
        unpivoted_df.filter("players > 0")
        .groupBy("teammates", "teammates_leaving")
        .agg(
            F.sum("players").alias("defeat_count"),
            F.sum("followed").alias("followed_count"),
        )
        .withColumn("leave_rate", col("followed_count") / col("defeat_count"))
    )
