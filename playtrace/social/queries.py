"""Player graph jobs, run with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtrace.concurrency import run_concurrently
from playtrace.features.tilt import tilt_counts
from playtrace.sinks.workspace import materialize
from playtrace.social.communities import communities, community_health
from playtrace.social.defeats import leave_rate_by_odds, leave_rate_by_teammates
from playtrace.social.duels import (
    extract_duels,
    fit_bradley_terry,
    with_loser_win_probability,
)
from playtrace.social.exposure import churn_exposure
from playtrace.social.groups import find_connected_components, find_nearest_sources
from playtrace.social.influence import page_rank
from playtrace.social.links import PlayGraph
from playtrace.sources.game_data import GameData
from playtrace.sources.labels import churn_by_account


def play_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared duels, bands and swaps."""
    return find_connected_components(PlayGraph(GameData(spark, data_dir).log()))


def hops_to_churner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's shortest-path distance to the nearest churned account."""
    data = GameData(spark, data_dir)
    churners = churn_by_account(data.labels()).filter("churn = 1")
    distances = find_nearest_sources(PlayGraph(data.log()), churners)
    return distances.withColumnRenamed("nearest", "nearest_churner")


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the player graph."""
    return page_rank(PlayGraph(GameData(spark, data_dir).log()))


def duel_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each duellist's Bradley-Terry strength, to separate expected losses from upsets."""
    return fit_bradley_terry(extract_duels(GameData(spark, data_dir).events()))


def play_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each account's community and add that community's churn rate and tilt rate."""
    data = GameData(spark, data_dir)
    members, tilt = run_concurrently(
        spark,
        lambda: communities(PlayGraph(data.log())),
        lambda: materialize(tilt_counts(data.events())),
    )
    return community_health(members, tilt, data.labels())


def neighbour_churn_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's number of churned neighbours along with its own churn label."""
    data = GameData(spark, data_dir)
    return churn_exposure(PlayGraph(data.log()), data.labels())


def upset_tilt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the immediate leave rate after solo duel losses, by the loser's win probability."""
    events = GameData(spark, data_dir).events()
    return leave_rate_by_odds(
        events, with_loser_win_probability(materialize(extract_duels(events)))
    )


def team_tilt_contagion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the immediate leave rate after a team duel loss varies with teammates leaving."""
    return leave_rate_by_teammates(GameData(spark, data_dir).events())
