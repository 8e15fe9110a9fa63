"""Reachability in the play graph: connected components and distance to the nearest churner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playtrace.names import ACCOUNT
from playtrace.operators.components import connected_components
from playtrace.operators.keys import key_join_condition, semi_join_keys, anti_join_keys
from playtrace.sinks.parquet import store
from playtrace.sinks.workspace import materialize, new_folder, staged, steps
from playtrace.social.links import PlayGraph


def find_connected_components(graph: PlayGraph) -> DataFrame:
    """Return each account with its connected component's id (the smallest account id) and size."""
    # A star around each link's smallest account connects the link with only one edge per member.
    anchors_df = graph.members.groupBy(col("link_id").alias("link")).agg(
        F.min(ACCOUNT).alias("anchor"), count("*").alias("size")
    )
    member_anchors_df = graph.members.join(
        anchors_df.filter("size > 1"), key_join_condition("link_id", "link")
    )
    edges_df = (
        member_anchors_df.select(ACCOUNT, "anchor")
        .toDF("one", "other")
        .filter("one != other")
    )
    with steps(edges_df.sparkSession) as materializer:
        roots_df = connected_components(edges_df, materializer).withColumnRenamed(
            "node", ACCOUNT
        )
        assignments_df = materialize(
            graph.accounts.join(roots_df, ACCOUNT, "left").selectExpr(
                ACCOUNT, f"coalesce(leader, {ACCOUNT}) AS root"
            )
        )
    components_df = assignments_df.groupBy("root").agg(
        F.min(ACCOUNT).alias("group_id"), count("*").alias("group_size")
    )
    return assignments_df.join(materialize(components_df), "root").drop("root")


def find_nearest_sources(graph: PlayGraph, sources_df: DataFrame) -> DataFrame:
    """Find each account's `nearest` source and its distance in `hops`; ties go to the smaller id.

    Runs a multi-source breadth-first search. The frontier expands through links, so a link costs
    one row per member regardless of its size. Unreachable accounts get nulls.
    """
    members_df = graph.members
    seeds_df = semi_join_keys(graph.accounts, sources_df, [ACCOUNT])
    folder = new_folder(members_df.sparkSession, "waves")
    frontier_df = store(
        seeds_df.selectExpr(ACCOUNT, "0 AS hops", f"{ACCOUNT} AS nearest"),
        f"{folder}/0",
    )
    visited_df, hops = frontier_df, 0
    nearest_agg = F.min("nearest").alias("nearest")
    while not frontier_df.isEmpty():
        hops += 1
        frontier_links_df = (
            members_df.join(frontier_df, ACCOUNT)
            .groupBy(col("link_id").alias("via"))
            .agg(nearest_agg)
        )
        # Materialize for accurate size statistics, so a small frontier does not shuffle all memberships.
        with staged(frontier_links_df) as links_df:
            reached_df = (
                members_df.join(links_df, key_join_condition("link_id", "via"))
                .groupBy(ACCOUNT)
                .agg(lit(hops).alias("hops"), nearest_agg)
            )
            unvisited_df = anti_join_keys(reached_df, visited_df, [ACCOUNT])
            previous_frontier_df, frontier_df = frontier_df, store(
                unvisited_df, f"{folder}/{hops}"
            )
        # Two frontiers suffice: a neighbour can only be in the previous, current or next frontier.
        visited_df = previous_frontier_df.union(frontier_df)
    distances_df = members_df.sparkSession.read.schema(frontier_df.schema).parquet(
        folder, recursiveFileLookup=True
    )
    return graph.accounts.join(distances_df, ACCOUNT, "left")
