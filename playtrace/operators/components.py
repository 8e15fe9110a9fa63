"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, min_by, xxhash64

from playtrace.operators.keys import key_join_condition
from playtrace.sinks.workspace import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each `node` in the edges (`one`, `other`) with the `leader` of its component.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node merges into the node
    with the smallest hash within two hops. A hub and its neighbours contract in one iteration, and
    even a long path needs only a logarithmic number of iterations.
    """
    edges = materialize(edges.distinct())
    mappings = []
    while not mappings or not edges.isEmpty():
        leaders = materialize(_elect_local_leaders(edges, seed=len(mappings)))
        mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = mapping.join(
            roots.toDF("merged", "root"), key_join_condition("leader", "merged"), "left"
        )
        roots = roots.selectExpr("node", "coalesce(root, leader) AS leader")
    return roots


def _elect_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(4, one, one, one, other, other, one, other, other) AS (node, seen)"
    )
    leader_agg = min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    one_hop = adjacency.toDF("via", "leader").groupBy("via").agg(leader_agg)
    return (
        adjacency.join(one_hop, key_join_condition("seen", "via"))
        .groupBy("node")
        .agg(leader_agg)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map edge endpoints to their leaders, then drop self-loops and duplicate edges."""
    return (
        edges.join(leaders.toDF("one", "one_leader"), "one")
        .join(leaders.toDF("other", "other_leader"), "other")
        .filter("one_leader != other_leader")
        .select(
            least("one_leader", "other_leader").alias("one"),
            greatest("one_leader", "other_leader").alias("other"),
        )
        .distinct()
    )
