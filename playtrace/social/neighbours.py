"""Exact sums over each account's distinct neighbours, without expanding large links into pairs.

Values propagate along weighted edges. Members of a small link are connected directly. Large links
take three stages: accounts to pools (intermediate aggregation nodes), pools to circles (sets of
accounts that belong to the same large links), and circles back to accounts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, concat, expr, lit, sort_array, when

from playtrace.names import ACCOUNT
from playtrace.operators.keys import key_join_condition, anti_join_keys
from playtrace.sinks.workspace import materialize
from playtrace.social.links import PlayGraph

MAX_ORDINARY_CROWDS = 7


class NeighbourAggregator:
    """Sums values over neighbours, counting each neighbour once even if several links are shared."""

    def __init__(self, graph: PlayGraph) -> None:
        self.accounts = graph.memberships.select(ACCOUNT).distinct()
        pairs_df = graph.party_pairs.select("source", "target").distinct()
        self_loops_df = self.accounts.select(ACCOUNT, ACCOUNT)
        if not graph.has_crowds:
            self._legs = [
                _materialize_edges(
                    _build_edges(self_loops_df, weight=0), _build_edges(pairs_df)
                )
            ]
            return
        adjacency = _LargeLinkAdjacency(graph.crowd_memberships)
        self._legs = [
            _materialize_edges(
                _build_edges(self_loops_df, weight=0),
                _build_edges(adjacency.strangers(materialize(pairs_df))),
                _build_edges(adjacency.feeds, to_pool=True),
                # Pool sums include the member's own value, so subtract it.
                _build_edges(adjacency.members.select(ACCOUNT, ACCOUNT), weight=-1),
            ),
            _materialize_edges(
                _build_edges(self_loops_df),
                _build_edges(adjacency.draws, from_pool=True, to_pool=True),
            ),
            _materialize_edges(
                _build_edges(self_loops_df),
                _build_edges(
                    adjacency.members.select("circle", ACCOUNT), from_pool=True
                ),
            ),
        ]

    def with_sums(self, state_df: DataFrame, **values: str) -> DataFrame:
        """Add the neighbour sum of each SQL expression in `values` to `state_df` (one row per account).

        Existing columns are passed through self-loop edges, so `state_df` is read only once.
        """
        passthrough_cols = [
            column for column in state_df.columns if column not in (ACCOUNT, *values)
        ]
        agg_exprs = [
            *(
                expr(f"max(if(source = target, {name}, NULL)) AS {name}")
                for name in passthrough_cols
            ),
            *(expr(f"sum(weight * {name}) AS {name}") for name in values),
        ]
        message_exprs = (f"{value} AS {name}" for name, value in values.items())
        messages_df = state_df.selectExpr(
            ACCOUNT, "false AS is_pool", *passthrough_cols, *message_exprs
        )
        for edges_df in self._legs:
            messages_df = (
                messages_df.join(
                    edges_df,
                    [
                        key_join_condition(ACCOUNT, "source"),
                        key_join_condition("is_pool", "from_pool"),
                    ],
                )
                .groupBy(col("target").alias(ACCOUNT), col("to_pool").alias("is_pool"))
                .agg(*agg_exprs)
            )
        return messages_df.drop("is_pool")


class _LargeLinkAdjacency:
    """A compact representation of which accounts are adjacent through large links.

    Accounts that belong to exactly the same large links form a `circle` and have the same neighbours
    through them. `feeds` holds the edges from accounts to pools, and `draws` the edges from pools
    to circles, weighted so that every neighbour is counted once.

    Regular accounts are handled by inclusion-exclusion: each non-empty subset of their large links
    has a pool, and even-sized subsets have negative weight. This generates no account pairs.

    A `busy` account has too many subsets to enumerate. When either side is busy, a circle instead
    aggregates over its largest link (its `hub`), then adds each circle reached only by its other links.
    """

    def __init__(self, memberships_df: DataFrame) -> None:
        # Fingerprint each set of links with two sums of 64-bit hashes to avoid collecting it.
        hash_exprs = [
            f"sum(cast(xxhash64({seed}, link_id) AS decimal(28)))" for seed in (1, 2)
        ]
        self.members = materialize(
            memberships_df.groupBy(ACCOUNT).agg(
                expr(f"concat_ws('/', {', '.join(hash_exprs)}) AS circle"),
                expr("max(struct(size, link_id)).link_id AS hub"),
                expr(f"count(*) > {MAX_ORDINARY_CROWDS} AS busy"),
            )
        )
        account_links_df = memberships_df.join(self.members, ACCOUNT)
        circle_links_df = materialize(
            account_links_df.select("link_id", "circle", "hub", "busy").distinct()
        )
        self._in_hub = circle_links_df.selectExpr("link_id AS hub", "circle AS other")
        self._beyond_hub = materialize(self._circles_beyond_hub(circle_links_df))
        sorted_link_ids = sort_array(collect_list("link_id")).alias("crowds")
        self._ordinary = materialize(
            circle_links_df.filter("NOT busy").groupBy("circle").agg(sorted_link_ids)
        )

        subsets_df = _subset_pools(self._ordinary)
        self.feeds = (
            account_links_df.select(ACCOUNT, _crowd_pool_id(lit(True)))
            .union(
                account_links_df.filter("busy").select(
                    ACCOUNT, _crowd_pool_id(lit(False))
                )
            )
            .union(self.members.select(ACCOUNT, "circle"))
            .union(self.members.join(subsets_df, "circle").select(ACCOUNT, "pool"))
        )
        hub_edges_df = circle_links_df.filter("link_id = hub").select(
            _crowd_pool_id(col("busy")), "circle"
        )
        unit_weight_edges_df = hub_edges_df.union(
            self._beyond_hub.select("other", "circle")
        )
        self.draws = subsets_df.union(unit_weight_edges_df.withColumn("weight", lit(1)))

    def strangers(self, pairs_df: DataFrame) -> DataFrame:
        """Return the (`source`, `target`) pairs that do not share a large link."""
        members_df = self.members.join(self._ordinary, "circle", "left")
        targets_df = members_df.withColumnRenamed(ACCOUNT, "target")
        sources_df = members_df.selectExpr(
            f"{ACCOUNT} AS source", "circle AS other", "crowds AS theirs"
        )
        joined_df = pairs_df.join(targets_df, "target", "left").join(
            sources_df, "source", "left"
        )
        disjoint_df = joined_df.filter("arrays_overlap(crowds, theirs) IS NOT TRUE")
        disjoint_df = anti_join_keys(disjoint_df, self._in_hub, ["hub", "other"])
        return anti_join_keys(
            disjoint_df, self._beyond_hub, ["circle", "other"]
        ).select("source", "target")

    def _circles_beyond_hub(self, circle_links_df: DataFrame) -> DataFrame:
        """Pair each `circle` with every adjacent `other` circle outside its hub, where either is busy.

        The circles that a link adds are computed once per hub and reused by all circles in both, so
        no pairs are generated for circles that already share the hub.
        """
        non_hub_links_df = circle_links_df.filter("link_id != hub")
        busy_join_key = "explode(if(busy, array(true, false), array(true))) AS busy"
        other_circles_df = circle_links_df.selectExpr(
            "link_id", "circle AS other", busy_join_key
        )
        candidates_df = (
            non_hub_links_df.select("hub", "link_id", "busy")
            .distinct()
            .join(other_circles_df, ["link_id", "busy"])
        )
        outside_hub_df = anti_join_keys(candidates_df, self._in_hub, ["hub", "other"])
        return (
            non_hub_links_df.join(outside_hub_df, ["hub", "link_id", "busy"])
            .select("circle", "other")
            .distinct()
        )


def _subset_pools(circles_df: DataFrame) -> DataFrame:
    subset_expr = (
        "filter(crowds, (crowd, place) -> bit_get(choice, place) = 1) AS chosen"
    )
    return (
        circles_df.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(crowds)) - 1)) AS choice"
        )
        .selectExpr("circle", subset_expr)
        .selectExpr(
            "to_json(chosen) AS pool", "circle", "size(chosen) % 2 * 2 - 1 AS weight"
        )
    )


def _crowd_pool_id(include_all_members: Column) -> Column:
    """Build a unique pool id for either all members of a large link or only its busy members."""
    return concat(when(include_all_members, "all of ").otherwise("busy in "), "link_id")


def _build_edges(
    endpoints_df: DataFrame,
    weight: int = 1,
    from_pool: bool = False,
    to_pool: bool = False,
) -> DataFrame:
    """Build edges from the first column to the second. An optional third column overrides `weight`."""
    weighted_df = (
        endpoints_df
        if len(endpoints_df.columns) == 3
        else endpoints_df.withColumn("weight", lit(weight))
    )
    return weighted_df.toDF("source", "target", "weight").withColumns(
        {"from_pool": lit(from_pool), "to_pool": lit(to_pool)}
    )


def _materialize_edges(*edge_dfs: DataFrame) -> DataFrame:
    return materialize(reduce(DataFrame.union, edge_dfs))
