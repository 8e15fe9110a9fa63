"""Community detection on the play graph, with churn and tilt rates per community."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat,
    desc,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from playtrace.names import ACCOUNT
from playtrace.operators.keys import (
    broadcast_if_estimate_fits,
    key_join_condition,
    semi_join_keys,
)
from playtrace.rules import TILT, TiltRule
from playtrace.sinks.workspace import (
    IterationCheckpointer,
    Materializer,
    materialize,
    staged,
    steps,
)
from playtrace.social.links import PlayGraph
from playtrace.sources.labels import churn_by_account

MAX_STEPS = 400

# Vote weights are scaled to integers so that ties do not depend on summation order.
_WEIGHT_SCALE = 55_440


def communities(graph: PlayGraph) -> DataFrame:
    """Assign each account a `community` by weighted label propagation (Raghavan et al., 2007).

    Each account has one vote, split across its links and then across each link's other members.
    This keeps high-degree accounts and very large links from dominating the graph. Votes are
    aggregated per link with the same rule for every link size: each link proposes its top two
    labels as candidates, and an account switches if a candidate outvotes its current label.

    Once that converges, iteration continues with every vote that could affect the result, until no
    account's neighbours give another label more votes than its current one. To prevent oscillation,
    iterations alternate between allowing only upward and only downward moves in a random ordering
    of the labels.

    A stable account's label cannot change until a neighbour's does, so each iteration evaluates
    only active accounts (the `awake` column) and shuffles only the memberships of their links.
    """
    checkpointer = IterationCheckpointer()
    exact = False
    with staged(_build_voter_weights(graph)) as weights_df:
        (width,) = weights_df.selectExpr(
            "coalesce(max(octet_length(voter || link_id)), 0)"
        ).first()
        voters_df = weights_df.groupBy(col("voter").alias(ACCOUNT)).agg(
            expr("count(*) AS links"), expr("sum(size) AS seats")
        )
        labels = checkpointer.advance(
            voters_df.selectExpr(
                "*", f"xxhash64({ACCOUNT}) AS community", "true AS awake"
            )
        )
        size_estimate = _estimate_step_size(labels, width)
        for step in range(MAX_STEPS):
            with steps(weights_df.sparkSession) as materializer:
                memberships_df = _get_labelled_voters(weights_df, labels, size_estimate)
                votes_df = _count_all_votes(
                    memberships_df, graph.has_crowds, exact, materializer
                )
                changes_df = materializer(_select_label_changes(votes_df, step))
                labels = checkpointer.advance(
                    _update_labels(labels, changes_df, weights_df, size_estimate)
                )
            size_estimate = _estimate_step_size(labels, width)
            if size_estimate.accounts:
                continue
            if exact:
                return graph.accounts.join(labels, ACCOUNT, "left").selectExpr(
                    ACCOUNT, f"coalesce(community, xxhash64({ACCOUNT})) AS community"
                )
            labels, exact = labels.withColumn("awake", lit(True)), True
            size_estimate = _estimate_step_size(labels, width)
    raise RuntimeError(f"communities did not settle in {MAX_STEPS} steps")


def _build_voter_weights(graph: PlayGraph) -> DataFrame:
    """Compute the `weight` of each `voter` per link, merging small links with identical members."""
    link_counts_df = graph.memberships.groupBy(col(ACCOUNT).alias("voter")).count()
    weight_expr = f"greatest({_WEIGHT_SCALE} div (size - 1), 1) * greatest({_WEIGHT_SCALE} div count, 1)"
    weighted_df = graph.memberships.join(
        link_counts_df, key_join_condition(ACCOUNT, "voter")
    ).selectExpr(
        "voter",
        "link_id",
        "size",
        f"{weight_expr} AS weight",
        f"size > {graph.max_party_size} AS crowd",
    )
    small_links_df = (
        weighted_df.filter("NOT crowd")
        .groupBy("link_id")
        .agg(expr("sort_array(collect_list(struct(voter, weight))) AS members"))
        .groupBy("members")
        .agg(expr("min(link_id) AS link_id"), expr("count(*) AS meetings"))
        .selectExpr("link_id", "meetings", "size(members) AS size", "inline(members)")
        .selectExpr(
            "voter", "link_id", "size", "weight * meetings AS weight", "false AS crowd"
        )
    )
    return (
        small_links_df.union(weighted_df.filter("crowd"))
        if graph.has_crowds
        else small_links_df
    )


def _estimate_step_size(labels: DataFrame, width: int) -> Row:
    """Return upper bounds on the active `accounts`, their `links` and those links' members (`seats`)."""
    return labels.selectExpr(
        "count_if(awake) AS accounts",
        "coalesce(sum(links) FILTER (WHERE awake), 0) AS links",
        "coalesce(sum(seats) FILTER (WHERE awake), 0) AS seats",
        "count_if(NOT awake) = 0 AS everyone",
        f"{width} AS width",
    ).first()


def _filter_to_account_links(
    accounts_df: DataFrame, weights_df: DataFrame, size_estimate: Row
) -> DataFrame:
    """Filter the voter weights to links that contain any of the given active accounts."""
    voters_df = accounts_df.selectExpr(f"{ACCOUNT} AS voter")
    matched_df = semi_join_keys(
        weights_df,
        broadcast_if_estimate_fits(
            voters_df, size_estimate.accounts, size_estimate.width
        ),
        ["voter"],
    )
    links_df = broadcast_if_estimate_fits(
        matched_df.select("link_id").distinct(),
        size_estimate.links,
        size_estimate.width,
    )
    return semi_join_keys(weights_df, links_df, ["link_id"])


def _get_labelled_voters(
    weights_df: DataFrame, labels: DataFrame, size_estimate: Row
) -> DataFrame:
    """Return the weighted memberships of links with an active account, with each member's label."""
    if not size_estimate.everyone:
        active_links_df = _filter_to_account_links(
            labels.filter("awake"), weights_df, size_estimate
        )
        weights_df = broadcast_if_estimate_fits(
            active_links_df, size_estimate.seats, size_estimate.width
        )
    memberships_df = weights_df.join(labels, key_join_condition("voter", ACCOUNT))
    return memberships_df.select(
        ACCOUNT, "community", "awake", "link_id", "weight", "crowd"
    )


def _update_labels(
    labels: DataFrame, changes_df: DataFrame, weights_df: DataFrame, size_estimate: Row
) -> DataFrame:
    """Apply label changes, leaving only outvoted accounts and neighbours of relabelled ones active."""
    neighbours_df = _filter_to_account_links(
        changes_df.filter("moved IS NOT NULL"), weights_df, size_estimate
    )
    active_df = neighbours_df.selectExpr("voter", "NULL AS moved").union(changes_df)
    updates_df = active_df.groupBy("voter").agg(F.max("moved").alias("moved"))
    updates_df = broadcast_if_estimate_fits(
        updates_df, size_estimate.seats, size_estimate.width
    )
    return labels.join(updates_df, expr(f"{ACCOUNT} = voter"), "left").selectExpr(
        ACCOUNT,
        "links",
        "seats",
        "coalesce(moved, community) AS community",
        "voter IS NOT NULL AS awake",
    )


def _count_all_votes(
    memberships_df: DataFrame,
    has_large_links: bool,
    exact: bool,
    materializer: Materializer,
) -> DataFrame:
    """Count the votes that active accounts receive from both small and large links."""
    if not has_large_links:
        return _count_party_votes(memberships_df, exact)
    memberships_df = materializer(memberships_df)
    small_link_votes_df = _count_party_votes(memberships_df.filter("NOT crowd"), exact)
    large_links_df = memberships_df.filter("crowd")
    if exact:
        return _count_candidate_votes(large_links_df, small_link_votes_df, materializer)
    return small_link_votes_df.union(
        _count_neighbour_votes(
            large_links_df.filter("awake"), _rank_link_labels(large_links_df)
        )
    )


def _count_party_votes(memberships_df: DataFrame, exact: bool) -> DataFrame:
    """Count neighbour votes in small links with a single shuffle, covering all labels if `exact`."""
    votes = F.sum("weight").over(Window.partitionBy("link_id", "community"))
    tally = struct("votes", col("community").alias("label"))
    tallies = sort_array(
        collect_set(tally).over(Window.partitionBy("link_id")), asc=False
    )
    candidates = array_remove("tallies" if exact else F.slice("tallies", 1, 2), tally)
    current_label_tally = expr("struct(votes - weight AS votes, community AS label)")
    return (
        memberships_df.repartition("link_id")
        .withColumn("votes", votes)
        .withColumn("tallies", tallies)
        .filter("awake")
        .select(
            ACCOUNT, "community", inline(concat(candidates, array(current_label_tally)))
        )
        .filter("votes > 0")
        .select(ACCOUNT, "community", "label", "votes")
    )


def _rank_link_labels(memberships_df: DataFrame) -> DataFrame:
    """Sum the `votes` per `link` and `label`, and rank the labels within each link as `place`."""
    tallies_df = memberships_df.groupBy(
        col("link_id").alias("link"), col("community").alias("label")
    ).agg(F.sum("weight").alias("votes"))
    rank = row_number().over(
        Window.partitionBy("link").orderBy(desc("votes"), desc("label"))
    )
    return tallies_df.withColumn("place", rank)


def _count_neighbour_votes(
    memberships_df: DataFrame, tallies_df: DataFrame
) -> DataFrame:
    """Count each member's neighbour `votes` for its current label and the link's top two labels."""
    top_labels_df = tallies_df.filter("place <= 2")
    link_condition = key_join_condition("link_id", "link")
    current_votes_df = memberships_df.join(
        tallies_df, [link_condition, key_join_condition("community", "label")]
    )
    candidate_votes_df = memberships_df.join(top_labels_df, link_condition).filter(
        "label != community"
    )
    return current_votes_df.selectExpr(
        ACCOUNT, "community", "label", "votes - weight AS votes"
    ).union(candidate_votes_df.select(ACCOUNT, "community", "label", "votes"))


def _count_candidate_votes(
    memberships_df: DataFrame,
    small_link_votes_df: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Count neighbour votes exactly for every label that could beat an account's current one.

    A label outside a link's top two has at most the votes of the third-ranked label. It can
    therefore win only if its votes so far exceed the account's `lead`: the current label's votes
    minus the third-ranked votes of all its links. If `lead` is negative, any label could win, so
    all are counted. The counts in `small_link_votes_df` are already complete.
    """
    tallies_df = materializer(_rank_link_labels(memberships_df))
    memberships_df = memberships_df.filter("awake")
    total_votes = F.sum("votes").alias("votes")
    votes_df = _count_neighbour_votes(memberships_df, tallies_df).union(
        small_link_votes_df
    )
    partial_totals_df = materializer(
        votes_df.groupBy(ACCOUNT, "community", "label").agg(total_votes)
    )
    third_ranked_df = materializer(
        memberships_df.join(
            tallies_df.filter("place = 3"), key_join_condition("link_id", "link")
        ).select(ACCOUNT, "community", "link", "votes")
    )
    current_votes_df = partial_totals_df.filter("label = community").select(
        ACCOUNT, "votes"
    )
    signed_votes_df = current_votes_df.union(
        third_ranked_df.select(ACCOUNT, -col("votes"))
    )
    leads_df = materializer(
        signed_votes_df.groupBy(ACCOUNT).agg(F.sum("votes").alias("lead"))
    )
    candidates_df = partial_totals_df.join(leads_df, ACCOUNT).filter(
        "label != community AND lead >= 0 AND votes > lead"
    )
    account_links_df = third_ranked_df.drop("votes")
    lower_ranked_df = tallies_df.filter("place > 2")
    candidate_votes_df = account_links_df.join(
        candidates_df.select(ACCOUNT, "label"), ACCOUNT
    ).join(lower_ranked_df, ["link", "label"])
    unpruned_votes_df = account_links_df.join(
        leads_df.filter("lead < 0"), ACCOUNT, "left_semi"
    ).join(lower_ranked_df, "link")
    additional_votes_df = candidate_votes_df.unionByName(unpruned_votes_df).filter(
        "label != community"
    )
    return partial_totals_df.union(
        additional_votes_df.select(*partial_totals_df.columns)
    )


def _select_label_changes(votes_df: DataFrame, step: int) -> DataFrame:
    """Return the accounts whose current label is outvoted. Ties favour the current label.

    `moved` is the winning label if this iteration allows a move in that direction, otherwise null.
    """
    best_labels_df = (
        votes_df.groupBy(ACCOUNT, "community", "label")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(ACCOUNT, "community")
        .agg(expr("max(struct(votes, label = community, label)).label AS best"))
    )
    is_upward_move = f"xxhash64({step // 2}, best) > xxhash64({step // 2}, community)"
    return best_labels_df.filter("best != community").selectExpr(
        ACCOUNT, f"if(int({is_upward_move}) = {step % 2}, best, NULL) AS moved"
    )


def community_health(
    members_df: DataFrame, tilt_df: DataFrame, labels: DataFrame, rule: TiltRule = TILT
) -> DataFrame:
    """Return each account with its community's id (the smallest account id), size and rates.

    `churn_rate` is the fraction of labelled members that churned (null if none is labelled), and
    `tilt_rate` is the fraction of members that ever tilted.
    """
    has_tilted = " OR ".join(f"`{column}` > 0" for column in rule.columns)
    rates_df = materialize(
        members_df.join(tilt_df, ACCOUNT, "left")
        .join(churn_by_account(labels), ACCOUNT, "left")
        .groupBy("community")
        .agg(
            F.min(ACCOUNT).alias("community_id"),
            expr("count(*) AS community_size"),
            expr("count(churn) AS labelled_accounts"),
            expr("avg(churn) AS churn_rate"),
            expr(f"count_if({has_tilted}) / count(*) AS tilt_rate"),
        )
    )
    return members_df.join(rates_df, "community").drop("community")
