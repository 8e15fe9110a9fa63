"""Exposure to churn among an account's neighbours in the play graph."""

from pyspark.sql import DataFrame

from playtrace.names import ACCOUNT
from playtrace.sinks.workspace import materialize
from playtrace.social.links import PlayGraph
from playtrace.social.neighbours import NeighbourAggregator
from playtrace.sources.labels import churn_by_account


def churn_exposure(graph: PlayGraph, labels_df: DataFrame) -> DataFrame:
    """Return the `churn` label and churned neighbour count of each account that has neighbours.

    `churned_share` is the fraction of labelled neighbours that churned, or null if none is labelled.
    """
    aggregator = NeighbourAggregator(graph)
    labelled_df = aggregator.accounts.join(churn_by_account(labels_df), ACCOUNT, "left")
    counts_df = aggregator.with_sums(
        materialize(labelled_df),
        neighbour_count="1L",
        labelled_neighbours="nvl2(churn, 1L, 0L)",
        churned_neighbours="coalesce(churn, 0L)",
    )
    return counts_df.selectExpr(
        "*", "try_divide(churned_neighbours, labelled_neighbours) AS churned_share"
    )
