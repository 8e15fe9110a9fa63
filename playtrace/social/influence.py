"""PageRank over the play graph, to identify the accounts whose churn would have the most impact."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from playtrace.names import ACCOUNT
from playtrace.sinks.workspace import IterationCheckpointer
from playtrace.social.links import PlayGraph
from playtrace.social.neighbours import NeighbourAggregator

MAX_STEPS = 300
STEPS_PER_CHECK = 4


def page_rank(
    graph: PlayGraph, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Compute `neighbour_count` and PageRank `influence` for every account that has neighbours.

    Influence sums to 1, and each value has a relative error of at most `tolerance`. Because the
    graph is undirected, every step can be over-relaxed by a fixed factor (second-order Richardson
    iteration), which needs about a third of the steps of plain power iteration.
    """
    aggregator = NeighbourAggregator(graph)
    degrees_df = aggregator.with_sums(aggregator.accounts, degree="1L")
    checkpointer = IterationCheckpointer()
    state_df = checkpointer.advance(
        degrees_df.selectExpr("*", "1D AS rank", "1D AS previous")
    )
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))

    def update_ranks(state_df: DataFrame) -> DataFrame:
        return aggregator.with_sums(
            state_df.drop("implied"), inflow="rank / degree"
        ).selectExpr(
            ACCOUNT,
            "degree",
            f"{1 - damping}D + {damping}D * inflow AS implied",
            f"previous + {relaxation_factor}D * (implied - previous) AS rank",
            "rank AS previous",
        )

    for _ in range(0, MAX_STEPS, STEPS_PER_CHECK):
        for _ in range(STEPS_PER_CHECK):
            state_df = update_ranks(state_df)
        state_df = checkpointer.advance(state_df)
        account_count, converged = state_df.agg(
            count("*"), _has_converged(damping, tolerance)
        ).first()
        if converged or not account_count:
            return state_df.selectExpr(
                ACCOUNT,
                "degree AS neighbour_count",
                f"implied / {account_count} AS influence",
            )
    raise RuntimeError(f"PageRank did not converge in {MAX_STEPS} steps")


def _has_converged(damping: float, tolerance: float) -> Column:
    """Check whether the residuals guarantee that every rank (scaled to mean 1) is within tolerance.

    Residuals of at most `(1 - damping) * (a + b * degree)` bound the error by `a * rank + b * degree`.
    Each term gets half of the tolerance. The second term avoids holding high-degree accounts to a
    fixed absolute precision regardless of how large their rank is.
    """
    residual = f"abs(implied - previous) / {1 - damping}D"
    max_excess_per_neighbour = f"max(({residual} - {tolerance / 2}D) / degree)"
    return expr(
        f"{max_excess_per_neighbour} <= {tolerance / 2}D * min(implied / degree)"
    )
