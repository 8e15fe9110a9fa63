"""Bradley-Terry strength ratings from solo duel results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
)

from playtrace.names import ACCOUNT, ACTION, BAD_RESULT, GOOD_RESULT, SOLO_DUEL
from playtrace.operators.decode import filter_has_account
from playtrace.sinks.workspace import IterationCheckpointer, materialize

MAX_STEPS = 500

# Simultaneous updates would make the ratings of frequent opponents oscillate indefinitely. Momentum
# damps this and speeds up convergence for groups whose ratings have to shift together.
_MOMENTUM = 0.3
_MAX_STEP = 1


def filter_duel_results(events_df: DataFrame) -> DataFrame:
    """Return the events in which an account reports winning or losing a linked solo duel."""
    has_result = expr(f"link_id IS NOT NULL AND code IN ({GOOD_RESULT}, {BAD_RESULT})")
    return filter_has_account(events_df).filter((col(ACTION) == SOLO_DUEL) & has_result)


def extract_duels(events_df: DataFrame) -> DataFrame:
    """Return the links that have exactly one `winner` and exactly one different `loser`."""
    result_codes = {"winner": GOOD_RESULT, "loser": BAD_RESULT}
    account_aggs = [
        expr(f"{agg_func}({ACCOUNT}) FILTER (WHERE code = {code}) AS {agg_func}_{side}")
        for side, code in result_codes.items()
        for agg_func in ("min", "max")
    ]
    return (
        filter_duel_results(events_df)
        .groupBy("link_id")
        .agg(*account_aggs)
        .filter(
            "min_winner = max_winner AND min_loser = max_loser AND min_winner != min_loser"
        )
        .selectExpr("link_id", "min_winner AS winner", "min_loser AS loser")
    )


def fit_bradley_terry(duels_df: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Fit a Bradley-Terry model and return each account's `wins`, `losses` and `strength`.

    A prior of one win and one loss against strength 1 keeps unbeaten accounts' ratings finite. Each
    iteration applies a Newton step to all log-strengths simultaneously, until every account's
    expected wins are within the relative `tolerance` of its observed wins.
    """
    pair_counts_df = materialize(duels_df.groupBy("winner", "loser").count())
    initial_state = "named_struct('strength', 1D, 'last_step', 0D)"
    rated_pairs_df = pair_counts_df.selectExpr(
        "*", f"{initial_state} AS winner_state", f"{initial_state} AS loser_state"
    )
    newton_step = (
        f"least(greatest(unexpected_wins / variance, -{_MAX_STEP}), {_MAX_STEP})"
    )
    checkpointer = IterationCheckpointer()
    for _ in range(MAX_STEPS):
        residuals_df = checkpointer.advance(_compute_win_residuals(rated_pairs_df))
        if residuals_df.filter(
            f"abs(unexpected_wins) > {tolerance} * (wins + 1)"
        ).isEmpty():
            return residuals_df.select(ACCOUNT, "wins", "losses", "strength")
        updated_df = residuals_df.selectExpr(
            "*", f"{newton_step} + {_MOMENTUM} * last_step AS step"
        ).selectExpr(
            ACCOUNT, "struct(strength * exp(step) AS strength, step AS last_step)"
        )
        rated_pairs_df = pair_counts_df.join(
            updated_df.toDF("winner", "winner_state"), "winner"
        ).join(updated_df.toDF("loser", "loser_state"), "loser")
    raise RuntimeError(f"duel ratings did not converge in {MAX_STEPS} steps")


def with_loser_win_probability(duels_df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Add the loser's out-of-fold win probability, `chance`, to materialized `extract_duels` output.

    Ratings fitted on a duel would leak its result, so duels are split into folds by link and each
    fold is scored using the others. All folds are fitted in one run, using fold-prefixed account ids.
    """

    def prefix_with_fold(side: str) -> Column:
        return concat_ws("/", "fold", side)

    holdout_fold = expr(f"int(pmod(xxhash64(link_id), {num_folds}))")
    training_folds = array_remove(sequence(lit(0), lit(num_folds - 1)), holdout_fold)
    training_df = duels_df.withColumn("fold", explode(training_folds))
    ratings_df = fit_bradley_terry(
        training_df.withColumns(
            {side: prefix_with_fold(side) for side in ("winner", "loser")}
        )
    )
    scored_df = duels_df.withColumn("fold", holdout_fold)
    for side in ("winner", "loser"):
        joined_df = scored_df.join(
            ratings_df, prefix_with_fold(side) == col(ACCOUNT), "left"
        )
        scored_df = joined_df.selectExpr(
            *scored_df.columns, f"coalesce(strength, 1) AS {side}_strength"
        )
    win_probability = "loser_strength / (winner_strength + loser_strength) AS chance"
    return scored_df.selectExpr(*duels_df.columns, win_probability)


def _compute_win_residuals(rated_pairs_df: DataFrame) -> DataFrame:
    """Compute each account's win residual (observed minus expected wins) and its variance."""
    participants_df = rated_pairs_df.selectExpr(
        "count",
        "loser_state.strength / (winner_state.strength + loser_state.strength) AS upset",
        "stack(2, winner, winner_state, true, loser, loser_state, false)"
        f" AS ({ACCOUNT}, state, won)",
    ).select(ACCOUNT, "state.*", "won", "count", "upset")
    # Win probability in each of the prior's two virtual duels against strength 1.
    prior_win_prob = "(strength / (strength + 1))"
    return participants_df.groupBy(ACCOUNT, "strength", "last_step").agg(
        expr("sum(if(won, count, 0)) AS wins"),
        expr("sum(if(won, 0, count)) AS losses"),
        expr(
            f"sum(if(won, count, -count) * upset) + 1 - 2 * {prior_win_prob} AS unexpected_wins"
        ),
        expr(
            f"sum(count * upset * (1 - upset)) + 2 * {prior_win_prob} * (1 - {prior_win_prob}) AS variance"
        ),
    )
