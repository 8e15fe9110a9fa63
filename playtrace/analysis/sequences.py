"""Action sequence analysis: transitions and the patterns that precede a leave."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
)

from playtrace.names import ACCOUNT, ACTION, LEAVE
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.timeline import with_lead_columns
from playtrace.sinks.workspace import materialize


def steps(events: DataFrame, depth: int) -> DataFrame:
    """Deduplicate by account, time and `action`, and add lead columns `action_1`, `action_2`, ...

    Timestamp ties are ordered by action name, with the leave last.
    """
    deduped = (
        filter_timeline_events(events)
        .selectExpr(ACCOUNT, "micros", f"{ACTION} AS action")
        .distinct()
    )
    flagged = deduped.withColumn("leaves", col("action") == LEAVE)
    return with_lead_columns(
        flagged, ["action"], tie_breakers=["leaves", "action"], depth=depth
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count and probability for each pair of consecutive actions."""
    counts = (
        steps(events, 1)
        .filter("action_1 IS NOT NULL")
        .groupBy(expr("action AS from_action"), expr("action_1 AS to_action"))
        .agg(
            count("*").alias("transition_count"),
            count_distinct(ACCOUNT).alias("account_count"),
        )
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_action"))
    return counts.withColumn("probability", col("transition_count") / outgoing_total)


def runs_before_leave(events: DataFrame) -> DataFrame:
    """Return the three-action sequences that precede at least one leave, with their leave rates."""
    leave_count = count_if(col("action_3") == LEAVE)
    return (
        steps(events, 3)
        .filter(f"'{LEAVE}' NOT IN (action, action_1, action_2)")
        .groupBy(
            expr("action AS first_action"),
            expr("action_1 AS second_action"),
            expr("action_2 AS third_action"),
        )
        .agg(count("*").alias("run_count"), leave_count.alias("leave_count"))
        .filter("leave_count > 0")
        .selectExpr("*", "leave_count / run_count AS leave_rate")
    )


def leave_chances(events: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute the probability of leaving within 1 to `horizon` steps of each action.

    Uses a Markov chain of observed transitions; counting them dominates the cost. The transition
    matrix has one row per pair of dictionary actions, and each join with it extends every action's
    probability array by one step.
    """
    counts = steps(events, 1).groupBy("action", "action_1").count()
    outgoing_count = expr("if(action_1 IS NULL, 0, count)")
    transition_prob = try_divide(
        outgoing_count, F.sum(outgoing_count).over(Window.partitionBy("action"))
    )
    transition_matrix = materialize(
        counts.filter(col("action") != LEAVE).select(
            "action", "action_1", coalesce(transition_prob, lit(0.0)).alias("share")
        )
    )

    one_step_expr = f"if(action_1 <=> '{LEAVE}', share, 0)"
    leave_probs = transition_matrix.groupBy("action").agg(
        expr(f"array(sum({one_step_expr})) AS within")
    )
    for step in range(1, horizon):
        multi_step_aggs = (
            f"sum({one_step_expr} + share * coalesce(within[{i}], 0))"
            for i in range(step)
        )
        leave_probs = (
            transition_matrix.join(
                leave_probs.withColumnRenamed("action", "action_1"), "action_1", "left"
            )
            .groupBy("action")
            .agg(
                expr(
                    f"array(sum({one_step_expr}), {', '.join(multi_step_aggs)}) AS within"
                )
            )
        )
    return leave_probs.selectExpr(
        "action", "posexplode(within) AS (index, chance)"
    ).selectExpr(
        f"action AS {ACTION}",
        "index + 1 AS step_count",
        "least(chance, 1) AS leave_chance",
    )
