"""Compare leave rates following trigger events before and after each game patch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    explode,
    expr,
    sequence,
    sqrt,
    try_divide,
)

from playtrace.features.tilt import distinct_role_timestamps, with_followed
from playtrace.functions.clock import HOUR, duration_to_micros, period_index
from playtrace.functions.reshape import stack_columns
from playtrace.rules import OUTCOME, TILT, TiltRule

_COUNT_CONDITIONS = {
    "triggers_before": "age < 0",
    "followed_before": "age < 0 AND followed",
    "triggers_after": "age >= 0",
    "followed_after": "age >= 0 AND followed",
}


def tilt_effect(
    events: DataFrame,
    patches: DataFrame,
    rule: TiltRule = TILT,
    span: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compute the leave rate per trigger kind in the `span` before and after each released patch.

    Periods are start-inclusive and end-exclusive. Patches are evaluated independently, even when
    their periods overlap. `z_score` is the pooled two-proportion z-statistic, and `changed` flags
    whether the patch lists the trigger's action. Division by zero yields null.
    """
    span_micros = duration_to_micros(span)
    released = patches.filter("released_at IS NOT NULL")
    hours = sequence(
        period_index(f"(live - {span_micros})", HOUR),
        period_index(f"(live + {span_micros})", HOUR),
    )
    release_times = released.selectExpr("patch_id", "unix_micros(released_at) AS live")
    is_outcome = col("kind") == OUTCOME
    counts = (
        with_followed(distinct_role_timestamps(events, rule.roles), is_outcome, rule)
        .filter(~is_outcome)
        .withColumn("hour", period_index("micros", HOUR))
        .join(release_times.withColumn("hour", explode(hours)), "hour")
        .withColumn("age", col("micros") - col("live"))
        .filter(col("age").between(-span_micros, span_micros - 1))
        .groupBy("patch_id", "kind")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
    )
    changed_flags = {
        trigger.name: array_contains("changed_actions", trigger.action).eqNullSafe(True)
        for trigger in rule.triggers
    }
    pooled_rate = expr(
        "try_divide(followed_before + followed_after, triggers_before + triggers_after)"
    )
    inverse_count_sum = expr(
        "try_divide(1, triggers_before) + try_divide(1, triggers_after)"
    )
    return (
        released.select(
            "patch_id", "released_at", stack_columns(changed_flags, "kind", "changed")
        )
        .join(counts, ["patch_id", "kind"], "left")
        .fillna(0, list(_COUNT_CONDITIONS))
        .selectExpr(
            "patch_id",
            "kind",
            "released_at",
            "changed",
            "triggers_before",
            "followed_before",
            "try_divide(followed_before, triggers_before) AS rate_before",
            "triggers_after",
            "followed_after",
            "try_divide(followed_after, triggers_after) AS rate_after",
        )
        .withColumn("rate_change", col("rate_after") - col("rate_before"))
        .withColumn(
            "z_score",
            try_divide(
                "rate_change", sqrt(pooled_rate * (1 - pooled_rate) * inverse_count_sum)
            ),
        )
    )
