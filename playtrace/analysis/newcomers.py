"""New-player retention by first-day action."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    row_number,
    struct,
    try_divide,
    when,
)

from playtrace.names import ACCOUNT, ACTION
from playtrace.operators.decode import filter_timeline_events
from playtrace.sinks.workspace import materialize


def first_day_retention(events: DataFrame, days: int = 7) -> DataFrame:
    """Compute the share of new accounts that return within `days`, by first-day action.

    `others_rate` is the return rate of new accounts that did not perform the action on their first
    day. Accounts that started less than `days` before the last active date are excluded because
    their observation window is incomplete.
    """
    cohorts = materialize(_first_day_action_counts(events, days))
    log_end_date = cohorts.agg(F.max("last_date")).scalar()
    eligible = cohorts.filter(date_add("date", days) <= log_end_date)
    totals = (
        eligible.filter("stands_for_account")
        .agg(struct(*_newcomer_count_aggs()))
        .scalar()
    )
    others_count = col("everyone.newcomer_count") - col("newcomer_count")
    others_returned_count = col("everyone.returned_count") - col("returned_count")
    return (
        eligible.groupBy(ACTION)
        .agg(*_newcomer_count_aggs())
        .withColumn("everyone", totals)
        .select(
            ACTION,
            "newcomer_count",
            "returned_count",
            (col("returned_count") / col("newcomer_count")).alias("return_rate"),
            try_divide(others_returned_count, others_count).alias("others_rate"),
        )
    )


def _first_day_action_counts(events: DataFrame, days: int) -> DataFrame:
    """Count accounts by first active `date`, action on that date, and `returned` flag.

    `stands_for_account` is true for exactly one first-day action per account, so distinct account
    totals can be computed as sums. Events are deduplicated by account, date and action before the
    window functions run.
    """
    account_window = Window.partitionBy(ACCOUNT).orderBy("date", ACTION)
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filter_timeline_events(events)
        .select(ACCOUNT, "date", ACTION)
        .distinct()
        .withColumn("age", datediff("date", F.min("date").over(unbounded_window)))
        .withColumns(
            {
                "returned": bool_or(col("age").between(1, days)).over(unbounded_window),
                "last_date": F.max("date").over(unbounded_window),
                "stands_for_account": row_number().over(account_window) == 1,
            }
        )
        .filter("age = 0")
        .groupBy("date", ACTION, "returned", "stands_for_account")
        .agg(count("*").alias("accounts"), F.max("last_date").alias("last_date"))
    )


def _newcomer_count_aggs() -> list[Column]:
    return [
        F.sum("accounts").alias("newcomer_count"),
        F.sum(when(col("returned"), col("accounts")).otherwise(0)).alias(
            "returned_count"
        ),
    ]
