"""Tilt frequency reports: daily trend, top accounts and sensitivity to window size."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from playtrace.features.tilt import classify_leaves, min_delay_aggs
from playtrace.functions.clock import SECOND, week_start
from playtrace.functions.reshape import stack_columns
from playtrace.names import ACCOUNT
from playtrace.operators.trailing import explode_trailing_window
from playtrace.rules import TILT, TiltRule

WINDOW_SECONDS = (1, 5, 10, 30, 60, 300)


def window_sensitivity(
    events: DataFrame,
    rule: TiltRule = TILT,
    window_seconds: Sequence[int] = WINDOW_SECONDS,
) -> DataFrame:
    """Count tilted leaves and accounts for each trigger kind and candidate window size.

    The delay between a leave and its nearest trigger is computed once for the widest window, then
    reused for all narrower windows.
    """
    widest_rule = replace(rule, window=timedelta(seconds=max(window_seconds)))
    window_sizes = explode(lit(sorted(set(window_seconds)))).alias("window_seconds")
    tilted_leaves = classify_leaves(events, widest_rule).filter("tilted")
    per_account = (
        tilted_leaves.groupBy(ACCOUNT, "seq")
        .agg(*min_delay_aggs(rule))
        .select(
            ACCOUNT,
            stack_columns({kind: col(kind) for kind in rule.kinds}, "kind", "delay"),
        )
        .filter("delay IS NOT NULL")
        .select("*", window_sizes)
        .filter(f"delay <= window_seconds * {SECOND}L")
        .groupBy("kind", "window_seconds", ACCOUNT)
        .count()
    )
    zero_counts = (
        events.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(rule.kinds)).alias("kind"))
        .select("kind", window_sizes, expr("0L AS count"))
    )
    return (
        per_account.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("kind", "window_seconds")
        .agg(F.sum("count").alias("tilt_count"), count(ACCOUNT).alias("account_count"))
    )


def daily_trend(events: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Compute the daily and trailing seven-day share of leaves classified as tilted."""
    daily_counts = (
        classify_leaves(events, rule)
        .groupBy("date", ACCOUNT, "seq")
        .agg(expr("bool_or(tilted) AS tilted"))
        .groupBy("date")
        .agg(expr("count(*) AS leaves"), expr("count_if(tilted) AS tilts"))
    )
    trailing_stats = (
        explode_trailing_window(daily_counts, 7)
        .groupBy("date")
        .agg(
            expr("sum(leaves) FILTER (WHERE age = 0) AS leave_count"),
            expr("sum(tilts) FILTER (WHERE age = 0) AS tilt_count"),
            expr("sum(tilts) / sum(leaves) AS week_share"),
        )
    )
    return trailing_stats.filter("leave_count > 0").selectExpr(
        "date",
        "leave_count",
        "tilt_count",
        "tilt_count / leave_count AS tilt_share",
        "week_share",
    )


def top_tilters(events: DataFrame, rule: TiltRule = TILT, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` accounts by tilted leave count, breaking ties by smallest id.

    Spark applies the rank limit in each task before the shuffle, which avoids sending a full week
    of rows to one partition.
    """
    weekly_counts = (
        classify_leaves(events, rule)
        .filter("tilted")
        .groupBy(week_start("date").alias("week_start"), ACCOUNT)
        .agg(count_distinct("seq").alias("tilt_count"))
    )
    rank_window = Window.partitionBy("week_start").orderBy(desc("tilt_count"), ACCOUNT)
    rank = row_number().over(rank_window).alias("position")
    return weekly_counts.select("week_start", rank, ACCOUNT, "tilt_count").filter(
        f"position <= {top_n}"
    )
