"""Checks for late-arriving data, volume anomalies and heavy-hitter accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, expr

from playtrace.functions.clock import utc_date
from playtrace.names import ACCOUNT
from playtrace.operators.decode import (
    filter_has_account,
    filter_valid_time,
    with_event_time,
)
from playtrace.operators.trailing import explode_trailing_window
from playtrace.sinks.workspace import materialize


def arrival_delays(log: DataFrame) -> DataFrame:
    """Count rows by event date and arrival delay, with the cumulative share received."""
    delay_days = datediff(utc_date("unix_micros(received_at)"), "date")
    counts = (
        filter_valid_time(with_event_time(log))
        .groupBy(expr("date AS event_date"), delay_days.alias("delay_days"))
        .agg(count("*").alias("row_count"))
    )
    running_window = Window.partitionBy("event_date").orderBy("delay_days")
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("row_count")
    return counts.withColumn(
        "arrived_share", total.over(running_window) / total.over(day_window)
    )


def detect_volume_anomalies(
    events: DataFrame, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Classify each date's event count against the rolling median of the preceding dates.

    Dates with no events are included because they may indicate a logging outage.
    """
    daily_counts = materialize(filter_valid_time(events).groupBy("date").count())
    date_spine = (
        daily_counts.selectExpr(
            "min(date) AS first", "datediff(max(date), min(date)) AS length"
        )
        .selectExpr("first", "explode(sequence(0, length)) AS day")
        .selectExpr("date_add(first, day) AS date")
    )
    filled_counts = date_spine.join(daily_counts, "date", "left").fillna(0, ["count"])
    median_sql = "bigint(median(count) FILTER (WHERE age > 0))"
    counts_with_baseline = (
        explode_trailing_window(filled_counts, baseline_days + 1)
        .groupBy("date")
        .agg(
            expr("max(count) FILTER (WHERE age = 0) AS event_count"),
            expr(f"if(count(*) > {baseline_days}, {median_sql}, NULL) AS baseline"),
        )
    )
    return counts_with_baseline.filter("event_count IS NOT NULL").selectExpr(
        "*",
        f"""CASE WHEN event_count * {factor} < baseline THEN 'low'
                 WHEN event_count > baseline * {factor} THEN 'high'
                 WHEN baseline IS NOT NULL THEN 'normal' END AS verdict""",
    )


def heavy_accounts(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find accounts with at least `min_share` of the log rows that have an account ID.

    A fixed-size frequent-items sketch selects the candidates, and a second scan counts only
    those. Neither memory usage nor shuffle size grows with the number of accounts.
    """
    accounts = filter_has_account(log).select(ACCOUNT)
    # The sketch holds at most 2 / min_share accounts, which bounds the broadcast size.
    frequent_items = accounts.stat.freqItems([ACCOUNT], min_share / 2).toDF(
        "candidates"
    )
    candidates = frequent_items.selectExpr("explode(candidates) AS candidate")
    counts = materialize(
        accounts.join(broadcast(candidates), expr(f"{ACCOUNT} = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    return counts.select(
        col("candidate").alias(ACCOUNT),
        expr("count AS estimated_rows"),
        counts.agg(F.sum("count")).scalar().alias("total_rows"),
    ).filter(f"{ACCOUNT} IS NOT NULL AND estimated_rows >= total_rows * {min_share}")
