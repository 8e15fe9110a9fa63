"""Hourly account concurrency and weekly account lifecycle metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, explode, expr, lag, sequence

from playtrace.features.activity import active_weeks
from playtrace.features.sessions import session_events
from playtrace.functions.clock import HOUR, period_index
from playtrace.names import ACCOUNT
from playtrace.sinks.workspace import materialize


def concurrent_accounts(events: DataFrame) -> DataFrame:
    """Compute peak and mean concurrent accounts for each hour from the first session to the last.

    Each session contributes +1 at sign-in and -1 at leave, and the mean is time-weighted. Sessions
    are split at hour boundaries, so the running sum is computed independently for each hour.
    """
    sessions = session_events(events).filter("length > 0")
    hours = sequence(
        period_index("micros", HOUR), period_index("micros + length - 1", HOUR)
    )
    start_offset = f"greatest(micros - hour * {HOUR}, 0)"
    end_offset = f"least(micros + length - hour * {HOUR}, {HOUR})"
    deltas = (
        sessions.withColumn("hour", explode(hours))
        .selectExpr(
            "hour",
            f"stack(2, {start_offset}, 1, {end_offset}, -1) AS (instant, change)",
        )
        .groupBy("hour", "instant")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = F.sum("change").over(Window.partitionBy("hour").orderBy("instant"))
    hourly_stats = (
        deltas.withColumn("accounts", concurrency)
        .groupBy("hour")
        .agg(
            expr("max(accounts) AS peak_accounts"),
            expr(f"sum(change * ({HOUR} - instant)) / {HOUR} AS mean_accounts"),
        )
    )
    return _fill_missing_periods(hourly_stats, "hour", "1").selectExpr(
        f"timestamp_micros(hour * {HOUR}) AS hour_start",
        "peak_accounts",
        "mean_accounts",
    )


def weekly_lifecycle(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed accounts for each week in the log.

    Retained accounts were also active in the previous week, while returning accounts were last
    active before that. Lapsed accounts were active in the previous week but not the current one.
    """
    previous_week = lag("week").over(Window.partitionBy(ACCOUNT).orderBy("week"))
    weekly_counts = (
        active_weeks(events)
        .withColumn("days_since", datediff("week", previous_week))
        .groupBy("week")
        .agg(
            expr("count(*) AS active"),
            expr("count_if(days_since IS NULL) AS new"),
            expr("count_if(days_since = 7) AS retained"),
        )
    )
    filled_counts = _fill_missing_periods(weekly_counts, "week", "INTERVAL 7 DAYS")
    previous_counts = filled_counts.selectExpr(
        "date_add(week, 7) AS week", "active AS active_before"
    )
    return filled_counts.join(previous_counts, "week", "left").selectExpr(
        "week AS week_start",
        "active AS active_accounts",
        "new AS new_accounts",
        "retained AS retained_accounts",
        "active - new - retained AS returning_accounts",
        "coalesce(active_before, 0) - retained AS lapsed_accounts",
    )


def _fill_missing_periods(counts: DataFrame, period_col: str, step: str) -> DataFrame:
    """Add a row of zeros for each period that is missing between the first and the last."""
    materialized = materialize(counts)
    periods = materialized.selectExpr(
        f"sequence(min({period_col}), max({period_col}), {step}) AS periods"
    )
    period_spine = periods.select(explode("periods").alias(period_col))
    return period_spine.join(materialized, period_col, "left").fillna(0)
