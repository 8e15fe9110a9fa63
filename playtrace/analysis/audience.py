"""Audience metrics: active accounts, cohort retention and action totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    datediff,
    expr,
    hll_sketch_agg,
    lag,
    lead,
    least,
    lit,
    xxhash64,
)

from playtrace.features.activity import active_days, active_weeks
from playtrace.names import ACCOUNT, ACTION
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.trailing import explode_trailing_window
from playtrace.sinks.workspace import materialize

PERIOD_DAYS = {"daily_accounts": 1, "weekly_accounts": 7, "monthly_accounts": 28}
_MAX_PERIOD_DAYS = max(PERIOD_DAYS.values())

# 2^14 HyperLogLog registers: about 16 kB per date, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def active_accounts(events: DataFrame) -> DataFrame:
    """Return exact daily, weekly and 28-day active account counts and new accounts per active date.

    Within a trailing window, an account is counted only on its latest active day, so each active
    day is valid until the account's next one. This turns distinct counts into sums and allows
    pre-aggregating by day before exploding into the trailing windows.
    """
    account_window = Window.partitionBy(ACCOUNT).orderBy("date")
    days_until_next = datediff(lead("date").over(account_window), "date")
    interval_counts = (
        active_days(events)
        .select(
            "date",
            least(days_until_next, lit(_MAX_PERIOD_DAYS)).alias("stands_for"),
            lag("date").over(account_window).isNull().alias("is_first"),
        )
        .groupBy("date", "stands_for")
        .agg(expr("count(*) AS accounts"), expr("count_if(is_first) AS newcomers"))
    )
    period_aggs = [
        f"sum(if(age < {n}, accounts, 0)) AS {name}" for name, n in PERIOD_DAYS.items()
    ]
    return (
        explode_trailing_window(interval_counts, "stands_for")
        .groupBy("date")
        .agg(
            *map(expr, period_aggs),
            expr("sum(if(age = 0, newcomers, 0)) AS new_accounts"),
        )
        .filter("daily_accounts > 0")
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of active accounts per date."""
    sketch = hll_sketch_agg(xxhash64(ACCOUNT), SKETCH_PRECISION)
    return filter_timeline_events(events).groupBy("date").agg(sketch.alias("sketch"))


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and 28-day active accounts using only the `daily_sketches` output."""
    period_aggs = [
        f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS {name}"
        for name, days in PERIOD_DAYS.items()
    ]
    return (
        explode_trailing_window(sketches, _MAX_PERIOD_DAYS)
        .groupBy("date")
        .agg(*map(expr, period_aggs))
        .filter("daily_accounts > 0")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each account's first active week."""
    active_counts = materialize(
        active_weeks(events)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(ACCOUNT)))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_count"))
    )
    cohort_spine = (
        active_counts.filter("week = cohort_week")
        .withColumn("last_week", active_counts.agg(F.max("week")).scalar())
        .selectExpr(
            "cohort_week",
            "active_count AS cohort_size",
            "explode(sequence(0, int(datediff(last_week, cohort_week) / 7))) AS weeks_later",
        )
        .selectExpr("*", "date_add(cohort_week, 7 * weeks_later) AS week")
    )
    return cohort_spine.join(active_counts, ["cohort_week", "week"], "left").selectExpr(
        "cohort_week",
        "weeks_later",
        "cohort_size",
        "coalesce(active_count, 0) AS active_count",
        "coalesce(active_count, 0) / cohort_size AS retention",
    )


def action_code_totals(events: DataFrame) -> DataFrame:
    """Count events and accounts by action and result code, with action subtotals and a grand total."""
    group_cols = [ACTION, "code", "code_description"]
    per_account = events.groupBy(*group_cols, ACCOUNT).count()
    subtotals = per_account.groupingSets([group_cols, [ACTION]], *group_cols).agg(
        expr("if(grouping(code) = 0, 'code', 'action') AS level"),
        F.sum("count").alias("event_count"),
        count_distinct(ACCOUNT).alias("account_count"),
    )
    grand_total = per_account.agg(
        expr("'total' AS level"),
        expr("coalesce(sum(count), 0) AS event_count"),
        count_distinct(ACCOUNT).alias("account_count"),
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *group_cols, "event_count", "account_count"
    )
