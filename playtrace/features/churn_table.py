"""Feature table for the churn models, with one row per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, grouping

from playtrace.features.activity import (
    activity_totals,
    active_days_bitmask,
    frequency_aggs,
    minutes_played,
    with_month,
)
from playtrace.features.tilt import (
    preaggregate_tilt_events,
    tilt_count_aggs,
    min_delay_aggs,
)
from playtrace.functions.clock import utc_date
from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_has_account
from playtrace.operators.totals import merge_aggregates
from playtrace.rules import TILT, TiltRule
from playtrace.sinks.workspace import materialize
from playtrace.sources.labels import churn_by_account

ACTIVITY_FEATURES = (
    "minutes_played",
    "activity_count",
    "frequency_days",
    "frequency_months",
    "idle_days",
)
CHURN_FEATURES = (*TILT.columns, *ACTIVITY_FEATURES)


def churn_features(
    events: DataFrame, labels: DataFrame, rule: TiltRule = TILT
) -> DataFrame:
    """Compute tilt, activity, frequency and recency per account, with `churn` where labelled.

    `idle_days` counts from the account's last active date to the last date of the whole log.
    """
    account_totals = materialize(_account_totals(events, rule))
    log_end_date = account_totals.agg(F.max("last_date")).scalar()
    return (
        filter_has_account(account_totals)
        .select(
            ACCOUNT,
            *rule.columns,
            minutes_played(),
            "activity_count",
            "frequency_days",
            "frequency_months",
            datediff(log_end_date, "last_date").alias("idle_days"),
        )
        .join(churn_by_account(labels), ACCOUNT, "left")
    )


def _account_totals(events: DataFrame, rule: TiltRule) -> DataFrame:
    """Compute account totals in one log scan, grouping days by month and leave events by `seq`."""
    totals = [active_days_bitmask(), *activity_totals()]
    partial_totals = (
        preaggregate_tilt_events(with_month(events), rule, ["month"], totals)
        .groupingSets([[ACCOUNT, "month"], [ACCOUNT, "seq"]], ACCOUNT, "month", "seq")
        .agg(
            *min_delay_aggs(rule),
            *merge_aggregates(totals),
            grouping("seq").alias("by_month"),
        )
    )
    return partial_totals.groupBy(ACCOUNT).agg(
        *tilt_count_aggs(rule),
        *frequency_aggs(),
        expr("sum(activity_count) FILTER (WHERE by_month = 1) AS activity_count"),
        F.min("first_micros").alias("first_micros"),
        F.max("last_micros").alias("last_micros"),
        utc_date("max(last_micros)").alias("last_date"),
    )
