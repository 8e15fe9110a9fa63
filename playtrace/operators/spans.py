"""Sessionization: group each account's events into activity spans separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from playtrace.functions.clock import period_index
from playtrace.names import ACCOUNT
from playtrace.operators.totals import Total, merge_aggregates, initial_values


def blocks(
    events: DataFrame, max_gap: int, aggregates: Sequence[Total] = ()
) -> DataFrame:
    """Pre-aggregate events to one span (`first_micros`, `last_micros`) per account and time bucket.

    Buckets are `max_gap` wide, so no span can contain a longer gap. This is a plain aggregation,
    and it bounds each account's row count by the number of time buckets.
    """
    bucketed_df = events.select(
        ACCOUNT,
        period_index("micros", max_gap).alias("block"),
        expr("micros AS first_micros"),
        expr("micros AS last_micros"),
        *initial_values(aggregates),
    )
    return (
        bucketed_df.groupBy(ACCOUNT, "block")
        .agg(*_span_bounds(), *merge_aggregates(aggregates))
        .drop("block")
    )


def merge_spans(
    spans: DataFrame, max_gap: int, aggregates: Sequence[Total] = ()
) -> DataFrame:
    """Merge an account's spans that overlap or are at most `max_gap` apart; add `span_number`."""
    window = Window.partitionBy(ACCOUNT).orderBy("first_micros", "last_micros")
    max_previous_end = F.max("last_micros").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = expr(f"reached IS NULL OR first_micros - reached > {max_gap}")
    return (
        spans.withColumn("reached", max_previous_end)
        .withColumn("span_number", count_if(is_new_span).over(window))
        .groupBy(ACCOUNT, "span_number")
        .agg(*_span_bounds(), *merge_aggregates(aggregates))
    )


def _span_bounds() -> list[Column]:
    return [
        expr("min(first_micros) AS first_micros"),
        expr("max(last_micros) AS last_micros"),
    ]
