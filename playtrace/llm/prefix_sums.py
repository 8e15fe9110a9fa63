"""Distributed prefix sums (running totals) over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct


def with_prefix_sum(
    df: DataFrame,
    weight: Column,
    group_key: Column,
    order_by: Sequence[str | Column],
    progress: Column,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `weight` within each group.

    `progress` must be non-decreasing in the sort order and spread the rows over a range of width
    one. It range-partitions each group into `spark.sql.shuffle.partitions` slices. One window sums
    within each slice and another across the slice totals, so no task processes an entire group.
    The input is scanned twice and must be deterministic.
    """
    n_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn(
        "slice",
        struct(group_key.alias("owner"), floor(progress * n_slices).alias("number")),
    )
    totals = sliced.groupBy("slice").agg(F.sum(weight).alias("total"))
    group_window = Window.partitionBy("slice.owner").orderBy("slice.number")
    offsets = totals.select(
        "slice", _exclusive_running_sum(col("total"), group_window).alias("carried")
    )
    local_prefix_sum = _exclusive_running_sum(
        weight, Window.partitionBy("slice").orderBy(*order_by)
    )
    return (
        sliced.withColumn("before", local_prefix_sum)
        .join(offsets, "slice")
        .withColumn("before", col("before") + col("carried"))
        .drop("slice", "carried")
    )


def hash_progress(hash_col: Column) -> Column:
    """Scale a 64-bit hash sort key to the unit-width `progress` that `with_prefix_sum` expects."""
    return hash_col / 2.0**64


def _exclusive_running_sum(weight: Column, window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(running_window) - weight
