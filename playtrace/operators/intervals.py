"""Interval join that matches rows of the same account within a time range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from playtrace.functions.clock import period_index
from playtrace.names import ACCOUNT


def join_preceding(
    later_df: DataFrame, earlier_df: DataFrame, lookback: int, how: str = "inner"
) -> DataFrame:
    """Join each `later_df` row to its account's `earlier_df` rows 0 to `lookback` micros before.

    `later_df` has `micros` and `earlier_df` has `earlier_micros`. The join key includes a time
    bucket of width `lookback`, so a skewed account is distributed across tasks and each row is
    compared only with rows in its own bucket and the previous one.
    """
    bucket_width = max(lookback, 1)
    bucket = period_index("earlier_micros", bucket_width)
    candidates = earlier_df.withColumnRenamed(ACCOUNT, "earlier_account").withColumn(
        "reached_bucket", explode(array(bucket, bucket + 1))
    )
    in_range = expr(
        f"{ACCOUNT} = earlier_account AND micros - earlier_micros BETWEEN 0 AND {lookback}"
    )
    same_bucket = period_index("micros", bucket_width) == col("reached_bucket")
    pairs = later_df.join(candidates, same_bucket & in_range, how)
    return pairs.drop("earlier_account", "reached_bucket")
