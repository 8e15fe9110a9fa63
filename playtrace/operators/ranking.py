"""Global row numbering without shuffling all rows into a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from playtrace.sinks.workspace import materialize


def with_global_rank(
    df: DataFrame, rank_col: str, *order_by: str | Column
) -> DataFrame:
    """Add a global row number, starting at 1 and ordered by `order_by`.

    Rows are range-partitioned, then numbered locally. Only one row per partition is collected.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("part").agg(count("*"), F.min("serial")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_rank = 1
    for partition_id, row_count, first_serial in sorted(partition_stats):
        offsets[partition_id] = next_rank - first_serial
        next_rank += row_count
    offset = get(lit(offsets), col("part"))
    return sorted_df.withColumn(rank_col, col("serial") + offset).drop("part", "serial")
