"""Trailing date windows as grouped aggregates, avoiding a window function over all dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, expr


def explode_trailing_window(daily: DataFrame, days: int | str) -> DataFrame:
    """Explode each row into `days` consecutive dates, starting with its own.

    `days` is a number or a column name. `age` is the number of days since the row's original date.
    Group the result by `date` to aggregate the trailing window ending on each date.
    """
    return daily.withColumn(
        "age", expr(f"explode(sequence(0, {days} - 1))")
    ).withColumn("date", date_add("date", "age"))
