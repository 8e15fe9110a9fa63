"""Read raw churn labels and resolve them to at most one valid, unambiguous value per account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from playtrace.names import ACCOUNT
from playtrace.sources.plain_csv import read_declared_columns
from playtrace.sources.schemas import LABEL_FIELDS, LABELS_SCHEMA


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read labels as raw strings, from CSV if the path ends in `.csv` and otherwise Parquet."""
    if path.endswith(".csv"):
        return read_declared_columns(spark, path, {name: name for name in LABEL_FIELDS})
    return spark.read.schema(LABELS_SCHEMA).parquet(path)


def churn_by_account(labels: DataFrame) -> DataFrame:
    """Return `churn` (0 or 1) for each account labelled either '0' or '1', but not both."""
    resolved_labels = _get_unambiguous_values(
        labels, "churn_yn", expr("churn_yn IN ('0', '1')")
    )
    return resolved_labels.selectExpr(ACCOUNT, "cast(value AS int) AS churn")


def survival_by_account(labels: DataFrame) -> DataFrame:
    """Return survival `days` per account, with lower bounds such as '184+' flagged `censored`."""
    is_valid = col("survival_time").rlike(r"^\d+\+?\z")
    resolved_labels = _get_unambiguous_values(labels, "survival_time", is_valid)
    return resolved_labels.selectExpr(
        ACCOUNT,
        "try_cast(replace(value, '+') AS bigint) AS days",
        "endswith(value, '+') AS censored",
    ).filter("days IS NOT NULL")


def _get_unambiguous_values(
    labels: DataFrame, column: str, is_valid: Column
) -> DataFrame:
    """Return the `value` for each account with exactly one distinct valid value in `column`."""
    return (
        labels.filter(is_valid & isnotnull(ACCOUNT))
        .groupBy(ACCOUNT)
        .agg(F.min(column).alias("value"), F.max(column).alias("greatest"))
        .filter("value = greatest")
    )
