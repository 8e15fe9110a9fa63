"""Churn prediction using only the daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.features.series import measure_columns
from playtrace.models.churn import cross_validate
from playtrace.models.evaluation import EvaluationResult
from playtrace.names import ACCOUNT
from playtrace.rules import SERIES_DAYS
from playtrace.sources.labels import churn_by_account

# Regularise more than the main churn model: there are more features, and adjacent weeks correlate.
SERIES_RIDGE = 0.1


def aggregate_series_by_week(series: DataFrame, days: int = SERIES_DAYS) -> DataFrame:
    """Count active days and sum each measure over them, per account and week of the series."""
    exprs = {
        "active_days": "1",
        **{name: f"`{name}`" for name in measure_columns(series)},
    }
    weekly_sums = [
        F.expr(
            f"sum(if(NOT null_row AND (rn - 1) div 7 = {week}, {expr}, 0)) AS `{name}_{week}`"
        )
        for week in range((days + 6) // 7)
        for name, expr in exprs.items()
    ]
    return series.groupBy(ACCOUNT).agg(*weekly_sums)


def cross_validate_series(
    series: DataFrame, labels: DataFrame, days: int = SERIES_DAYS
) -> EvaluationResult:
    """Predict each labelled account's out-of-fold `churn_probability` from weekly aggregates."""
    weekly_features = aggregate_series_by_week(series, days)
    examples = weekly_features.join(churn_by_account(labels), ACCOUNT)
    return cross_validate(examples, weekly_features.drop(ACCOUNT).columns, SERIES_RIDGE)
