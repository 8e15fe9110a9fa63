"""Survival model of an account's remaining lifetime, trained on right-censored labels."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, greatest, least, lit

from playtrace.features.churn_table import CHURN_FEATURES
from playtrace.models.evaluation import EvaluationResult, evaluate_survival
from playtrace.models.training import (
    linear_predictor,
    predict_out_of_fold,
    with_fold,
    with_feature_vector,
)
from playtrace.names import ACCOUNT
from playtrace.sinks.workspace import materialize
from playtrace.sources.labels import survival_by_account

logger = logging.getLogger(__name__)

# Cap predictions at 100 years, since a log-linear model extrapolates without bound.
MAX_PREDICTED_DAYS = 36_500


def cross_validate_survival(
    features_df: DataFrame,
    labels: DataFrame,
    feature_cols: Sequence[str] = CHURN_FEATURES,
) -> EvaluationResult:
    """Return each account's out-of-fold median `predicted_days` from a Weibull model."""
    examples = materialize(
        with_fold(features_df.join(survival_by_account(labels), ACCOUNT))
    )
    median = predict_out_of_fold(
        examples, lambda train_df: _fit_median_days(train_df, feature_cols)
    )
    predictions = examples.select(
        ACCOUNT, "days", "censored", "fold", median.alias("predicted_days")
    )
    return EvaluationResult(predictions, evaluate_survival(predictions))


def _fit_median_days(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    # The model takes the log of the duration, so add 1 to count immediate churn as day 1.
    durations = train_df.selectExpr(
        "*", "days + 1D AS duration", "double(NOT censored) AS quit"
    )
    churn_count, exposure_days, has_variation = durations.selectExpr(
        "count_if(NOT censored)",
        "coalesce(sum(duration), 0)",
        "min(days) FILTER (WHERE NOT censored) < max(days)",
    ).first()
    # The likelihood has no maximum unless uncensored rows outnumber the parameters and some account
    # survives past the earliest churn. Otherwise, fall back to a constant hazard rate.
    if churn_count <= len(feature_cols) + 2 or not has_variation:
        logger.warning(
            "%d observed endings allow no survival fit; using a constant rate",
            churn_count,
        )
        return lit(max(math.log(2) * exposure_days / max(churn_count, 1) - 1, 0.0))
    regression = AFTSurvivalRegression(labelCol="duration", censorCol="quit", tol=1e-5)
    model = regression.fit(with_feature_vector(durations, feature_cols))
    median = exp(linear_predictor(model, feature_cols)) * math.log(2) ** model.scale - 1
    return greatest(least(median, lit(MAX_PREDICTED_DAYS)), lit(0))
