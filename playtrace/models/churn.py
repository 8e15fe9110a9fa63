"""Train, cross-validate and explain churn classifiers on the `churn_features` table."""

import logging
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from playtrace.concurrency import map_concurrently
from playtrace.features.churn_table import ACTIVITY_FEATURES, CHURN_FEATURES
from playtrace.models.evaluation import EvaluationResult, evaluate_classifier
from playtrace.models.training import (
    RIDGE,
    fit_probability,
    linear_predictor,
    log_scaled,
    build_logistic_regression,
    predict_out_of_fold,
    sigmoid,
    vector_stages,
    with_fold,
    with_feature_vector,
)
from playtrace.names import ACCOUNT
from playtrace.operators.ranking import with_global_rank
from playtrace.sinks.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def cross_validate(
    table: DataFrame, features: Sequence[str] = CHURN_FEATURES, ridge: float = RIDGE
) -> EvaluationResult:
    """Compute and evaluate the out-of-fold `churn_probability` of each labelled account."""
    return compare_feature_sets(table, {"churn_probability": features}, ridge)


def compare_feature_sets(
    table: DataFrame, feature_sets: Mapping[str, Sequence[str]], ridge: float = RIDGE
) -> EvaluationResult:
    """Cross-validate each named feature set on the same folds, one probability column per set."""
    examples = _prepare_training_data(table)

    def predict(name: str) -> Column:
        features = feature_sets[name]
        prediction = predict_out_of_fold(
            examples, lambda df: fit_probability(df, "churn", features, ridge)
        )
        return prediction.alias(name)

    probabilities = map_concurrently(table.sparkSession, predict, feature_sets)
    scored = examples.select(ACCOUNT, "churn", "fold", *probabilities)
    return EvaluationResult(scored, evaluate_classifier(scored, "churn", *feature_sets))


def tilt_lift(table: DataFrame) -> EvaluationResult:
    """Cross-validate with and without the tilt count features and report the AUC gain."""
    scored, metrics = compare_feature_sets(
        table,
        {"base_probability": ACTIVITY_FEATURES, "full_probability": CHURN_FEATURES},
    )
    metrics = materialize(metrics)
    base_auc = (
        metrics.filter("model = 'base_probability'").select("approx_auc").scalar()
    )
    return EvaluationResult(
        scored, metrics.withColumn("auc_gain", col("approx_auc") - base_auc)
    )


def train(table: DataFrame, features: Sequence[str] = CHURN_FEATURES) -> PipelineModel:
    """Fit a pipeline on all labelled accounts. It includes scaling, so it saves as one model."""
    examples = _prepare_training_data(table)
    if examples.isEmpty():
        logger.warning("no account is labelled, so the model gives everyone even odds")
        zero_features = (lit(0).alias(name) for name in features)
        examples = table.sparkSession.range(2).select(
            col("id").alias("churn"), *zero_features
        )
    return Pipeline(
        stages=[*vector_stages(features), build_logistic_regression("churn")]
    ).fit(examples)


def rank_by_risk(table: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each account's `churn_probability` and `risk_rank`, ranking the highest risk first."""
    probability = vector_to_array(col("probability"))[1].alias("churn_probability")
    scores = materialize(model.transform(table).select(ACCOUNT, "churn", probability))
    return with_global_rank(scores, "risk_rank", desc("churn_probability"), ACCOUNT)


def cumulative_gains(predictions: DataFrame, n_bands: int = 10) -> DataFrame:
    """Build a cumulative gains table from held-out predictions, ranked by descending risk.

    Accounts are split into equal-sized bands. `captured_share` is the share of all churners in a
    band and all higher-risk bands, and `lift` is its ratio to the share under random targeting.
    """
    ranked = with_global_rank(
        predictions, "risk_rank", desc("churn_probability"), ACCOUNT
    )
    n_accounts, n_churners = ranked.agg(count("*"), expr("count_if(churn = 1)")).first()
    by_band = ranked.groupBy(
        expr(f"int((risk_rank - 1) * {n_bands} div {n_accounts}) + 1 AS own")
    )
    band_stats = by_band.agg(
        expr("count(*) AS accounts"),
        expr("sum(churn) AS churners"),
        expr("avg(churn_probability) AS probability"),
    )
    return (
        band_stats.selectExpr("*", f"explode(sequence(own, {n_bands})) AS band")
        .groupBy("band")
        .agg(
            expr("max(accounts) FILTER (WHERE own = band) AS account_count"),
            expr("max(churners) FILTER (WHERE own = band) AS churner_count"),
            expr("max(probability) FILTER (WHERE own = band) AS mean_probability"),
            expr(f"try_divide(sum(churners), {n_churners}) AS captured_share"),
            expr(
                f"try_divide(sum(churners), {n_churners}) * {n_accounts} / sum(accounts) AS lift"
            ),
        )
        .filter("account_count IS NOT NULL")
    )


def explain(
    table: DataFrame, model: PipelineModel, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Return each feature's `contribution` to each account's log-odds of churn.

    The model is linear in log-odds, so the attribution is exact: an account's contributions sum to
    its difference from `base_log_odds`, the log-odds of the average account. `impact_rank` 1 is the
    feature with the largest absolute contribution.
    """
    classifier = model.stages[-1]
    weights = dict(zip(features, map(float, classifier.coefficients), strict=True))
    mean_exprs = (
        f"coalesce(avg({log_scaled(name)}), 0) AS `{name}`" for name in features
    )
    means = table.selectExpr(*mean_exprs).first()
    base_log_odds = classifier.intercept + sum(
        weight * means[name] for name, weight in weights.items()
    )
    attributions = []
    for name, weight in weights.items():
        contribution = (expr(log_scaled(name)) - means[name]) * weight
        attributions.append(
            struct(
                F.abs(contribution).alias("impact"),
                lit(name).alias("feature"),
                col(name).cast("double").alias("feature_value"),
                contribution.alias("contribution"),
            )
        )
    return table.select(
        ACCOUNT,
        sigmoid(linear_predictor(classifier, features)).alias("churn_probability"),
        posexplode(sort_array(array(*attributions), asc=False)).alias("place", "part"),
    ).select(
        ACCOUNT,
        "churn_probability",
        lit(base_log_odds).alias("base_log_odds"),
        "part.feature",
        "part.feature_value",
        "part.contribution",
        expr("place + 1 AS impact_rank"),
    )


def odds_ratios(
    table: DataFrame, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Return the churn odds ratio per standard deviation of each log-scaled feature.

    Accounts with a missing label or feature are dropped. Returns no rows unless both classes occur.
    """
    complete_cases, stats = materialize_with_metrics(
        table.dropna(subset=["churn", *features]),
        expr("count(*) AS account_count"),
        expr("count_if(churn = 1) AS churner_count"),
        *(
            expr(f"stddev_samp(log1p(double(`{name}`))) AS `{name}`")
            for name in features
        ),
    )
    ratios = {}
    if 0 < stats["churner_count"] < stats["account_count"]:
        model = build_logistic_regression("churn", tolerance=1e-9).fit(
            with_feature_vector(complete_cases, features)
        )
        weights = zip(features, model.coefficients, strict=True)
        ratios = {name: math.exp(weight * stats[name]) for name, weight in weights}
    report = {
        "feature": pa.array(ratios.keys(), pa.string()),
        "account_count": pa.array([stats["account_count"]] * len(ratios), pa.int64()),
        "odds_ratio": pa.array(ratios.values(), pa.float64()),
    }
    return table.sparkSession.createDataFrame(pa.table(report))


def _prepare_training_data(table: DataFrame) -> DataFrame:
    return materialize(with_fold(table.filter("churn IS NOT NULL")))
