"""Statistical comparisons of churned and retained accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from playtrace.features.churn_table import CHURN_FEATURES
from playtrace.features.series import measure_columns
from playtrace.functions.reshape import stack_columns
from playtrace.names import ACCOUNT
from playtrace.rules import TILT, TiltRule
from playtrace.sources.labels import churn_by_account, survival_by_account


def tilt_association(
    tilt_counts: DataFrame, labels: DataFrame, rule: TiltRule = TILT
) -> DataFrame:
    """Build a 2x2 contingency table of ever having tilted versus churn for each trigger kind.

    `chi_square` is Pearson's statistic without continuity correction.
    """
    contingency_aggs = {
        trigger.name: struct(
            expr(f"count_if(`{trigger.column}` > 0) AS tilted_accounts"),
            expr(f"count_if(`{trigger.column}` > 0 AND churn = 1) AS tilted_churners"),
            expr(f"count_if(`{trigger.column}` = 0) AS calm_accounts"),
            expr(f"count_if(`{trigger.column}` = 0 AND churn = 1) AS calm_churners"),
        )
        for trigger in rule.triggers
    }
    counts = (
        tilt_counts.join(churn_by_account(labels), ACCOUNT)
        .agg(*(agg_expr.alias(kind) for kind, agg_expr in contingency_aggs.items()))
        .select(
            stack_columns(
                {kind: col(kind) for kind in contingency_aggs}, "kind", "counts"
            )
        )
        .select("kind", "counts.*")
    )
    rates = counts.selectExpr(
        "*",
        "try_divide(tilted_churners, tilted_accounts) AS tilted_rate",
        "try_divide(calm_churners, calm_accounts) AS calm_rate",
        "try_divide(tilted_churners + calm_churners, tilted_accounts + calm_accounts) AS rate",
        "try_divide(1, tilted_accounts) + try_divide(1, calm_accounts) AS scarcity",
    )
    return rates.selectExpr(
        *counts.columns,
        "try_divide(tilted_rate, calm_rate) AS risk_ratio",
        "try_divide(pow(tilted_rate - calm_rate, 2), rate * (1 - rate) * scarcity) AS chi_square",
    )


def adjusted_risk(feature_table: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Compute churn risk ratios of tilted versus non-tilted accounts for each trigger kind.

    Activity is a confounder: more active players have more chances to tilt and are less likely to
    churn, which can mask the effect of tilt in the crude ratio. The adjusted ratio (Mantel and
    Haenszel, 1959) stratifies accounts by number of active days.
    """
    tilted = col("ever_tilted")
    churned = col("churn") == 1
    tilt_flags = {trigger.name: col(trigger.column) > 0 for trigger in rule.triggers}
    strata = (
        feature_table.filter("churn IS NOT NULL")
        .select(
            "churn", "frequency_days", stack_columns(tilt_flags, "kind", "ever_tilted")
        )
        .groupBy("kind", "frequency_days")
        .agg(
            count_if(tilted).alias("tilted"),
            count_if(~tilted).alias("calm"),
            count_if(tilted & churned).alias("tilted_churners"),
            count_if(~tilted & churned).alias("calm_churners"),
        )
    )
    crude_ratio = try_divide(
        try_divide(F.sum("tilted_churners"), F.sum("tilted")),
        try_divide(F.sum("calm_churners"), F.sum("calm")),
    )
    adjusted_ratio = try_divide(
        expr("sum(tilted_churners / (tilted + calm) * calm)"),
        expr("sum(calm_churners / (tilted + calm) * tilted)"),
    )
    return strata.groupBy("kind").agg(
        F.sum("tilted").alias("tilted_accounts"),
        F.sum("calm").alias("calm_accounts"),
        crude_ratio.alias("crude_risk_ratio"),
        adjusted_ratio.alias("adjusted_risk_ratio"),
    )


def series_profile(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Average the daily time series by churn label and day index."""
    means = [
        avg(measure).alias(f"mean_{measure}") for measure in measure_columns(series)
    ]
    return (
        series.join(churn_by_account(labels), ACCOUNT)
        .groupBy("churn", "rn")
        .agg(
            expr("count(*) AS account_count"),
            expr("count_if(NOT null_row) / count(*) AS active_share"),
            *means,
        )
    )


def estimate_survival_curves(
    tilt_counts: DataFrame, labels: DataFrame, rule: TiltRule = TILT
) -> DataFrame:
    """Estimate Kaplan-Meier curves of days until churn for tilted and non-tilted accounts.

    The window functions run over counts pre-aggregated by survival time, not individual accounts.
    """
    ever_tilted = expr(" OR ".join(f"`{column}` > 0" for column in rule.columns))
    exit_counts = (
        tilt_counts.join(survival_by_account(labels), ACCOUNT)
        .groupBy(ever_tilted.alias("tilted"), "days")
        .agg(
            expr("count_if(NOT censored) AS quit_count"),
            expr("count_if(censored) AS censored_count"),
        )
    )
    group_window = Window.partitionBy("tilted")
    at_risk = expr("sum(quit_count + censored_count)").over(
        group_window.orderBy(desc("days"))
    )
    survival = product(expr("1 - quit_count / at_risk")).over(
        group_window.orderBy("days")
    )
    return exit_counts.withColumn("at_risk", at_risk).select(
        "tilted",
        "days",
        "at_risk",
        "quit_count",
        "censored_count",
        survival.alias("survival"),
    )


def feature_correlations(
    feature_table: DataFrame, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Compute each feature's mean by churn label and its Pearson correlation with churn."""
    feature_exprs = {feature: col(feature).cast("double") for feature in features}
    feature_stats = (
        feature_table.filter("churn IS NOT NULL")
        .select("churn", stack_columns(feature_exprs, "feature", "value"))
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            expr("count(*) AS account_count"),
            expr("avg(value) FILTER (WHERE churn = 1) AS churner_mean"),
            expr("avg(value) FILTER (WHERE churn = 0) AS stayer_mean"),
            when(
                expr("min(value) < max(value) AND min(churn) < max(churn)"),
                expr(
                    "covar_pop(value, churn) / (stddev_pop(value) * stddev_pop(churn))"
                ),
            ).alias("correlation"),
        )
    )
    one_row = feature_table.sparkSession.range(1, numPartitions=1)
    feature_names = one_row.select(explode(lit(list(features))).alias("feature"))
    return feature_names.join(feature_stats, "feature", "left").fillna(
        0, ["account_count"]
    )
