"""Weekly walk-forward backtesting of a churn model, using only data available at each cutoff."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, date_add, lit, when

from playtrace.concurrency import map_concurrently
from playtrace.features.snapshots import SNAPSHOT_FEATURES
from playtrace.models.evaluation import EvaluationResult, evaluate_classifier
from playtrace.models.training import fit_probability
from playtrace.names import ACCOUNT
from playtrace.sinks.workspace import materialize, materialize_with_metrics


def with_lapse_labels(snapshots: DataFrame, days: DataFrame, weeks: int) -> DataFrame:
    """Add the `lapsed` label: 1 if the account has no active `days` for `weeks` after the cutoff.

    Snapshots whose label window extends past the end of the log are censored, so they are dropped.
    """
    lookback_expr = f"explode(sequence(0, {7 * (weeks - 1)}, 7)) AS back"
    active_labels = (
        days.selectExpr(ACCOUNT, "trunc(date, 'week') AS monday", lookback_expr)
        .selectExpr(ACCOUNT, "date_sub(monday, back) AS cutoff", "0 AS lapsed")
        .distinct()
    )
    is_observed = date_add("cutoff", 7 * weeks - 1) <= days.agg(F.max("date")).scalar()
    return (
        snapshots.filter(is_observed)
        .join(active_labels, [ACCOUNT, "cutoff"], "left")
        .fillna(1, "lapsed")
    )


def walk_forward(
    snapshots: DataFrame, days: DataFrame, weeks: int = 2
) -> EvaluationResult:
    """Predict each snapshot's `lapse_probability`, training only on outcomes known by its cutoff.

    Labels are derived from the log, so none need to be supplied. Metrics are reported per cutoff.
    """
    examples, stats = materialize_with_metrics(
        with_lapse_labels(snapshots, materialize(days), weeks),
        collect_set("cutoff").alias("cutoffs"),
    )
    horizon = timedelta(weeks=weeks)
    test_cutoffs = [
        cutoff
        for cutoff in stats["cutoffs"]
        if cutoff - horizon >= min(stats["cutoffs"])
    ]

    def predict(cutoff: date) -> Column:
        train_df = examples.filter(col("cutoff") <= cutoff - horizon)
        prediction = fit_probability(train_df, "lapsed", SNAPSHOT_FEATURES)
        return when(col("cutoff") == cutoff, prediction)

    predictions = map_concurrently(snapshots.sparkSession, predict, test_cutoffs)
    probability = coalesce(*predictions, lit(None).cast("double")).alias(
        "lapse_probability"
    )
    scored = examples.filter(col("cutoff").isin(test_cutoffs)).select(
        ACCOUNT, "cutoff", "lapsed", probability
    )
    metrics = evaluate_classifier(scored, "lapsed", "lapse_probability", per=["cutoff"])
    return EvaluationResult(scored, metrics)
