"""Evaluation metrics for predictions on held-out accounts."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr

from playtrace.sinks.parquet import store

logger = logging.getLogger(__name__)

# Predictions are binned so that ranking metrics can use counts instead of pairwise comparisons.
# Pairs in the same bin count as ties, so these metrics are reported as approximate.
PROBABILITY_BINS = 10_000
BINS_PER_LOG_DAY = 200


class EvaluationResult(NamedTuple):
    """Predictions and their `quality` metrics, which have one row per model."""

    predictions: DataFrame
    quality: DataFrame

    def reported(self, output_dir: str) -> DataFrame:
        """Write the metrics to `<output_dir>/quality`, log them, and return the predictions."""
        for metrics in store(self.quality, f"{output_dir}/quality").collect():
            logger.info("held-out quality: %s", metrics.asDict())
        return self.predictions


def evaluate_classifier(
    predictions: DataFrame,
    label_col: str,
    *probability_cols: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate ROC AUC, Brier score and calibration for each probability column."""
    bins = (
        predictions.select(
            *per, col(label_col).cast("int").alias("label"), *probability_cols
        )
        .unpivot([*per, "label"], list(probability_cols), "model", "p")
        .groupBy("model", *per, expr(f"floor(p * {PROBABILITY_BINS}) AS class"))
        .agg(
            expr("sum(label) AS yes"),
            expr("sum(1 - label) AS no"),
            expr("sum(p) AS expected"),
            expr("sum(pow(p - label, 2)) AS error"),
        )
    )
    concordant_pairs = "sum(yes * (no_so_far - no / 2))"
    cumulative_negatives = F.sum("no").over(
        Window.partitionBy("model", *per).orderBy("class")
    )
    return (
        bins.withColumn("no_so_far", cumulative_negatives)
        .groupBy("model", *per)
        .agg(
            expr("sum(yes + no) AS row_count"),
            expr(
                f"try_divide({concordant_pairs}, 1D * sum(yes) * sum(no)) AS approx_auc"
            ),
            expr("sum(error) / sum(yes + no) AS brier_score"),
            expr("sum(expected) / sum(yes + no) AS mean_probability"),
            expr("sum(yes) / sum(yes + no) AS positive_share"),
        )
    )


def evaluate_survival(predictions: DataFrame) -> DataFrame:
    """Approximate the concordance index: the fraction of comparable pairs ranked correctly."""
    bin_counts = predictions.groupBy(
        "days", expr(f"floor(log1p(predicted_days) * {BINS_PER_LOG_DAY}) AS class")
    ).agg(expr("count(*) AS accounts"), expr("count_if(NOT censored) AS quit"))
    bins = bin_counts.agg(collect_set("class")).scalar()
    grid = (
        bin_counts.select("days")
        .distinct()
        .withColumn("classes", bins)
        .selectExpr("days", "explode(classes) AS class")
        .join(bin_counts, ["days", "class"], "left")
        .fillna(0)
    )
    at_risk = F.sum("accounts").over(Window.partitionBy("class").orderBy(desc("days")))
    duration_window = Window.partitionBy("days")
    cumulative_survivors = F.sum("longer").over(duration_window.orderBy(desc("class")))
    return (
        grid.withColumn("longer", (at_risk - col("accounts")).cast("double"))
        .withColumn("in_order", cumulative_survivors - col("longer") / 2)
        .withColumn("outlasting", F.sum("longer").over(duration_window))
        .selectExpr(
            "sum(accounts) AS row_count",
            "try_divide(sum(quit * in_order), sum(quit * outlasting)) AS approx_concordance",
        )
    )
