"""Detection of week-over-week feature drift, which degrades model performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playtrace.features.snapshots import SNAPSHOT_FEATURES
from playtrace.functions.reshape import stack_columns

# Conventional thresholds for the population stability index (PSI).
SHIFTING_FROM, SHIFTED_FROM = 0.1, 0.25


def feature_drift(
    snapshots: DataFrame, features: Sequence[str] = SNAPSHOT_FEATURES
) -> DataFrame:
    """Compute each count feature's PSI (`stability_index`) per cutoff against the previous week.

    Values are grouped into fixed bins (0, 1, 2-3, 4-7, ...) so that weeks are comparable.
    Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty in either week.
    """
    feature_cols = {name: col(name).cast("bigint") for name in features}
    bin_counts = (
        snapshots.select("cutoff", stack_columns(feature_cols, "feature", "value"))
        .groupBy(
            "cutoff", "feature", expr("if(value = 0, 0, length(bin(value))) AS class")
        )
        .count()
        .selectExpr(
            "feature",
            "class",
            "stack(2, cutoff, count, 0L, date_add(cutoff, 7), 0L, count) AS (cutoff, now, before)",
        )
        .groupBy("cutoff", "feature", "class")
        .agg(expr("sum(now) AS now"), expr("sum(before) AS before"))
    )
    feature_window = Window.partitionBy("cutoff", "feature")
    share_cols = {
        f"{week}_share": (col(week) + 0.5) / F.sum(col(week) + 0.5).over(feature_window)
        for week in ("now", "before")
    }
    return (
        bin_counts.withColumns(share_cols)
        .groupBy("cutoff", "feature")
        .agg(
            expr("sum(now) AS account_count"),
            expr("sum(before) AS previous_count"),
            expr(
                "sum((now_share - before_share) * ln(now_share / before_share)) AS stability_index"
            ),
        )
        .filter("account_count > 0 AND previous_count > 0")
        .selectExpr(
            "*",
            f"""CASE WHEN stability_index >= {SHIFTED_FROM} THEN 'shifted'
                     WHEN stability_index >= {SHIFTING_FROM} THEN 'shifting'
                     ELSE 'stable' END AS verdict""",
        )
    )
