"""Consistency checks to run before joining labels to the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, first, lower, trim

from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_has_account


def label_coverage(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Report whether the label join would drop, duplicate or potentially mislabel each account."""
    event_counts = (
        filter_has_account(events).groupBy(ACCOUNT).agg(count("*").alias("event_count"))
    )
    label_stats = (
        filter_has_account(labels)
        .groupBy(ACCOUNT)
        .agg(
            count("*").alias("label_rows"),
            expr("min(struct(churn_yn, survival_time)) AS least_label"),
            expr("max(struct(churn_yn, survival_time)) AS greatest_label"),
        )
    )
    return event_counts.join(label_stats, ACCOUNT, "full").selectExpr(
        ACCOUNT,
        "coalesce(event_count, 0) AS event_count",
        "coalesce(label_rows, 0) AS label_rows",
        """CASE WHEN label_rows IS NULL THEN 'unlabelled'
                WHEN event_count IS NULL THEN 'no_events'
                WHEN least_label != greatest_label THEN 'conflicting'
                WHEN label_rows > 1 THEN 'repeated'
                WHEN least_label.churn_yn IN ('0', '1') THEN 'ok'
                ELSE 'invalid' END AS status""",
    )


def find_id_variants(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Find account IDs that differ only in case or leading and trailing spaces.

    All jobs match IDs exactly, so variants split a player's events or fail to join to their label.
    `main_account_id` is the variant with the most log rows, with ties broken by the smallest ID.
    """
    occurrences = log.selectExpr(ACCOUNT, "true AS in_log").union(
        labels.selectExpr(ACCOUNT, "false")
    )
    id_counts = (
        filter_has_account(occurrences)
        .groupBy(ACCOUNT)
        .agg(
            expr("count_if(in_log) AS log_rows"),
            expr("count_if(NOT in_log) AS label_rows"),
        )
        .withColumn("plain_id", lower(trim(ACCOUNT)))
    )
    variant_window = (
        Window.partitionBy("plain_id")
        .orderBy(desc("log_rows"), ACCOUNT)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return id_counts.select(
        ACCOUNT,
        first(ACCOUNT).over(variant_window).alias("main_account_id"),
        count("*").over(variant_window).alias("variant_count"),
        "log_rows",
        "label_rows",
    ).filter("variant_count > 1")
