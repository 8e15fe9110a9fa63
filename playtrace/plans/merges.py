"""Merge incremental deliveries into the log and label tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_has_account
from playtrace.operators.keys import (
    broadcast_if_small,
    key_join_condition,
    semi_join_keys,
)
from playtrace.sinks.parquet import store
from playtrace.sinks.stored_table import StoredTable
from playtrace.sinks.workspace import Materializer, materialize, staged, steps


def log_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the log table, keyed by event sequence number for upserts."""
    return StoredTable(spark, folder, key=["seq"])


def label_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the label table, keyed by account for upserts."""
    return StoredTable(spark, folder, key=[ACCOUNT])


def get_latest_rows(
    delivery: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the most recently received rows for each non-null `seq`, including ties.

    Only a duplicated `seq` can have outdated rows, so the anti join is limited to those keys.
    """
    keyed_rows = delivery.filter("seq IS NOT NULL")
    seq_stats = keyed_rows.groupBy(col("seq").alias("repeated_seq")).agg(
        expr("max(received_at) AS latest"), expr("count(*) AS row_count")
    )
    duplicate_keys = broadcast_if_small(
        materializer(seq_stats.filter("row_count > 1").drop("row_count"))
    )
    is_outdated = key_join_condition("seq", "repeated_seq") & ~key_join_condition(
        "received_at", "latest"
    )
    return keyed_rows.join(duplicate_keys, is_outdated, "left_anti")


def merge_delivery(log: StoredTable, delivery: DataFrame, quarantine_path: str) -> None:
    """Upsert the delivery's latest rows into the log by `seq`.

    Rows with a null `seq` never match and would be duplicated on reruns, so they are quarantined.
    """
    store(delivery.filter("seq IS NULL"), quarantine_path)
    with steps(log.spark) as materializer:
        log.upsert(get_latest_rows(delivery, materializer))


def with_empty_revision(labels: DataFrame) -> DataFrame:
    """Add a null `revision_id` to labels for their initial load."""
    return labels.withColumn("revision_id", lit(None).cast("bigint"))


def merge_revisions(labels: StoredTable, revisions: DataFrame) -> None:
    """Upsert each revised account's label from its latest revision, or delete it if withdrawn.

    Each account's latest revision is stored alongside the labels, even if it is a withdrawal, so
    that a late-arriving older revision cannot override it.
    """
    fields = ("revised_at", "revision_id", "withdrawn", "churn_yn", "survival_time")
    revision_table = StoredTable(
        labels.spark, f"{labels.folder}/deciding_revisions", [ACCOUNT]
    )
    candidates = filter_has_account(revisions).select(ACCOUNT, *fields)
    if revision_table.exists():
        candidates = candidates.unionByName(
            semi_join_keys(
                revision_table.read(), candidates.select(ACCOUNT).distinct(), [ACCOUNT]
            )
        )
    per_account = candidates.groupBy(ACCOUNT).agg(
        F.max(struct(*fields)).alias("latest")
    )
    with staged(per_account.select(ACCOUNT, "latest.*")) as latest_revisions:
        revision_table.upsert(latest_revisions)
        active_labels = latest_revisions.filter("NOT withdrawn").drop(
            "revised_at", "withdrawn"
        )
        labels.upsert(active_labels, clear=latest_revisions.filter("withdrawn"))
