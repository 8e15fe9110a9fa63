"""Publish validated dictionaries and apply new versions to stored events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from playtrace.functions.parsing import to_integer
from playtrace.names import ACCOUNT
from playtrace.sinks.parquet import store
from playtrace.sinks.stored_table import StoredTable
from playtrace.sinks.workspace import materialize, materialize_with_metrics
from playtrace.sources.dictionaries import filter_valid_entries
from playtrace.sources.schemas import CONSOLIDATED_SCHEMA

logger = logging.getLogger(__name__)


def publish_dictionary(entries: DataFrame, out: str) -> DataFrame:
    """Write valid entries to `<out>/dictionary` and invalid ones to `<out>/rejected`."""
    entries, metrics = materialize_with_metrics(
        entries, expr("count_if(status != 'ok') AS rejected")
    )
    accepted = store(filter_valid_entries(entries), f"{out}/dictionary")
    rejected = store(entries.filter("status != 'ok'"), f"{out}/rejected")
    if metrics["rejected"]:
        logger.warning(
            "%d unusable entries are listed in %s/rejected", metrics["rejected"], out
        )
    return accepted.withColumn("status", lit("ok")).unionByName(rejected)


def decoded_event_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the consolidated event table, keyed by its two code dictionary lookup columns."""
    return StoredTable(spark, folder, key=["log_detail_name", "log_detail_code"])


def diff_code_dictionaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries added, removed or reworded between two code dictionary versions."""
    join_keys = ["category", "code"]
    before = old.selectExpr(
        *join_keys, "code_description AS old_description", "true AS in_old"
    )
    after = new.selectExpr(
        *join_keys, "code_description AS new_description", "true AS in_new"
    )
    diff = before.join(after, join_keys, "full").selectExpr(
        *join_keys,
        """CASE WHEN in_old IS NULL THEN 'added'
                WHEN in_new IS NULL THEN 'removed'
                WHEN old_description IS DISTINCT FROM new_description THEN 'reworded'
           END AS change""",
        "old_description",
        "new_description",
    )
    return diff.filter("change IS NOT NULL")


def apply_dictionary_update(
    events: StoredTable, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Upsert only the affected events, and return event and account counts per changed entry."""
    changes = materialize(diff_code_dictionaries(old, new))
    join_condition = expr("log_detail_name = category") & (
        to_integer("log_detail_code") == col("code")
    )
    affected = (
        events.read().drop("code", "code_description").join(changes, join_condition)
    )
    redecoded = affected.withColumns(
        {
            "code": expr("if(change = 'removed', NULL, code)"),
            "code_description": col("new_description"),
        }
    )
    events.upsert(redecoded.select(*CONSOLIDATED_SCHEMA.names))
    return affected.groupBy(*changes.columns).agg(
        count("*").alias("event_count"), count_distinct(ACCOUNT).alias("account_count")
    )
