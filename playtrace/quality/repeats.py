"""Deduplication of redelivered records and detection of duplicate sequence numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, struct, xxhash64

from playtrace.names import ACCOUNT
from playtrace.operators.copies import split_duplicate_candidates
from playtrace.operators.keys import broadcast_if_small, semi_join_keys
from playtrace.sinks.workspace import materialize
from playtrace.sources.schemas import LOG_FIELDS


def first_deliveries(log: DataFrame) -> DataFrame:
    """Deduplicate on the log fields, keeping the first delivery and adding `copy_count`.

    Unique rows skip the shuffle. Duplicate candidates are aggregated, so map-side partial
    aggregation reduces large groups of duplicates before the shuffle.
    """
    deliveries = log.select(*LOG_FIELDS, "source_file", "received_at")
    candidates, unique_rows = split_duplicate_candidates(
        deliveries, LOG_FIELDS, materialize
    )
    # min(struct) uses sort-based aggregation; a leading hash key makes the comparisons cheap.
    deduplicated = (
        candidates.groupBy(xxhash64("seq", "time", ACCOUNT), *LOG_FIELDS)
        .agg(
            expr("min(struct(received_at, source_file)) AS first"),
            count("*").alias("copy_count"),
        )
        .select(*LOG_FIELDS, "first.source_file", "first.received_at", "copy_count")
    )
    return deduplicated.unionByName(unique_rows.selectExpr("*", "1L AS copy_count"))


def find_duplicate_event_numbers(log: DataFrame) -> DataFrame:
    """Report duplicate sequence numbers. A `variant_count` of 1 indicates exact duplicates.

    Counting by `seq` alone finds the few duplicate keys first, so the three distinct counts
    only run on the matching rows.
    """
    rows_with_seq = log.filter("seq IS NOT NULL")
    duplicate_keys = materialize(
        rows_with_seq.groupBy("seq").count().filter("count > 1").select("seq")
    )
    duplicate_rows = semi_join_keys(
        rows_with_seq, broadcast_if_small(duplicate_keys), ["seq"]
    )
    return duplicate_rows.groupBy("seq").agg(
        count("*").alias("row_count"),
        count_distinct(struct(*LOG_FIELDS)).alias("variant_count"),
        count_distinct(ACCOUNT).alias("account_count"),
        count_distinct("source_file").alias("file_count"),
    )
