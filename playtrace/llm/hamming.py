"""Hash tables over masked fingerprints, with bounded bucket sizes and no false negatives."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    posexplode,
    struct,
)

from playtrace.llm.simhash import BITS
from playtrace.sinks.workspace import Materializer

BUCKET_LIMIT = 256


def find_candidate_buckets(
    members: DataFrame,
    masks: Sequence[int],
    radius: int,
    materializer: Materializer,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group `members` (materialized, unique by `fingerprint`) into buckets of 2 to `bucket_limit` rows.

    Two fingerprints that match under a mask and differ in at most `radius` bits share a bucket.
    In exactly one such bucket they differ under all of its `earlier` masks.

    Oversized buckets are split rather than truncated. The bits that vary within the bucket are
    assigned round-robin to `radius + 1` blocks, and each block keys its own table. Neighbours match
    on at least one block, and every split reduces the number of varying bits.
    """
    if bucket_limit < 2**radius:
        raise ValueError(
            f"buckets must hold at least {2**radius} members at this radius"
        )
    table_masks = array(
        *(lit(mask - (mask >> (BITS - 1) << BITS)).cast("long") for mask in masks)
    )
    entries = members.select(
        struct("*").alias("member"), posexplode(table_masks).alias("table", "mask")
    ).selectExpr(
        "member",
        "table",
        "bigint(table) AS path",
        "member.fingerprint & mask AS bits",
        "cast(array() AS array<bigint>) AS skipped",
    )
    within_limit_dfs = []
    while True:
        bucket_stats = entries.groupBy("path", "bits").agg(
            count("*").alias("size"),
            expr("bit_or(member.fingerprint) ^ bit_and(member.fingerprint) AS varying"),
        )
        # Materialize the bucket stats so the join gets its own shuffle, which Spark can split on skew.
        bucketed = materializer(
            entries.join(
                materializer(bucket_stats.filter("size > 1")), ["path", "bits"]
            )
        )
        within_limit_dfs.append(bucketed.filter(col("size") <= bucket_limit))
        oversized = bucketed.filter(col("size") > bucket_limit)
        if oversized.isEmpty():
            break
        entries = _split_oversized_buckets(oversized, radius + 1)
    buckets = reduce(DataFrame.union, within_limit_dfs).groupBy(
        "path", "bits", "table", "skipped"
    )
    return buckets.agg(collect_list("member").alias("members")).select(
        "members",
        concat(F.slice(table_masks, 1, col("table")), "skipped").alias("earlier"),
    )


def _split_oversized_buckets(oversized: DataFrame, n_blocks: int) -> DataFrame:
    single_bit_masks = (
        f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    )
    block_masks = f"""transform(sequence(0, {n_blocks - 1}), part -> aggregate(
        filter(singles, (single, i) -> i % {n_blocks} = part), 0L, (block, single) -> block | single))"""
    return (
        oversized.selectExpr(
            "*",
            f"filter({single_bit_masks}, single -> (varying & single) != 0) AS singles",
        )
        .selectExpr("*", f"{block_masks} AS blocks")
        .selectExpr("*", "posexplode_outer(blocks) AS (part, block)")
        .selectExpr(
            "member",
            "table",
            "xxhash64(path, part) AS path",
            "bits | (member.fingerprint & block) AS bits",
            "concat(skipped, slice(blocks, 1, part)) AS skipped",
        )
    )
