"""Weighted SimHash fingerprints and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma (2007). The bits are split into blocks, and neighbours
differ in at most `radius` of them. There is one hash table per combination of the remaining blocks,
and a mask selects the bits that the table's permutation would move to the front.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    octet_length,
)

from playtrace.llm.documents import text, split_words
from playtrace.llm.hamming import BUCKET_LIMIT, find_candidate_buckets
from playtrace.llm.simhash import BITS, expand_duplicates, compute_simhashes
from playtrace.sinks.workspace import Materializer, materialize, steps

MAX_TERM_WEIGHT = 24


def fingerprint_documents(docs: DataFrame, ngram_size: int = 2) -> DataFrame:
    """Return `doc_id` and a 64-bit `fingerprint` for each row.

    Terms are n-grams of `ngram_size` lowercased words. Each occurrence of a term is weighted by its
    length in bytes, capped at `MAX_TERM_WEIGHT`. Length is a proxy for rarity, so a fingerprint
    depends only on its own text and can be compared across corpora.

    Texts without words, including nulls, get a zero fingerprint, and bits with tied votes are zero.
    Duplicate rows and null ids get their own results. Empty input returns an empty DataFrame.
    """
    simhashes = compute_simhashes(
        docs,
        split_words(lower(text())),
        ngram_size,
        lambda term: least(octet_length(term), lit(MAX_TERM_WEIGHT)),
    )
    return expand_duplicates(simhashes).select("key.doc_id", "fingerprint")


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for duplicates, about 0.5 for unrelated texts."""
    return 1 - bit_count(col(left_col).bitwiseXOR(col(right_col))) / BITS


def block_masks(radius: int, n_blocks: int) -> list[int]:
    """Return one bitmask for each way to exclude `radius` of the blocks."""
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    blocks = [
        2 ** (BITS * (i + 1) // n_blocks) - 2 ** (BITS * i // n_blocks)
        for i in range(n_blocks)
    ]
    return [sum(selected) for selected in combinations(blocks, n_blocks - radius)]


def count_neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    n_blocks: int = 6,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add neighbour statistics to materialized rows with `doc_id` and `fingerprint`.

    `n_near` counts the other rows within `radius` bits, and `first_near_id` is the smallest id among
    them and the row itself. Null ids are counted but ignored for the minimum. Identical fingerprints
    are searched once, and neighbours are counted within buckets, so no pairs are materialized.
    """
    with steps(fingerprints.sparkSession) as materializer:
        groups = materializer(_group_by_fingerprint(fingerprints))
        neighbour_stats = _find_neighbours(
            groups, radius, n_blocks, bucket_limit, materializer
        ).selectExpr(
            "fingerprint",
            "aggregate(near.size, 0L, (total, size) -> total + size) AS size",
            "array_min(near.first_id) AS first_id",
        )
        totals = materialize(
            groups.union(neighbour_stats)
            .groupBy("fingerprint")
            .agg(
                (F.sum("size") - 1).alias("n_near"),
                F.min("first_id").alias("first_near_id"),
            )
        )
    return fingerprints.drop("n_near", "first_near_id").join(
        totals, "fingerprint", "left"
    )


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    n_blocks: int = 6,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all pairs `fingerprint` < `other` within `radius` bits, with their Hamming `distance`."""
    with steps(fingerprints.sparkSession) as materializer:
        neighbours = _find_neighbours(
            materializer(_group_by_fingerprint(fingerprints)),
            radius,
            n_blocks,
            bucket_limit,
            materializer,
        )
        pairs = neighbours.select(
            "fingerprint", explode("near.fingerprint").alias("other")
        )
        distance = expr("bit_count(fingerprint ^ other)")
        return materialize(
            pairs.filter("fingerprint < other").withColumn("distance", distance)
        )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    grouped = fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return grouped.agg(count("*").alias("size"), F.min("doc_id").alias("first_id"))


def _find_neighbours(
    groups: DataFrame,
    radius: int,
    n_blocks: int,
    bucket_limit: int,
    materializer: Materializer,
) -> DataFrame:
    """Return each `fingerprint` with the groups `near` it. Each neighbour appears once across its rows."""
    buckets = find_candidate_buckets(
        groups, block_masks(radius, n_blocks), radius, materializer, bucket_limit
    )
    differing_bits = "(one.fingerprint ^ other.fingerprint)"
    neighbours_sql = f"""filter(members, other -> bit_count({differing_bits}) BETWEEN 1 AND {radius}
        AND forall(earlier, mask -> ({differing_bits} & mask) != 0))"""
    return buckets.selectExpr(f"""inline(filter(
            transform(members, one -> named_struct('fingerprint', one.fingerprint, 'near', {neighbours_sql})),
            found -> size(found.near) > 0))""")
