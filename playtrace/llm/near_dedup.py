"""Near-duplicate clustering using SimHash fingerprints and covering LSH (Pagh, 2016)."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from playtrace.llm.documents import document_key, to_keyed_rows, text, split_words
from playtrace.llm.hamming import BUCKET_LIMIT, find_candidate_buckets
from playtrace.llm.simhash import BITS, expand_duplicates, compute_simhashes
from playtrace.operators.components import connected_components
from playtrace.sinks.workspace import Materializer, materialize, steps

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row.

    The fingerprint is the SimHash of equally weighted shingles after lowercasing ASCII letters. Two
    fingerprints match if their Hamming distance is at most `max_distance`, with no false negatives.
    `component_id` is the smallest document id in the connected component.

    Texts without words, including nulls, have fingerprint zero and are matched as usual. Rows with
    null ids are also clustered, but `component_id` is null only if all ids in the component are.
    Duplicate rows each get an output row, and empty input produces an empty result.
    """
    clustered = expand_duplicates(_assign_components(docs, shingle_words, max_distance))
    return clustered.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `cluster_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by the smallest text hash, then row hash.
    """
    representatives = _assign_components(docs, shingle_words, max_distance).filter(
        "key = first"
    )
    keyed_rows = to_keyed_rows(docs, document_key())
    unique_rows = keyed_rows.join(
        representatives.filter("copies = 1"), "key", "left_semi"
    ).select("row")
    duplicate_keys = representatives.filter("copies > 1")
    if duplicate_keys.isEmpty():
        return unique_rows.select("row.*")
    first_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduped = (
        keyed_rows.join(duplicate_keys, "key", "left_semi")
        .groupBy("key")
        .agg(first_row)
        .select("row")
    )
    return unique_rows.union(deduped).select("row.*")


def covering_masks(radius: int) -> list[int]:
    """Build bit masks such that any set of `radius` bits is excluded by at least one mask.

    Each bit position is assigned a non-zero binary vector of length `radius + 1`. Mask v selects
    the positions whose vector has an odd dot product with v, about half of them. For any `radius`
    vectors, some v has an even dot product with all of them.
    """
    if radius < 0:
        raise ValueError("the distance cannot be negative")
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(
            2**bit
            for bit in range(BITS)
            if (vectors[bit % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    checkpoint: Materializer,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return the component label (`leader`) of each `fingerprint` that matches a different one."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _spanning_forest(bucket.values.to_numpy(), radius)
                for bucket in batch[0]
            ]
            if forests:
                src, dst = np.concatenate(forests, axis=1)
                yield pa.record_batch({"one": src, "other": dst})

    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    buckets = find_candidate_buckets(
        distinct, covering_masks(radius), radius, checkpoint, bucket_limit
    )
    edges = buckets.select("members.fingerprint").mapInArrow(
        build_edges, "one long, other long"
    )
    return connected_components(edges, checkpoint).toDF("fingerprint", "leader")


def _spanning_forest(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return a spanning forest of a bucket's matches: at most one edge per fingerprint, not per pair."""
    fingerprints = np.sort(fingerprints)
    diff_bits = (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    for _ in range(radius):
        diff_bits &= diff_bits - np.uint64(1)
    adjacency = diff_bits == 0
    roots = np.arange(len(fingerprints))
    while True:
        min_roots = np.where(adjacency, roots, len(fingerprints)).min(axis=1)
        if np.array_equal(min_roots, roots):
            edges = np.stack([fingerprints[roots], fingerprints])
            return edges[:, edges[0] != edges[1]]
        roots = min_roots[min_roots]


def _ascii_lower(column: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses `lower`; otherwise 26 replacements outperform `translate`."""
    replaced = column
    for letter in string.ascii_uppercase:
        replaced = replace(replaced, lit(letter), lit(letter.lower()))
    return when(octet_length(column) == length(column), lower(column)).otherwise(
        replaced
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the `compute_simhashes` rows with their component's representative key (`first`)."""
    with steps(docs.sparkSession) as checkpoint:
        tokens = split_words(_ascii_lower(text()))
        fingerprints = checkpoint(
            compute_simhashes(docs, tokens, shingle_words, lambda _: lit(1))
        )
        components = cluster_fingerprints(fingerprints, max_distance, checkpoint)
        clustered = checkpoint(
            fingerprints.join(components, "fingerprint", "left").withColumn(
                "leader", coalesce("leader", "fingerprint")
            )
        )
        min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("first")
        representatives = checkpoint(clustered.groupBy("leader").agg(min_key))
        return materialize(clustered.join(representatives, "leader").drop("leader"))
