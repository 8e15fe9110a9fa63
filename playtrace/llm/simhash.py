"""SimHash (Charikar, 2002): each fingerprint bit is a weighted majority over the term hashes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    posexplode_outer,
    size,
    transform,
    when,
    xxhash64,
)

from playtrace.llm.documents import bind, document_key

BITS = 64

# Each 64-bit sum packs the counters for two hash bits, one in each 32-bit half.
_HALF_BITS = BITS // 2


def compute_simhashes(
    docs: DataFrame,
    words: Column,
    shingle_size: int,
    weight_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the `key`, `fingerprint` and row count (`copies`) of each distinct document.

    Terms are all space-joined shingles of `shingle_size` words, including duplicates; a shorter
    text yields a single term. A bit is set if the terms whose XXH64 hash (seed 42) has that bit set
    outweigh the rest, so a text without words gets zero. Weights are partially aggregated before
    the shuffle, in generated code.
    """
    if shingle_size < 1:
        raise ValueError("a term needs at least one word")

    def build_shingles(all_words: Column) -> Column:
        shingle_count = greatest(size(all_words) - shingle_size + 1, lit(1))
        return transform(
            F.slice(all_words, 1, shingle_count),
            lambda word, index: concat_ws(
                " ",
                word,
                *(get(all_words, index + offset) for offset in range(1, shingle_size)),
            ),
        )

    weighted_hashes = (
        docs.select(
            document_key().alias("key"), bind(words, build_shingles).alias("terms")
        )
        .select("key.*", posexplode_outer("terms").alias("place", "term"))
        .select(
            "doc_id",
            "digest",
            (coalesce("place", lit(0)) == 0).alias("opens_row"),
            xxhash64("term").alias("hash"),
            when(col("term").isNull(), 0)
            .otherwise(weight_fn(col("term")))
            .alias("weight"),
        )
    )
    weight_sums = weighted_hashes.groupBy("doc_id", "digest").agg(
        count_if("opens_row").alias("copies"),
        F.sum("weight").alias("total"),
        *(
            expr(
                f"sum((shiftright(hash, {bit}) & {2**_HALF_BITS + 1}) * weight) AS ayes_{bit}"
            )
            for bit in range(_HALF_BITS)
        ),
    )
    bit_weights = [f"(ayes_{bit} & {2**_HALF_BITS - 1})" for bit in range(_HALF_BITS)]
    bit_weights += [
        f"shiftright(ayes_{bit}, {_HALF_BITS})" for bit in range(_HALF_BITS)
    ]
    fingerprint = f"""aggregate(
        array({", ".join(reversed(bit_weights))}), 0L,
        (higher, ayes) -> shiftleft(higher, 1) | int(ayes > total - ayes))"""
    return weight_sums.selectExpr(
        "struct(doc_id, digest) AS key", f"{fingerprint} AS fingerprint", "copies"
    )


def expand_duplicates(documents: DataFrame) -> DataFrame:
    """Repeat each document row `copies` times."""
    return documents.withColumn("copy", expr("explode(sequence(1L, copies))")).drop(
        "copy"
    )


def as_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))
