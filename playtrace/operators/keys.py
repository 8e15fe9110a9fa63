"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from playtrace.sinks.workspace import Materializer

# Far above Spark's broadcast threshold, because broadcasting the keys avoids shuffling the log.
KEYS_MAX_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 96

# Each Bloom filter block has eight 64-bit words, and a key sets one bit per word. At 32 keys per
# block, the false positive rate is about 0.1%. The filter is capped at roughly 100 MB; beyond its
# capacity, the false positive rate increases.
FILTER_MAX_BLOCKS = 2**20
_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 8


def semi_join_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys_df`."""
    return _join_on_keys(df, keys_df, key, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys_df`."""
    return _join_on_keys(df, keys_df, key, "left_anti")


def key_join_condition(left: str, right: str) -> Column:
    """Build a null-safe join condition that lets Spark split skewed partitions.

    Skew join optimisation applies only to shuffles used solely by the join. Null-safe keys are
    hashed differently, so an aggregation before or after the join cannot reuse its shuffle.
    """
    return expr(f"{left} <=> {right}")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Measure materialized keys and add a broadcast hint if they fit; if not, the join shuffles."""
    _, size_bytes = _estimate_broadcast_size(keys_df)
    return broadcast(keys_df) if size_bytes <= KEYS_MAX_BYTES else keys_df


def broadcast_if_estimate_fits(df: DataFrame, count: int, width: int) -> DataFrame:
    """Like `broadcast_if_small`, for data known to have at most `count` rows of `width` bytes."""
    return broadcast(df) if count * (width + _BYTES_PER_ENTRY) <= KEYS_MAX_BYTES else df


class KeySet:
    """A set of distinct keys for filtering a much larger table with minimal shuffling.

    Small key sets are broadcast. For larger ones, a Bloom filter is broadcast to prefilter rows for
    an exact join. The columns of `keys_df` define the join key. Both inputs are scanned repeatedly.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._key = keys_df.columns
        self._count, size_bytes = _estimate_broadcast_size(keys_df)
        self._fits = size_bytes <= KEYS_MAX_BYTES
        self._keys = broadcast(keys_df) if self._fits else keys_df

    def split(
        self, df: DataFrame, materialize: Materializer | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate matches and rows that definitely match no key.

        Pass `materialize` to build the Bloom filter once instead of in every downstream job.
        """
        if self._fits:
            return semi_join_keys(df, self._keys, self._key), anti_join_keys(
                df, self._keys, self._key
            )
        if df.select(*self._key).dtypes != self._keys.dtypes:
            # Skip the Bloom filter: equal values of different types hash differently.
            return df, df.limit(0)
        blocks, might_contain = self._bloom_filter()
        blocks = broadcast(materialize(blocks) if materialize else blocks)
        return df.join(blocks, might_contain, "left_semi"), df.join(
            blocks, might_contain, "left_anti"
        )

    def inside(self, df: DataFrame, materialize: Materializer) -> DataFrame:
        """Like `semi_join_keys`, but shuffles only keys, to find Bloom filter false positives."""
        candidates_df, _ = self.split(df, materialize)
        if self._fits:
            return candidates_df
        false_positives = materialize(
            anti_join_keys(
                candidates_df.select(*self._key).distinct(), self._keys, self._key
            )
        )
        return anti_join_keys(
            candidates_df, broadcast_if_small(false_positives), self._key
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Like `anti_join_keys`, but shuffles only the rows that pass the Bloom filter."""
        candidates_df, unmatched_df = self.split(df)
        return (
            unmatched_df
            if self._fits
            else unmatched_df.union(
                anti_join_keys(candidates_df, self._keys, self._key)
            )
        )

    def _bloom_filter(self) -> tuple[DataFrame, list[Column]]:
        """Build the Bloom filter blocks and the join condition that tests membership."""
        # Use an odd block count so that the block index depends on all bits of the hash.
        num_blocks = min(self._count // _KEYS_PER_BLOCK, FILTER_MAX_BLOCKS) | 1
        word_shifts = {f"filter_word_{n}": 6 * n for n in range(_WORDS_PER_BLOCK)}
        key_hash = xxhash64(*self._key)

        def bit_mask(hash_col: Column, word: str) -> Column:
            bit_index = (
                shiftright(hash_col, word_shifts[word]).bitwiseAND(63).cast("int")
            )
            return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

        # Shuffle the raw hashes, since partial aggregation would expand each to a whole block.
        hashes = self._keys.select(
            key_hash.alias("hash"), pmod(key_hash, num_blocks).alias("filter_block")
        )
        blocks = (
            hashes.repartition("filter_block")
            .groupBy("filter_block")
            .agg(
                *(
                    bit_or(bit_mask(col("hash"), word)).alias(word)
                    for word in word_shifts
                )
            )
        )
        has_bits = [
            col(word).bitwiseAND(bit_mask(key_hash, word)) != 0 for word in word_shifts
        ]
        return blocks, [pmod(key_hash, num_blocks) == col("filter_block"), *has_bits]


def _estimate_broadcast_size(keys_df: DataFrame) -> tuple[int, int]:
    """Return the key count and the estimated broadcast size in bytes."""
    entry_bytes = octet_length(concat_ws("", *keys_df.columns)) + _BYTES_PER_ENTRY
    count, size_bytes = keys_df.agg(F.count("*"), F.sum(entry_bytes)).first()
    return count, size_bytes or 0


def _join_on_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    right_df = keys_df.selectExpr(*(f"{column} AS wanted_{column}" for column in key))
    return df.join(
        right_df,
        [key_join_condition(column, f"wanted_{column}") for column in key],
        how,
    )
