"""Find candidate duplicates without shuffling the unique rows that make up most of the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from playtrace.operators.keys import KeySet
from playtrace.sinks.workspace import Materializer


def split_duplicate_candidates(
    df: DataFrame,
    key_cols: Sequence[str],
    materialize: Materializer,
    existing_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate duplicates and unique rows, also checking against `existing_df`.

    Only a hash of `key_cols` is shuffled. Hashes can collide, so the caller must still compare
    the candidates on `key_cols`. `df` is scanned more than once.
    """
    digest = xxhash64(*key_cols).alias("digest")
    digests = df.select(digest)
    if existing_df is not None:
        digests = digests.union(existing_df.select(digest))
    duplicate_digests = materialize(
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df, unique_df = KeySet(duplicate_digests).split(df.select("*", digest))
    return candidates_df.drop("digest"), unique_df.drop("digest")
