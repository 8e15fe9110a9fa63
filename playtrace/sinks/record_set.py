"""An append-only, deduplicating sink for streams where duplicates can arrive arbitrarily late."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, xxhash64

from playtrace.operators.copies import split_duplicate_candidates
from playtrace.operators.keys import KeySet, anti_join_keys
from playtrace.paths import list_finished_subfolders, is_finished, mark_finished
from playtrace.sinks.parquet import store
from playtrace.sinks.workspace import steps


class RecordSet:
    """Stores records deduplicated across micro-batches, with one Parquet directory per batch.

    Duplicates are looked up in the output rather than in executor state, so history adds no cost
    until a late row refers to it. Records must have a `date` column that is equal for duplicates.
    Files are sorted by it, and a lookup reads only the dates in the current batch. The scan is
    also filtered by the batch's keys, so the history is never shuffled. Within a batch, only
    duplicate candidates are shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._schema = None

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct rows not already stored. `df` is read more than once."""
        with steps(self.spark) as materialize:
            has_history = list_finished_subfolders(self.spark, self.folder)
            existing = (
                materialize(self.resembling(df, df.columns)) if has_history else None
            )
            candidates, unique_rows = split_duplicate_candidates(
                df, df.columns, materialize, existing
            )
            deduplicated = candidates.distinct()
            if has_history:
                deduplicated = anti_join_keys(deduplicated, existing, df.columns)
            return self.append(unique_rows.union(deduplicated), batch_id)

    def resembling(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return all stored records matching `df` on date and key. May include false positives."""
        key_hash = xxhash64(*key_cols).alias("digest")
        existing = self.read().filter(_build_date_filter(df)).select("*", key_hash)
        candidates, _ = KeySet(df.select(key_hash).distinct()).split(existing)
        return candidates.drop("digest")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the batch without deduplicating. Replayed batches are not rewritten."""
        batch_name = f"{batch_id:010d}"
        self._schema = df.schema
        if not is_finished(self.spark, f"{self.folder}/{batch_name}"):
            store(df.sortWithinPartitions("date"), f"{self.folder}/{batch_name}")
            mark_finished(self.spark, f"{self.folder}/{batch_name}")
        return self._read([batch_name])

    def read(self) -> DataFrame:
        return self._read(list_finished_subfolders(self.spark, self.folder))

    def _read(self, batch_names: Sequence[str]) -> DataFrame:
        if not batch_names:
            raise FileNotFoundError(f"no records have been stored in {self.folder}")
        paths = [f"{self.folder}/{batch_name}" for batch_name in batch_names]
        return self.spark.read.load(paths, "parquet", self._schema)


def _build_date_filter(df: DataFrame) -> Column:
    """Build a filter on the dates in `df` that supports Parquet predicate pushdown."""
    dates = [date for (date,) in df.select("date").distinct().collect()]
    date_matches = col("date").isin([date for date in dates if date is not None])
    return date_matches | isnull("date") if None in dates else date_matches
