"""A versioned Parquet table that supports atomic upserts by key."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playtrace.operators.keys import KeySet, semi_join_keys
from playtrace.paths import (
    list_finished_subfolders,
    mark_finished,
    qualify_path,
    delete_owned_folder,
    get_folder_size,
)
from playtrace.sinks.parquet import store

# Pending changes are merged once there are this many. The snapshot is only rewritten when they
# reach COMPACTION_RATIO of its size, so maintenance cost scales with the volume of changes.
MAX_PENDING_CHANGES = 8
COMPACTION_RATIO = 0.25


class _Version(NamedTuple):
    """The three parts of a version folder's name, such as `00000003-change-17`."""

    number: str
    kind: str
    label: str


class StoredTable:
    """A merge-on-read table stored as numbered folders: a full snapshot and subsequent changes.

    A change holds only new rows and the keys they replace, so upserting a small batch into a large
    table writes little data. Folders are immutable and become visible once marked finished, so an
    interrupted write leaves either the old table or the new one. Concurrent writers are not supported.

    A long-running writer deletes its own folders once two snapshots supersede them. Readers of
    the previous snapshot keep working, and folders from earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]) -> None:
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._written: dict[_Version, StructType] = {}

    def exists(self) -> bool:
        return bool(self._versions())

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label was committed. Used to make writes idempotent."""
        return any(version.label == label for version in self._versions())

    def read(self) -> DataFrame:
        snapshot, *changes = self._live_versions()
        snapshot_df = self._read(snapshot)
        if not changes:
            return snapshot_df
        changes_df = self._net_change(changes)
        changed_keys = KeySet(changes_df.select(*self.key).distinct())
        upserts_df = changes_df.filter("NOT key_only").select(*snapshot_df.columns)
        return changed_keys.outside(snapshot_df).unionByName(upserts_df)

    def overwrite(self, df: DataFrame, label: str = "all") -> None:
        """Replace the contents of the table with `df`."""
        old_snapshots = [
            version for version in self._written if version.kind == "snapshot"
        ]
        self._commit(df, "snapshot", label)
        for version in [
            v for v in self._written if old_snapshots and v < old_snapshots[-1]
        ]:
            delete_owned_folder(self.spark, self._path(version))
            del self._written[version]

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, label: str = "keys"
    ) -> None:
        """Insert or replace all rows for the keys in `df`, and delete keys found only in `clear`."""
        if not self.exists():
            self.overwrite(df, label)
            return
        change_df = df.withColumn("key_only", lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.key, lit(True).alias("key_only"))
            change_df = change_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(change_df, "change", label)
        snapshot, *changes = self._live_versions()
        if len(changes) < MAX_PENDING_CHANGES:
            return
        if self._bytes(changes) >= COMPACTION_RATIO * self._bytes([snapshot]):
            self.compact()
        else:
            self._commit(self._net_change(changes), "changes", "all")

    def compact(self) -> None:
        """Merge the pending changes into a new snapshot."""
        if len(self._live_versions()) > 1:
            self.overwrite(self.read())

    def publish(self, name: str) -> DataFrame:
        """Register the current version in the catalog as a table, or as a view if changes are pending."""
        snapshot, *changes = self._live_versions()
        catalog = self.spark.catalog
        sql_args = {"name": name}
        if catalog.tableExists(name):
            object_type = (
                "VIEW" if catalog.getTable(name).tableType == "VIEW" else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} IDENTIFIER(:name)", args=sql_args)
        if not changes:
            return catalog.createTable(
                name, self._path(snapshot), "parquet", self._read(snapshot).schema
            )
        self.spark.sql(
            f"CREATE VIEW {_quote_identifier(name)} AS {self._as_sql(snapshot, changes)}"
        )
        return self.spark.table(name)

    def _as_sql(self, snapshot: _Version, changes: Sequence[_Version]) -> str:
        """Build a SQL query that applies each change to the snapshot in order, replacing rows by key."""

        def format_table_ref(version: _Version) -> str:
            return f"parquet.{_quote_identifier(qualify_path(self.spark, self._path(version)))}"

        columns = ", ".join(map(_quote_identifier, self._read(snapshot).columns))
        keys = ", ".join(map(_quote_identifier, self.key))
        join_condition = " AND ".join(
            f"kept.{key} <=> changed.{key}" for key in map(_quote_identifier, self.key)
        )
        query = f"SELECT {columns} FROM {format_table_ref(snapshot)}"
        for change in changes:
            query = (
                f"SELECT * FROM ({query}) kept"
                f" ANTI JOIN (SELECT DISTINCT {keys} FROM {format_table_ref(change)}) changed ON {join_condition}"
                f" UNION ALL SELECT {columns} FROM {format_table_ref(change)} WHERE NOT key_only"
            )
        return query

    def _net_change(self, changes: Sequence[_Version]) -> DataFrame:
        """Merge the changes, keeping each key's rows from the latest version that contains it."""
        if len(changes) == 1:
            return self._read(changes[0])
        versioned_dfs = (
            self._read(v).withColumn("version", lit(int(v.number))) for v in changes
        )
        changes_df = reduce(DataFrame.unionByName, versioned_dfs)
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("version").alias("version")
        )
        return semi_join_keys(
            changes_df, latest_versions_df, [*self.key, "version"]
        ).drop("version")

    def _bytes(self, versions: Sequence[_Version]) -> int:
        return sum(
            get_folder_size(self.spark, self._path(version)) for version in versions
        )

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        latest_number = max(
            (int(version.number) for version in self._versions()), default=0
        )
        version = _Version(f"{latest_number + 1:08d}", kind, label)
        self._written[version] = store(df, self._path(version)).schema
        mark_finished(self.spark, self._path(version))

    def _versions(self) -> list[_Version]:
        names = list_finished_subfolders(self.spark, self.folder)
        return [_Version(*name.split("-", 2)) for name in names]

    def _live_versions(self) -> list[_Version]:
        """Return the latest snapshot and later changes, skipping those replaced by a merged change."""
        versions = self._versions()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.kind == "snapshot"
        ]
        if not snapshot_indices:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        snapshot, *changes = versions[snapshot_indices[-1] :]
        merged_indices = [
            i for i, version in enumerate(changes) if version.kind == "changes"
        ]
        return [snapshot, *changes[max(merged_indices, default=0) :]]

    def _path(self, version: _Version) -> str:
        return f"{self.folder}/{'-'.join(version)}"

    def _read(self, version: _Version) -> DataFrame:
        return self.spark.read.load(
            self._path(version), "parquet", self._written.get(version)
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
