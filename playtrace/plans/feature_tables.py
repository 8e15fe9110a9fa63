"""Build the four feature tables and refresh them incrementally after a delivery."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from playtrace.concurrency import map_concurrently, run_concurrently
from playtrace.features.activity import frequency, ranked_dates
from playtrace.features.series import daily_counts, filled_series
from playtrace.features.tilt import labelled_tilt_counts
from playtrace.names import ACCOUNT
from playtrace.operators.decode import Decoder, with_event_time
from playtrace.operators.keys import KeySet
from playtrace.plans.event_tables import consolidate
from playtrace.plans.merges import get_latest_rows
from playtrace.rules import SERIES_DAYS, TILT, TiltRule
from playtrace.session import small_task_defaults
from playtrace.sinks.csv_export import export_csv
from playtrace.sinks.stored_table import StoredTable
from playtrace.sinks.workspace import Materializer, steps

RANKED_DATES = "ranked_dates"
TILT_AGG = "tilt_agg"
FREQUENCY = "frequency_table"
TIME_SERIES = "time_series_table"
ALL_TABLES = (RANKED_DATES, TILT_AGG, FREQUENCY, TIME_SERIES)

# The only log columns the feature tables require.
_LOG_COLUMNS = ("seq", "time", "logid", ACCOUNT, "log_detail_code")


class FeatureTables:
    """A set of feature tables, stored under `folder` and registered in the Spark catalog."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Sequence[str] = ALL_TABLES,
        rule: TiltRule = TILT,
        series_days: int = SERIES_DAYS,
    ) -> None:
        if unknown := set(names) - set(ALL_TABLES):
            raise ValueError(f"unknown feature tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self.rule = rule
        self.series_days = series_days
        self._stored = {
            name: StoredTable(spark, f"{folder}/{name}", [ACCOUNT]) for name in names
        }

    def exist(self) -> bool:
        return all(table.exists() for table in self._stored.values())

    def build(self, events: DataFrame, labels: DataFrame | None = None) -> None:
        """Rebuild and overwrite the tables from `events`. Only `tilt_agg` requires labels."""
        with small_task_defaults(self.spark):
            self._write(events, labels)

    def refresh(
        self,
        log: DataFrame,
        delivery: DataFrame,
        decode: Callable[[DataFrame], DataFrame],
        labels: DataFrame | None = None,
        relabelled: DataFrame | None = None,
    ) -> None:
        """Recompute features for accounts that `delivery` changes in `log`, plus `relabelled`.

        Call this before merging the delivery into the stored log: only the unmerged log shows which
        accounts lose rows to a correction. In that order, either step is safe to retry.
        """
        if not self.exist():
            raise FileNotFoundError(
                f"{self.folder} holds no tables to refresh; build them first"
            )
        with small_task_defaults(self.spark), steps(self.spark) as materializer:
            incoming = materializer(
                get_latest_rows(delivery, materializer).select(*_LOG_COLUMNS)
            )
            incoming_keys = KeySet(materializer(incoming.select("seq").distinct()))
            replaced = materializer(
                incoming_keys.inside(log, materializer)
                .select("seq", ACCOUNT)
                .distinct()
            )
            accounts = replaced.select(ACCOUNT).union(incoming.select(ACCOUNT))
            if relabelled is not None:
                accounts = accounts.union(relabelled.select(ACCOUNT))
            affected_accounts = materializer(accounts.distinct())
            # A `seq` that is new to the log replaces no rows, so it needs no second lookup.
            replaced_keys = KeySet(materializer(replaced.select("seq").distinct()))
            unchanged = replaced_keys.outside(
                KeySet(affected_accounts).inside(
                    log.select(*_LOG_COLUMNS), materializer
                )
            )
            self._write(
                decode(unchanged.union(incoming)), labels, only=affected_accounts
            )

    def publish(self) -> None:
        """Register the stored tables in this session's catalog."""
        for name, table in self._stored.items():
            table.publish(name)

    def export_tilt_csv(self) -> DataFrame:
        """Export the catalog table `tilt_agg` to `<folder>/tilt_agg.csv` and return its records."""
        return export_csv(self.spark.table(TILT_AGG), f"{self.folder}/{TILT_AGG}.csv")

    def labelled_features(self) -> DataFrame:
        """Join the catalog table `tilt_agg` with each account's active day and month counts."""
        return self.spark.table(TILT_AGG).join(self.spark.table(FREQUENCY), ACCOUNT)

    def summary(self) -> DataFrame:
        """Summarize all four tables per account, including the null account."""
        tilt_total = " + ".join(f"`{column}`" for column in self.rule.columns)
        aggregates_by_table = {
            RANKED_DATES: [
                "count(*) AS ranked_rows",
                "max(distinct_date) FILTER (WHERE rank_number = 1) AS latest_date",
            ],
            TILT_AGG: ["count(*) AS tilt_rows", f"max({tilt_total}) AS tilt_total"],
            TIME_SERIES: [
                "count(*) AS series_rows",
                "count_if(NOT null_row) AS active_days",
            ],
        }
        summary = self.spark.table(FREQUENCY)
        for name, aggregates in aggregates_by_table.items():
            by_account = self.spark.table(name).groupBy(col(ACCOUNT).alias("owner"))
            stats = by_account.agg(*map(expr, aggregates))
            summary = summary.join(stats, expr(f"{ACCOUNT} <=> owner"), "left").drop(
                "owner"
            )
        return summary.selectExpr(
            ACCOUNT,
            "frequency_days",
            "frequency_months",
            "coalesce(ranked_rows, 0) AS ranked_rows",
            "coalesce(tilt_rows, 0) AS tilt_rows",
            "coalesce(series_rows, 0) AS series_rows",
            "latest_date",
            "tilt_total",
            "coalesce(active_days, 0) AS series_active_days",
        )

    def _write(
        self, events: DataFrame, labels: DataFrame | None, only: DataFrame | None = None
    ) -> None:
        """Compute features and overwrite the tables, or upsert just the accounts in `only`."""
        if TILT_AGG in self._stored and labels is None:
            raise ValueError(f"{TILT_AGG} needs labels")

        def write_table(name: str, rows: DataFrame) -> None:
            if only is None:
                self._stored[name].overwrite(rows)
            else:
                self._stored[name].upsert(rows, clear=only)

        def write_tilt() -> None:
            if TILT_AGG in self._stored:
                write_table(TILT_AGG, labelled_tilt_counts(events, labels, self.rule))

        def write_daily_tables() -> None:
            builders = {
                RANKED_DATES: ranked_dates,
                FREQUENCY: frequency,
                TIME_SERIES: partial(filled_series, days=self.series_days),
            }
            names = [name for name in builders if name in self._stored]
            with steps(self.spark) as materializer:
                active_days = self._active_days(events, names, materializer)
                map_concurrently(
                    self.spark,
                    lambda name: write_table(name, builders[name](active_days)),
                    names,
                )

        run_concurrently(self.spark, write_tilt, write_daily_tables)
        self.publish()

    @staticmethod
    def _active_days(
        events: DataFrame, names: Sequence[str], materializer: Materializer
    ) -> DataFrame:
        """Return the input for the daily tables, materialized if shared to scan the log once."""
        if len(names) <= 1:
            return daily_counts(events) if TIME_SERIES in names else events
        dates = events.select(ACCOUNT, "date")
        return materializer(
            daily_counts(events) if TIME_SERIES in names else dates.distinct()
        )


def build_all(
    log: DataFrame, decoder: Decoder, labels: DataFrame, tables: FeatureTables
) -> None:
    """Consolidate the log under the tables' folder, build them from it, and export `tilt_agg`."""
    consolidated = consolidate(log, decoder, f"{tables.folder}/consolidated")
    tables.build(with_event_time(consolidated), labels)
    tables.export_tilt_csv()
