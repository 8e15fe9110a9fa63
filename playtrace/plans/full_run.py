"""End-to-end pipeline from delivered archives to feature tables, resumable between stages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playtrace.operators.decode import Decoder, with_event_time
from playtrace.paths import is_finished, mark_finished
from playtrace.plans.deliveries import land_logs, load_labels, unpack_archives
from playtrace.plans.event_tables import consolidate
from playtrace.plans.feature_tables import FeatureTables
from playtrace.rules import SERIES_DAYS, TILT, TiltRule
from playtrace.sources.archives import classify_archives
from playtrace.sources.folders import list_files

logger = logging.getLogger(__name__)


class FullRun:
    """A pipeline whose stages write to `<out>/<stage>` and share data only through those outputs.

    Each stage writes a completion marker when it finishes. A rerun with the same `out` skips
    completed stages and resumes from the first incomplete one, so a new delivery needs a new `out`.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive_folder: str,
        decoder: Decoder,
        out: str,
        rule: TiltRule = TILT,
        series_days: int = SERIES_DAYS,
    ) -> None:
        self.spark = spark
        self.archive_folder = archive_folder
        self.decoder = decoder
        self.out = out
        self.tables = FeatureTables(
            spark, f"{out}/features", rule=rule, series_days=series_days
        )
        self._stages = {
            "unpacked": self._unpack,
            "landed": lambda folder: land_logs(
                self._stored("unpacked/members"), folder
            ),
            "labels": lambda folder: load_labels(
                self._stored("unpacked/members"), folder
            ),
            "consolidated": self._consolidate,
            "features": self._build_features,
        }

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the remaining stages, through `stop_after` if given, and return their names."""
        names = list(self._stages)
        selected = names if stop_after is None else names[: names.index(stop_after) + 1]
        executed = []
        for name in selected:
            folder = f"{self.out}/{name}"
            if executed or not is_finished(self.spark, folder):
                self._stages[name](folder)
                mark_finished(self.spark, folder)
                executed.append(name)
            else:
                logger.info("stage %s is already finished", name)
        return executed

    def labelled_features(self) -> DataFrame:
        """Return the completed run's `tilt_agg` with each account's active day and month counts."""
        self.tables.publish()
        return self.tables.labelled_features()

    def _unpack(self, folder: str) -> None:
        unpack_archives(
            classify_archives(list_files(self.spark, self.archive_folder)), folder
        )

    def _consolidate(self, folder: str) -> None:
        consolidate(self._stored("landed/rows"), self.decoder, folder)

    def _build_features(self, _: str) -> None:
        self.tables.build(
            with_event_time(self._stored("consolidated")), self._stored("labels/rows")
        )
        self.tables.export_tilt_csv()

    def _stored(self, relative_path: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/{relative_path}")
