"""Persisted log, label and feature tables, updated incrementally with each delivery."""

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession

from playtrace.concurrency import run_concurrently
from playtrace.operators.decode import Decoder
from playtrace.paths import list_finished_subfolders, is_finished, mark_finished
from playtrace.plans import merges
from playtrace.plans.feature_tables import FeatureTables
from playtrace.rules import SERIES_DAYS, TILT, TiltRule

logger = logging.getLogger(__name__)


class Warehouse:
    """Manages initial and incremental loads of `log`, `labels` and `features` in one directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        decoder: Decoder,
        rule: TiltRule = TILT,
        series_days: int = SERIES_DAYS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.decoder = decoder
        self.log = merges.log_table(spark, f"{folder}/log")
        self.labels = merges.label_table(spark, f"{folder}/labels")
        self.tables = FeatureTables(
            spark, f"{folder}/features", rule=rule, series_days=series_days
        )
        # `load` records this hash so that updates cannot mix two feature definitions in one table.
        self._definition = hashlib.sha256(
            repr((rule, series_days)).encode()
        ).hexdigest()

    def is_loaded(self) -> bool:
        return bool(list_finished_subfolders(self.spark, f"{self.folder}/loaded"))

    def load(self, log: DataFrame, labels: DataFrame) -> None:
        """Run the initial full load of the log and labels. An interrupted load can be retried."""
        if self.is_loaded():
            raise FileExistsError(f"{self.folder} already holds a warehouse")
        run_concurrently(
            self.spark,
            lambda: self.log.overwrite(log),
            lambda: self.labels.overwrite(merges.with_empty_revision(labels)),
            lambda: self.tables.build(self.decoder.events(log), labels),
        )
        self.tables.export_tilt_csv()
        mark_finished(self.spark, f"{self.folder}/loaded/{self._definition}")

    def update(
        self, name: str, delivery: DataFrame, revisions: DataFrame | None = None
    ) -> None:
        """Merge a delivery of log rows and label revisions, recomputing only affected accounts.

        An interrupted update can be retried. A completed update is skipped by `name`, so a replay
        cannot overwrite later updates. Rows without `seq` are quarantined in `deliveries/<name>`.
        """
        self._check_update(name)
        delivery_dir = f"{self.folder}/deliveries/{name}"
        if is_finished(self.spark, delivery_dir):
            logger.info("delivery %s has already been taken in", name)
            self.tables.publish()
            return
        if revisions is not None:
            merges.merge_revisions(self.labels, revisions)
        self.tables.refresh(
            self.log.read(),
            delivery,
            self.decoder.events,
            self.labels.read(),
            relabelled=revisions,
        )
        self.tables.export_tilt_csv()
        merges.merge_delivery(self.log, delivery, f"{delivery_dir}/without_seq")
        mark_finished(self.spark, delivery_dir)

    def _check_update(self, name: str) -> None:
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"{name!r} cannot name a delivery; use letters, digits, '.' and '-'"
            )
        if not self.is_loaded():
            raise FileNotFoundError(f"{self.folder} holds no warehouse; load one first")
        if not is_finished(self.spark, f"{self.folder}/loaded/{self._definition}"):
            raise ValueError(
                f"{self.folder} was loaded with another tilt rule or series length"
            )
