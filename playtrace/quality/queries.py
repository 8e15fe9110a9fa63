"""Data quality entry points that run with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtrace.features.queries import weekly_feature_snapshots
from playtrace.names import ACCOUNT
from playtrace.quality import decoding, drift, files, labels, repeats, volume
from playtrace.sinks.workspace import new_folder
from playtrace.sources.folders import list_files
from playtrace.sources.game_data import GameData


def validate_raw_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid and invalid log rows separately and return the invalid rows with reasons."""
    data = GameData(spark, data_dir)
    out = out or new_folder(spark, "validation")
    result = decoding.validate(data.log(), data.decoder, f"{out}/validated")
    return result.quarantined.select(
        "source_file", "seq", "time", "logid", ACCOUNT, "log_detail_code", "reasons"
    )


def unknown_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log IDs that consolidation drops because they are not in the action dictionary."""
    data = GameData(spark, data_dir)
    return decoding.find_unknown_actions(data.log(), data.decoder)


def undecoded_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report result codes that fail to decode and so can never count as bad results."""
    data = GameData(spark, data_dir)
    return decoding.find_undecoded_codes(data.log(), data.decoder)


def reconcile_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dropped, retained, decoded and usable row counts of each source file."""
    data = GameData(spark, data_dir)
    return decoding.reconcile_files(data.log(), data.decoder)


def repeated_seq_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sequence numbers shared by exact duplicates or by different events."""
    return repeats.find_duplicate_event_numbers(GameData(spark, data_dir).log())


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, keeping the first delivery of each record."""
    return repeats.first_deliveries(GameData(spark, data_dir).log())


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accounts the label join would drop, duplicate or mislabel."""
    data = GameData(spark, data_dir)
    return labels.label_coverage(data.named_events(), data.labels())


def account_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs that differ only in case or padding, splitting one player across accounts."""
    data = GameData(spark, data_dir)
    return labels.find_id_variants(data.log(), data.labels())


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week distribution drift for each weekly feature."""
    return drift.feature_drift(weekly_feature_snapshots(spark, data_dir))


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit delivered logs for corrupt or empty files, schema drift and field count mismatches."""
    log_dir = GameData(spark, data_dir).as_folder("log_files")
    return files.audit_log_files(list_files(spark, log_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for all rows of each event date to arrive."""
    return volume.arrival_delays(GameData(spark, data_dir).log())


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with abnormally low or high event volume, such as logging outages."""
    return volume.detect_volume_anomalies(GameData(spark, data_dir).named_events())


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with at least 0.2% of the raw log, using bounded memory."""
    return volume.heavy_accounts(GameData(spark, data_dir).log())
