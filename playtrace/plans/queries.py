"""Batch job entry points that run with default settings on the tables in a data directory.

Each job writes under `out`, or a new directory on shared storage, and returns the written data.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtrace.names import ACCOUNT
from playtrace.plans import (
    deliveries,
    dictionaries,
    event_tables,
    headers,
    landing,
    merges,
)
from playtrace.plans.feature_tables import (
    FREQUENCY,
    RANKED_DATES,
    TILT_AGG,
    TIME_SERIES,
    FeatureTables,
    build_all,
)
from playtrace.plans.full_run import FullRun
from playtrace.plans.warehouse import Warehouse
from playtrace.sinks.workspace import new_folder
from playtrace.sources.archives import LABELS, classify_archives
from playtrace.sources.dictionaries import (
    read_action_dictionary,
    read_code_dictionary,
    filter_valid_entries,
)
from playtrace.sources.folders import list_files
from playtrace.sources.game_data import GameData
from playtrace.sources.schemas import LOG_FIELDS


def land_log_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert the directory of gzipped CSV logs to Parquet, with all columns as strings."""
    files = _list_input_files(spark, data_dir, "log_files")
    landed = landing.land(files, out or new_folder(spark, "landed"))
    return landed.rows.select("file_name", *LOG_FIELDS)


def resume_landing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest up to half of the log files per run, resuming until none are pending."""
    files = _list_input_files(spark, data_dir, "log_files")
    out = out or new_folder(spark, "landed")
    batch_size = math.ceil(landing.filter_log_files(files).count() / 2)
    while landing.LandingArea(spark, out).land_pending(files, max_files=batch_size):
        pass
    return landing.count_rows_per_file(landing.LandingArea(spark, out).read())


def read_landed_logs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest logs using each file's header, read them as one table, and profile each column."""
    files = _list_input_files(spark, data_dir, "log_files")
    return headers.column_report(
        headers.land_by_header(files, out or new_folder(spark, "landed"))
    )


def extract_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract the delivered archives, separate out the label files and ingest all logs."""
    files = _list_input_files(spark, data_dir, "delivery_archives")
    log = deliveries.extract(files, out or new_folder(spark, "delivery")).log.rows
    return log.select(
        "archive_name", col("file_name").alias("member_name"), *LOG_FIELDS
    )


def load_label_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the label files from all delivered archives into one table."""
    out = out or new_folder(spark, "delivery")
    archives = classify_archives(
        _list_input_files(spark, data_dir, "delivery_archives")
    )
    label_archives = archives.filter(col("holds") == LABELS)
    members = deliveries.unpack_archives(label_archives, f"{out}/unpacked")
    return deliveries.load_labels(members, f"{out}/labels")


def load_action_dictionary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate the draft action dictionary and publish its valid entries."""
    drafts_dir = GameData(spark, data_dir).as_folder("dictionary_files")
    entries = read_action_dictionary(spark, f"{drafts_dir}/actions.csv")
    return dictionaries.publish_dictionary(entries, out or new_folder(spark, "actions"))


def load_code_dictionary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate the draft code dictionary and publish its valid entries."""
    drafts_dir = GameData(spark, data_dir).as_folder("dictionary_files")
    entries = read_code_dictionary(spark, f"{drafts_dir}/codes.csv")
    return dictionaries.publish_dictionary(entries, out or new_folder(spark, "codes"))


def consolidate_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode the ingested log into one event table using both dictionaries."""
    data = GameData(spark, data_dir)
    out = out or new_folder(spark, "events")
    return event_tables.consolidate(data.log(), data.decoder, f"{out}/consolidated")


def typed_event_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write decoded events with parsed timestamps, partitioned by date."""
    out = out or new_folder(spark, "events")
    return event_tables.store_typed_events(
        GameData(spark, data_dir).events(), f"{out}/typed"
    ).rows


def redecode_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the draft code dictionary to the stored events and report the changes."""
    data = GameData(spark, data_dir)
    events = dictionaries.decoded_event_table(spark, out or new_folder(spark, "events"))
    events.overwrite(data.decoder.consolidate(data.log()))
    draft = read_code_dictionary(
        spark, f"{data.as_folder('dictionary_files')}/codes.csv"
    )
    return dictionaries.apply_dictionary_update(
        events, data.decoder.codes, filter_valid_entries(draft)
    )


def ranked_dates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the catalog table of each account's active days, ranked most recent first."""
    _create_feature_tables(spark, out, RANKED_DATES).build(
        GameData(spark, data_dir).named_events()
    )
    return spark.table(RANKED_DATES)


def frequency_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the catalog table of active days and active months per account."""
    _create_feature_tables(spark, out, FREQUENCY).build(
        GameData(spark, data_dir).named_events()
    )
    return spark.table(FREQUENCY)


def tilt_agg(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the base catalog table of tilt counts, activity and churn labels."""
    data = GameData(spark, data_dir)
    _create_feature_tables(spark, out, TILT_AGG).build(data.events(), data.labels())
    return spark.table(TILT_AGG)


def time_series_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the catalog table of gap-filled 28-day time series and return it oldest day first."""
    _create_feature_tables(spark, out, TIME_SERIES).build(
        GameData(spark, data_dir).events()
    )
    # Use the account as a secondary sort key so the sort is not limited to one task per day number.
    return spark.table(TIME_SERIES).orderBy("rn", ACCOUNT)


def export_tilt_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the base table and export it as a single CSV file for modelling tools."""
    data = GameData(spark, data_dir)
    tables = _create_feature_tables(spark, out, TILT_AGG)
    tables.build(data.events(), data.labels())
    return tables.export_tilt_csv()


def build_feature_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build all four feature tables and the CSV export, and return a per-account summary."""
    data = GameData(spark, data_dir)
    tables = FeatureTables(spark, out or new_folder(spark, "features"))
    build_all(data.log(), data.decoder, data.labels(), tables)
    return tables.summary()


def archives_to_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the pipeline from archives to feature tables. Pass the same `out` to resume a run."""
    data = GameData(spark, data_dir)
    archives_dir = data.as_folder("delivery_archives")
    pipeline = FullRun(
        spark, archives_dir, data.decoder, out or new_folder(spark, "full-run")
    )
    pipeline.run()
    return pipeline.labelled_features()


def upsert_redelivered_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the log table if needed and upsert redelivered events by sequence number."""
    data = GameData(spark, data_dir)
    out = out or new_folder(spark, "merge")
    log = merges.log_table(spark, f"{out}/log")
    if not log.exists():
        log.overwrite(data.log())
    merges.merge_delivery(log, data.table("log_redelivery"), f"{out}/without_seq")
    return log.read()


def apply_label_revisions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the label table if needed and merge in label updates, inserts and deletes."""
    data = GameData(spark, data_dir)
    labels = merges.label_table(spark, out or new_folder(spark, "labels"))
    if not labels.exists():
        labels.overwrite(merges.with_empty_revision(data.labels()))
    merges.merge_revisions(labels, data.table("label_revisions"))
    return labels.read()


def refresh_tilt_agg(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the base table, then refresh the accounts affected by the redelivery."""
    data = GameData(spark, data_dir)
    tables = _create_feature_tables(spark, out, TILT_AGG)
    if not tables.exist():
        tables.build(data.events(), data.labels())
    tables.refresh(
        data.log(), data.table("log_redelivery"), data.decoder.events, data.labels()
    )
    return spark.table(TILT_AGG)


def refresh_active_days(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build ranked dates and frequency, then refresh the accounts affected by the redelivery."""
    data = GameData(spark, data_dir)
    tables = _create_feature_tables(spark, out, RANKED_DATES, FREQUENCY)
    if not tables.exist():
        tables.build(data.named_events())
    tables.refresh(data.log(), data.table("log_redelivery"), data.decoder.named_events)
    return spark.table(RANKED_DATES).join(spark.table(FREQUENCY), ACCOUNT)


def refresh_time_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the 28-day time series, then shift and update those affected by the redelivery."""
    data = GameData(spark, data_dir)
    tables = _create_feature_tables(spark, out, TIME_SERIES)
    if not tables.exist():
        tables.build(data.events())
    tables.refresh(data.log(), data.table("log_redelivery"), data.decoder.events)
    return spark.table(TIME_SERIES)


def update_warehouse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the redelivery and label revisions to the log, labels and all four feature tables."""
    data = GameData(spark, data_dir)
    warehouse = Warehouse(spark, out or new_folder(spark, "warehouse"), data.decoder)
    if not warehouse.is_loaded():
        warehouse.load(data.log(), data.labels())
    warehouse.update(
        "next-week", data.table("log_redelivery"), data.table("label_revisions")
    )
    return warehouse.tables.labelled_features()


def _list_input_files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return list_files(spark, GameData(spark, data_dir).as_folder(table_name))


def _create_feature_tables(
    spark: SparkSession, out: str | None, *table_names: str
) -> FeatureTables:
    return FeatureTables(spark, out or new_folder(spark, "features"), table_names)
