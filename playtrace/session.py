"""Spark session defaults. Resource sizing and the master are configured via `spark-submit`."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Results are time zone independent, but in UTC timestamps parse faster and display as logged.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs compress so well that 1 MiB of Parquet is enough parsing work for one task.
    "spark.sql.files.openCostInBytes": str(2**20),
}

# Static settings, which Spark reads only at startup.
STATIC_CONF = {
    # A single job can exceed the default codegen cache size of 100 classes, which would force
    # the same code to be recompiled at each step.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark sizes tasks by compressed bytes. With its defaults, a task can reach about ten million log
# rows, causing aggregations and sorts to spill to disk.
SCAN_BYTES = 16 * 2**20
SHUFFLE_BYTES = 8 * 2**20
MIN_SHUFFLE_PARTITIONS = 512


def get_or_create_session(
    app_name: str = "playtrace", enable_hive: bool = False
) -> SparkSession:
    """Get or create a Spark session and apply any recommended settings that are not already set."""
    builder = SparkSession.builder.appName(app_name).config(map=STATIC_CONF)
    spark = (builder.enableHiveSupport() if enable_hive else builder).getOrCreate()
    apply_missing_settings(spark, RECOMMENDED_CONF)
    return spark


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply missing settings for the duration of a `with` block, then unset them."""
    applied_keys = apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def small_task_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a `defaults` context that scales task count, not task size, with log volume."""
    num_partitions = max(
        MIN_SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return defaults(spark, settings)
