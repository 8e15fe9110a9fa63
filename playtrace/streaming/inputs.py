"""Streaming file sources for watched directories and stored log tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from playtrace.session import apply_missing_settings
from playtrace.sources.game_data import GameData
from playtrace.sources.schemas import LOG_SCHEMA

# Limits the micro-batch size, so stopping during a backlog loses minutes of work rather than days.
BATCH_BYTES_PER_CORE = 256 * 2**20

_MIN_LOOKUP_TASKS = 32
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_log_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream log rows from Parquet files as they arrive in `folder`."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(LOG_SCHEMA)
        .parquet(folder, recursiveFileLookup=True)
    )


def read_table_stream(data: GameData, *tables: str) -> DataFrame:
    """Read the given log tables in place as a single stream, including files added later."""
    # Spark's streaming file source rejects a single file path but accepts a glob that matches it.
    return read_log_stream(data.spark, data.path("{" + ",".join(tables) + "}"))


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream metadata (`file_name`, `path`, `size`) for arriving files, without loading content."""
    # By default, Spark would launch one task per file in a micro-batch just to look up its size.
    listing_parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LOOKUP_TASKS)
    apply_missing_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_parallelism
            )
        },
    )
    files = _create_stream_reader(spark, files_per_batch).load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA
    )
    basename_expr = "substring_index(path, '/', -1)"
    decoded_name = expr(
        f"coalesce(try_url_decode(replace({basename_expr}, '+', '%2B')), {basename_expr})"
    )
    return files.select(
        decoded_name.alias("file_name"), "path", col("length").alias("size")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    parallelism = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", parallelism * BATCH_BYTES_PER_CORE)
