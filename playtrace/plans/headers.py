"""Land files with schemas taken from their headers, and read them back with a merged schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, desc, explode, expr, lit

from playtrace.concurrency import map_concurrently
from playtrace.plans.landing import LandingResult, inspect_and_quarantine
from playtrace.sinks.parquet import store
from playtrace.sources.csv_files import read_columns

# The lineage column, named to avoid collisions with likely header names.
ORIGIN_COLUMN = "_landed_from"

MAX_SEPARATE_HEADERS = 15
MAX_COLUMNS = 1000


def land_by_header(
    files: DataFrame, out: str, max_columns: int = MAX_COLUMNS
) -> LandingResult:
    """Land each file with all of its header columns, writing one Parquet dataset per column set.

    Only the most common sets get their own dataset; the rest share one with the union of their
    columns. A delivery with more than `max_columns` distinct column names is rejected before any
    rows are landed. This happens when files lack a header, as each file's first record is then read
    as new column names.
    """
    spark = files.sparkSession
    inspected = inspect_and_quarantine(files, out).withColumnRenamed(
        "file_name", ORIGIN_COLUMN
    )
    if (column_count := _column_names(inspected).count()) > max_columns:
        raise ValueError(
            f"the files name {column_count} columns, over {max_columns}; are headers missing?"
        )
    column_set = expr("array_sort(array_distinct(header))")
    header_counts = (
        inspected.filter("header IS NOT NULL")
        .groupBy(column_set.alias("names"))
        .count()
    )
    top_headers = header_counts.orderBy(desc("count"), "names").take(
        MAX_SEPARATE_HEADERS + 1
    )
    common_headers = [row.names for row in top_headers[:MAX_SEPARATE_HEADERS]]

    groups = [(column_set == lit(columns), columns) for columns in common_headers]
    if len(top_headers) > len(common_headers) or not common_headers:
        is_rare = ~column_set.isin([lit(columns) for columns in common_headers])
        rare_columns = _column_names(inspected.filter(is_rare)).collect()
        groups.append((is_rare, sorted(name for (name,) in rare_columns)))

    def write_group(index: int) -> str:
        condition, columns = groups[index]
        path = f"{out}/rows/header-{index}"
        store(read_columns(inspected.filter(condition), columns), path)
        return path

    paths = map_concurrently(spark, write_group, range(len(groups)))
    return LandingResult(read_landed(spark, *paths), inspected)


def read_landed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet datasets as one table with a merged schema; missing columns are null."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def column_report(landed: LandingResult) -> DataFrame:
    """For each column, count the non-empty files containing it and its non-null and null values."""
    columns = [name for name in landed.rows.columns if name != ORIGIN_COLUMN]
    aliased = landed.rows.toDF(*(f"c{i}" for i in range(len(landed.rows.columns))))
    aliases = {name: f"c{i}" for i, name in enumerate(landed.rows.columns)}
    non_null_counts = create_map(
        *(part for n in columns for part in (lit(n), count(aliases[n])))
    )
    per_file = aliased.groupBy(col(aliases[ORIGIN_COLUMN]).alias(ORIGIN_COLUMN)).agg(
        non_null_counts.cast("map<string, bigint>").alias("filled")
    )
    total_rows = landed.rows.agg(count("*")).scalar()
    return (
        per_file.join(landed.files, ORIGIN_COLUMN)
        .selectExpr("filled", "explode(array_distinct(header)) AS column_name")
        .groupBy("column_name")
        .agg(
            expr("count(*) AS file_count"),
            expr("sum(filled[column_name]) AS filled_count"),
        )
        .withColumn("null_count", total_rows - col("filled_count"))
    )


def _column_names(files: DataFrame) -> DataFrame:
    return files.select(explode("header")).distinct()
