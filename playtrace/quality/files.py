"""Pre-ingestion checks for delivered log files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    lit,
    size,
    sort_array,
)

from playtrace.sinks.workspace import materialize
from playtrace.sources.csv_files import LOG_SUFFIX, READABLE, inspect_files, read_cells
from playtrace.sources.schemas import LOG_FIELDS


def audit_log_files(files: DataFrame) -> DataFrame:
    """Report each file's status, field count mismatches, and missing or extra header columns."""
    is_log = col("file_name").endswith(LOG_SUFFIX)
    inspected = materialize(inspect_files(files.filter(is_log)))
    record_counts = (
        read_cells(inspected, "file_name", size("header").alias("width"))
        .groupBy("file_name")
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(size(cells) < width) AS short_count"),
            expr("count_if(size(cells) > width) AS long_count"),
        )
    )
    header = expr("coalesce(header, array())")
    expected_header = lit(list(LOG_FIELDS))
    is_readable = col("status") == READABLE
    readable = (
        inspected.filter(is_readable)
        .join(record_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            expr("if(record_count > 0, 'ok', 'no_records') AS status"),
            "record_count",
            "short_count",
            "long_count",
            _to_sorted_csv(array_except(expected_header, header)).alias(
                "missing_columns"
            ),
            _to_sorted_csv(array_except(header, expected_header)).alias(
                "extra_columns"
            ),
        )
    )
    unreadable = inspected.filter(~is_readable).select("file_name", "status")
    skipped = files.filter(~is_log).selectExpr("file_name", "'skipped' AS status")
    return readable.unionByName(unreadable.union(skipped), allowMissingColumns=True)


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(names), ",")
