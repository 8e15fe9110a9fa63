"""Read declared columns from a single uncompressed CSV file using Spark's built-in CSV source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtrace.sources.schemas import text_schema


def read_declared_columns(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read the mapped columns by header name as untrimmed strings and rename them."""
    reader = spark.read.options(header=True, escape='"')
    header = reader.csv(path).columns
    missing_cols = [
        name for name in column_mapping if name.lower() not in map(str.lower, header)
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    df = reader.schema(text_schema(*header)).csv(path)
    return df.select(
        *(col(name).alias(alias) for name, alias in column_mapping.items())
    )
