"""Writer for plain Parquet output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing output, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
    if rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
