"""Single-file CSV export for tools that cannot read a directory of part files."""

import csv
import io
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from playtrace.sinks.workspace import scratch_folder
from playtrace.sources.folders import concatenate
from playtrace.sources.schemas import text_schema

# Standard CSV: quotes are doubled, whitespace is preserved, and null and '' are both empty fields.
_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a single UTF-8 CSV file with a header and read it back as string columns.

    Part files are written in parallel; only their concatenation is serial. The output file is
    replaced atomically, so readers never see a partial export.
    """
    spark = df.sparkSession
    schema = text_schema(*df.columns)
    string_df = df.select(*(df[column].cast("string") for column in df.columns))

    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    with scratch_folder(spark, "csv-parts") as parts_dir:
        string_df.write.options(**_DIALECT).csv(parts_dir)
        part_files = sorted(map(unquote, spark.read.text(parts_dir).inputFiles()))
        concatenate(spark, header.getvalue().encode(), part_files, path)

    # Enable multiLine only if values contain line breaks, since it makes the file unsplittable.
    multi_line = not string_df.filter(
        concat_ws("", *string_df.columns).rlike(r"[\r\n]")
    ).isEmpty()
    return spark.read.options(**_DIALECT).csv(
        path, schema, header=True, multiLine=multi_line
    )
