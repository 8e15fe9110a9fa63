"""Directory listings as DataFrames (`file_name`, `path`, `size`) and distributed file I/O."""

import math
import shutil
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrace.paths import qualify_path
from playtrace.sources.storage import (
    CHUNK_BYTES,
    child_path,
    create_file,
    resolve_arrow_path,
    make_folder,
    open_file,
    original_name,
)

BYTES_PER_TASK = 128 * 2**20

# Estimated cost of opening a file, in bytes scanned. Limits a task to about 2,000 files.
OPEN_COST_BYTES = 64 * 2**10

_BATCH_ROWS = 10_000
_BATCH_CHARACTERS = 4 * 2**20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files non-recursively, including the empty and hidden ones that Spark would skip."""
    folder = qualify_path(spark, folder)
    file_system, fs_path = resolve_arrow_path(folder)
    file_infos = [
        info
        for info in file_system.get_file_info(fs.FileSelector(fs_path))
        if info.is_file
    ]
    listing = pa.table(
        {
            "file_name": pa.array(
                [original_name(info.path) for info in file_infos], pa.string()
            ),
            "path": pa.array(
                [f"{folder}/{info.base_name}" for info in file_infos], pa.string()
            ),
            "size": pa.array([info.size for info in file_infos], pa.int64()),
        }
    )
    return repartition_by_size(
        spark.createDataFrame(listing),
        sum(f.size + OPEN_COST_BYTES for f in file_infos),
    )


def total_scan_bytes(size_col: str = "size") -> Column:
    """Build an aggregate that sums file sizes and open costs, for `repartition_by_size`."""
    return coalesce(F.sum(col(size_col) + OPEN_COST_BYTES), lit(0))


def repartition_by_size(files: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition to about `BYTES_PER_TASK` per partition, with at least one partition per core."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(parallelism, math.ceil(total_bytes / BYTES_PER_TASK)))


def for_each_file(
    files: DataFrame, process_file: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Flat-map `process_file` over the files, emitting rows in Arrow batches of bounded size.

    Columns of `schema` that are missing from an output row are copied from the input file's row.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for row in process_file(file):
                    buffered_rows.append(file | row)
                    buffered_chars += sum(
                        len(v) for v in row.values() if isinstance(v, str)
                    )
                    if (
                        len(buffered_rows) >= _BATCH_ROWS
                        or buffered_chars >= _BATCH_CHARACTERS
                    ):
                        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                        buffered_rows, buffered_chars = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return files.mapInArrow(process_partition, schema)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row (`file_name`, `content`) as a file in `folder`."""
    folder = qualify_path(files.sparkSession, folder)

    def write_file(file: dict) -> None:
        with create_file(child_path(folder, file["file_name"])) as target:
            target.write(file["content"])

    make_folder(folder)
    # Each file costs a request regardless of size, so parallelize even a single-partition table.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism)
    _run_in_tasks(files, write_file)


def concatenate(
    spark: SparkSession, preamble: bytes, part_paths: list[str], path: str
) -> None:
    """Concatenate a preamble and the part files into one file, streaming them on an executor."""
    path = qualify_path(spark, path)

    def write_file(_: dict) -> None:
        with create_file(path) as target:
            target.write(preamble)
            for part_path in part_paths:
                with open_file(part_path) as source:
                    shutil.copyfileobj(source, target, CHUNK_BYTES)

    _run_in_tasks(spark.range(1, numPartitions=1), write_file)


def _run_in_tasks(df: DataFrame, action: Callable[[dict], None]) -> None:
    def process_row(row: dict) -> list[dict]:
        action(row)
        return []

    for_each_file(df, process_row, df.schema).write.format("noop").mode("append").save()
