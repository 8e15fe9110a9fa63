"""Readers for plain or gzip CSV files that parse each file using its own header.

Spark's CSV source applies one file's header to all files and returns partial data from a truncated
gzip. Both affect deliveries. Here, Python tasks only stream-decompress the files and pass blocks of
text to the JVM, which splits them into lines and cells.
"""

import gzip
import io
import shutil
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import TextIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    explode,
    expr,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructType

from playtrace.functions.csv_cells import cell_at, split_cells
from playtrace.paths import qualify_path
from playtrace.sources.folders import (
    BYTES_PER_TASK,
    for_each_file,
    repartition_by_size,
    total_scan_bytes,
)
from playtrace.sources.schemas import text_schema
from playtrace.sources.storage import CHUNK_BYTES, child_path, create_file, open_file

LOG_SUFFIX = ".csv.gz"

READABLE = "readable"
EMPTY = "empty"
DAMAGED = "damaged"

# Errors that indicate corrupt data. Storage errors are excluded so that they fail the task and
# Spark retries it.
GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

# Maximum number of blocks a task buffers per file. Each is about a million characters.
HELD_BLOCKS = 64

# Approximate gzip compression ratio of a log. Used only to size partitions.
_GZIP_RATIO = 5

_BLANK_CHARS = " \t\n"
_FILE_DETAILS = ("path", "size", "status", "text_length", "header")


def origin_columns(files: DataFrame) -> list[str]:
    """Return the columns that identify a record's source file, such as `file_name`."""
    return [column for column in files.columns if column not in _FILE_DETAILS]


def inspect_files(files: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Read each file in full and add `status`, `text_length` and the lower-cased `header`.

    Corrupt files are copied to the `quarantine` directory, if one is given.
    """
    origin_cols = origin_columns(files)
    quarantine = quarantine and qualify_path(files.sparkSession, quarantine)

    def inspect_file(file: dict) -> Iterator[dict]:
        try:
            with _open_text(file["path"]) as text:
                header = _read_header(text)
                text_length = sum(map(len, _read_blocks(text)))
        except GZIP_ERRORS:
            if quarantine is not None:
                quarantine_path = child_path(
                    quarantine, "/".join(file[column] for column in origin_cols)
                )
                with open_file(file["path"]) as source, create_file(
                    quarantine_path
                ) as target:
                    shutil.copyfileobj(source, target, CHUNK_BYTES)
            yield {"status": DAMAGED}
        else:
            status = READABLE if file["size"] else EMPTY
            yield {"status": status, "header": header, "text_length": text_length}

    inspection_schema = text_schema("status", "header").add("text_length", LongType())
    inspected_files = for_each_file(
        files, inspect_file, StructType([*files.schema, *inspection_schema])
    )
    return inspected_files.withColumn("header", split_cells(lower("header")))


def read_cells(inspected_files: DataFrame, *file_cols: str | Column) -> DataFrame:
    """Return one row per record in the readable files, with `file_cols` and a `cells` array.

    `inspected_files` is a materialized result of `inspect_files`. Gzip is not splittable, so if a
    file exceeds `BYTES_PER_TASK`, the text blocks are repartitioned before parsing.
    """
    readable_files = inspected_files.filter("text_length > 0")
    total_bytes, max_file_bytes = readable_files.agg(
        total_scan_bytes("text_length"), F.max("text_length")
    ).first()

    def read_file(file: dict) -> Iterator[dict]:
        return ({"block": block} for block in _read_body_blocks(file["path"]))

    files = repartition_by_size(readable_files.select("path", *file_cols), total_bytes)
    schema = StructType([*files.drop("path").schema, *text_schema("block")])
    return _parse_records(
        for_each_file(files, read_file, schema), total_bytes, max_file_bytes or 0
    )


def read_columns(inspected_files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read `columns` as strings, plus the origin columns. Missing and empty values become null."""
    origin_cols = origin_columns(inspected_files)
    position_cols, value_cols = _build_column_mapping(columns)
    return read_cells(inspected_files, *origin_cols, *position_cols).select(
        *origin_cols, *value_cols
    )


def read_valid_files(
    files: DataFrame, columns: Sequence[str], extras_col: str
) -> DataFrame:
    """Read records like `read_columns`, without a prior inspection. Corrupt files are skipped.

    Any additional columns in a file's header are collected in the map column `extras_col`. A task
    buffers a file's text until it reaches EOF without errors, so the file is opened and
    decompressed once. Only files that overflow the buffer are read a second time.
    """
    origin_cols = origin_columns(files)
    total_bytes, max_file_bytes = files.agg(total_scan_bytes(), F.max("size")).first()

    def read_file(file: dict) -> Iterator[dict]:
        try:
            with _open_text(file["path"]) as text:
                header = _read_header(text)
                buffered_blocks = list(islice(_read_blocks(text), HELD_BLOCKS))
                overflow_chars = sum(map(len, _read_blocks(text)))
        except GZIP_ERRORS:
            return
        for block in (
            _read_body_blocks(file["path"]) if overflow_chars else buffered_blocks
        ):
            yield {"header": header, "block": block}

    schema = StructType(
        [*files.select(*origin_cols).schema, *text_schema("header", "block")]
    )
    position_cols, value_cols = _build_column_mapping(columns, extras_col)
    blocks = _with_split_header(for_each_file(files, read_file, schema)).select(
        *origin_cols, *position_cols, "block"
    )
    records = _parse_records(
        blocks, total_bytes * _GZIP_RATIO, (max_file_bytes or 0) * _GZIP_RATIO
    )
    return records.select(*origin_cols, *value_cols)


def _with_split_header(files: DataFrame) -> DataFrame:
    return files.withColumn("header", split_cells(lower("header")))


def _parse_records(
    blocks: DataFrame, total_bytes: int, max_file_bytes: int
) -> DataFrame:
    """Explode each `block` into its non-blank lines and parse each line into a `cells` array."""
    if max_file_bytes > BYTES_PER_TASK:
        blocks = repartition_by_size(blocks, total_bytes)
    passthrough_cols = blocks.drop("block").columns
    lines = blocks.select(
        *passthrough_cols, explode(split("block", "\n")).alias("line")
    )
    records = lines.filter(ltrim("line", lit(_BLANK_CHARS)) != "")
    return records.select(*passthrough_cols, split_cells(col("line")).alias("cells"))


def _build_column_mapping(
    columns: Sequence[str], extras_col: str | None = None
) -> tuple[list[Column], list[Column]]:
    """Build expressions that locate columns in `header` and extract their values from `cells`."""
    position_cols = [
        _header_position(name).alias(f"at_{i}") for i, name in enumerate(columns)
    ]
    value_cols = [
        cell_at("cells", f"at_{i}").alias(name) for i, name in enumerate(columns)
    ]
    if extras_col is not None:
        extra_names = array_except("header", lit(list(columns)))
        extra_positions = transform(extra_names, _header_position)
        position_cols += [
            extra_names.alias("other_names"),
            extra_positions.alias("other_positions"),
        ]
        extra_values = expr(
            "transform(other_positions, at -> nullif(get(cells, at - 1), ''))"
        )
        extras_map = when(
            size("other_names") > 0, map_from_arrays("other_names", extra_values)
        )
        value_cols.append(extras_map.alias(extras_col))
    return position_cols, value_cols


def _header_position(name: str | Column) -> Column:
    return array_position("header", name).cast("int")


@contextmanager
def _open_text(path: str) -> Iterator[TextIO]:
    with open_file(path) as stream:
        decompressed = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
        yield io.TextIOWrapper(decompressed, encoding="utf-8-sig", errors="replace")


def _read_header(text: TextIO) -> str | None:
    return next((line.rstrip("\n") for line in text if line.strip(_BLANK_CHARS)), None)


def _read_body_blocks(path: str) -> Iterator[str]:
    """Yield the text blocks after the header of an already validated file."""
    with _open_text(path) as text:
        _read_header(text)
        yield from _read_blocks(text)


def _read_blocks(text: TextIO) -> Iterator[str]:
    """Yield the remaining text in blocks that end on line boundaries."""
    while block := text.read(CHUNK_BYTES):
        yield block + text.readline()
