"""Parallel extraction of delivered zip and tar archives to shared storage."""

import gzip
import lzma
import shutil
import tarfile
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from playtrace.paths import qualify_path
from playtrace.sinks.workspace import materialize
from playtrace.sources.csv_files import GZIP_ERRORS
from playtrace.sources.folders import (
    BYTES_PER_TASK,
    for_each_file,
    repartition_by_size,
    total_scan_bytes,
)
from playtrace.sources.schemas import text_schema
from playtrace.sources.storage import CHUNK_BYTES, child_path, create_file, open_file

# Naming conventions that distinguish logs from labels in a delivery.
LOG_ARCHIVE_MARKER = "traindata"
LABEL_FILE = "train_labeld.csv"

LOGS, LABELS = "logs", "labels"

_COMPRESSED_TAR = (".gz", ".tgz")

# Arrow raises ArrowInvalid when seeking to an invalid offset from a corrupt zip directory, and
# zipfile raises NotImplementedError for an unknown compression method.
_ARCHIVE_ERRORS = (
    *GZIP_ERRORS,
    zipfile.BadZipFile,
    tarfile.TarError,
    lzma.LZMAError,
    pa.ArrowInvalid,
    NotImplementedError,
    UnicodeDecodeError,
)
_ZIP_ENCRYPTED_FLAG = 0x1

# An archive member's name and a callable that opens it.
_Member = tuple[str, Callable[[], IO[bytes]]]

_MEMBERS_SCHEMA = text_schema(
    "archive_name", "holds", "error", "file_name", "path"
).add("size", "long")


def classify_archives(files: DataFrame) -> DataFrame:
    """Filter out hidden files and classify the rest as logs or labels in the `holds` column."""
    name = col("archive_name")
    return (
        files.withColumnRenamed("file_name", "archive_name")
        .filter(~name.startswith("."))
        .withColumn(
            "holds", when(name.contains(LOG_ARCHIVE_MARKER), LOGS).otherwise(LABELS)
        )
    )


def unpack(archives: DataFrame, out: str) -> DataFrame:
    """Extract every member to `<out>/<holds>/<archive>/` and return one row per file.

    An archive that cannot be read in full produces a single row with an `error` and no member
    rows. An unreadable zip member gets its own `error` row alongside the valid members.
    Member names are encoded to prevent path traversal outside the archive's output directory.

    A zip or uncompressed tar larger than `BYTES_PER_TASK` is split into byte ranges that are
    extracted in parallel. A compressed tar is not splittable.
    """
    out = qualify_path(archives.sparkSession, out)

    def extract_split(archive: dict) -> list[dict]:
        output_dir = child_path(f"{out}/{archive['holds']}", archive["archive_name"])
        # Zip members are compressed independently, so a corrupt one does not affect the others.
        member_errors = (
            _ARCHIVE_ERRORS if archive["archive_name"].endswith(".zip") else ()
        )
        members = {}
        try:
            with open_file(archive["path"]) as stream:
                for raw_name, open_member in _members(archive, stream):
                    name = raw_name.encode(errors="replace").decode().removeprefix("./")
                    try:
                        result = _store_member(
                            open_member, child_path(output_dir, name)
                        )
                    except member_errors as error:
                        result = {"error": repr(error), "path": None}
                    members[name] = {"file_name": name, **result}
        except _ARCHIVE_ERRORS as error:
            return [{"error": repr(error), "path": None}]
        return list(members.values())

    unsplit_archives = archives.selectExpr("*", "0L AS start", "bigint(NULL) AS end")
    total_bytes, max_archive_bytes = archives.agg(
        total_scan_bytes(), F.max("size")
    ).first()
    if (max_archive_bytes or 0) <= BYTES_PER_TASK:
        return for_each_file(unsplit_archives, extract_split, _MEMBERS_SCHEMA)
    splits = repartition_by_size(
        for_each_file(unsplit_archives, _byte_ranges, unsplit_archives.schema),
        total_bytes,
    )
    members = materialize(for_each_file(splits, extract_split, _MEMBERS_SCHEMA))
    failed_archives = members.filter("file_name IS NULL").dropDuplicates(
        ["archive_name"]
    )
    return members.join(failed_archives, "archive_name", "left_anti").unionByName(
        failed_archives
    )


def top_level_files(members: DataFrame, content_type: str) -> DataFrame:
    """Select readable top-level files of one content type from a materialized `unpack` result."""
    is_match = (col("holds") == content_type) & ~col("file_name").contains("/")
    readable_files = members.filter(is_match & isnull("error"))
    return readable_files.select("archive_name", "file_name", "path", "size")


def _byte_ranges(archive: dict) -> list[dict]:
    """Compute member-aligned byte ranges of about `BYTES_PER_TASK`, reading only the headers."""
    starts = [0]
    if archive["size"] > BYTES_PER_TASK and not archive["archive_name"].endswith(
        _COMPRESSED_TAR
    ):
        for offset in _member_offsets(archive):
            if offset - starts[-1] >= BYTES_PER_TASK:
                starts.append(offset)
    return [
        {"start": start, "end": end} for start, end in zip(starts, [*starts[1:], None])
    ]


def _member_offsets(archive: dict) -> list[int]:
    """Return the sorted byte offsets of the archive's members.

    The list is empty if the archive is corrupt, or if duplicate member names make the result
    depend on extraction order.
    """
    try:
        with open_file(archive["path"]) as stream:
            if archive["archive_name"].endswith(".zip"):
                entries = [
                    (m.header_offset, m.filename)
                    for m in zipfile.ZipFile(stream).infolist()
                ]
            else:
                entries = [
                    (m.offset, m.name) for m in tarfile.open(fileobj=stream, mode="r:")
                ]
    except _ARCHIVE_ERRORS:
        return []
    has_duplicate_names = len({name.removeprefix("./") for _, name in entries}) < len(
        entries
    )
    return [] if has_duplicate_names else sorted(offset for offset, _ in entries)


def _members(archive: dict, stream: IO[bytes]) -> Iterator[_Member]:
    name = archive["archive_name"]
    start = archive["start"]
    end = archive["end"] or float("inf")
    if name.endswith(".zip"):
        return _zip_members(stream, start, end)
    stream.seek(start)
    decompressed = (
        gzip.GzipFile(fileobj=stream) if name.endswith(_COMPRESSED_TAR) else stream
    )
    return _tar_members(decompressed, end)


def _store_member(open_member: Callable[[], IO[bytes]], path: str) -> dict:
    with open_member() as source, create_file(path) as target:
        try:
            shutil.copyfileobj(source, target, CHUNK_BYTES)
        except OSError as error:
            # Only the message distinguishes corrupt bzip2 data from a storage error, which must be
            # retried.
            if str(error) == "Invalid data stream":
                raise zipfile.BadZipFile(str(error)) from error
            raise
        return {"path": path, "size": target.tell()}


def _zip_members(stream: IO[bytes], start: int, end: float) -> Iterator[_Member]:
    with zipfile.ZipFile(stream) as archive:
        for entry in archive.infolist():
            if start <= max(entry.header_offset, 0) < end and not entry.is_dir():
                yield entry.filename, partial(_open_zip_member, archive, entry)


def _open_zip_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> IO[bytes]:
    if entry.flag_bits & _ZIP_ENCRYPTED_FLAG:
        raise zipfile.BadZipFile("the member is encrypted")
    return archive.open(entry)


def _tar_members(stream: IO[bytes], end: float) -> Iterator[_Member]:
    with tarfile.open(fileobj=stream, mode="r:") as archive:
        for entry in archive:
            if entry.offset >= end:
                return
            if entry.isfile():
                yield entry.name, partial(archive.extractfile, entry)
        # tarfile treats truncation between members as EOF, so check for the end-of-archive block.
        if stream.tell() < archive.offset + tarfile.BLOCKSIZE:
            raise tarfile.ReadError("the archive has no end marker")
    # Read to EOF so that gzip validates its length and checksum.
    while stream.read(CHUNK_BYTES):
        pass
