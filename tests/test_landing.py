"""Test file and archive ingestion against whole-file reads with the Python standard library."""

import csv
import gzip
import io
import tarfile
import zipfile
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrace.plans import deliveries, headers, landing
from playtrace.plans import queries as jobs
from playtrace.plans.landing import LandingArea, land
from playtrace.quality.queries import log_file_audit
from playtrace.sources import archives, csv_files
from playtrace.sources.folders import list_files
from playtrace.sources.schemas import LABEL_FIELDS, LOG_FIELDS
from playtrace.streaming.queries import stream_land_log_files
from tests.made_up import (
    make_archive,
    write_folder,
    make_log_file,
    edge_case_log,
    write_game_data,
)
from tests.support import assert_rows

CORRUPT_FILE_ERRORS = (
    EOFError,
    OSError,
    zlib.error,
    zipfile.BadZipFile,
    tarfile.TarError,
)

# All files are synthetic, and some are deliberately corrupt.
VALID_LOG_FILE = make_log_file(edge_case_log(seed=5, size=400))
FILES = {
    "whole.csv.gz": VALID_LOG_FILE,
    "cut.csv.gz": VALID_LOG_FILE[: len(VALID_LOG_FILE) // 2],
    "no checksum.csv.gz": VALID_LOG_FILE[:-3],
    "not gzip.csv.gz": b"seq\n1\n",
    "empty.csv.gz": b"",
    "header only.csv.gz": gzip.compress(b"seq,unused\n"),
    "upload.csv.gz.tmp": VALID_LOG_FILE,
    "upper.CSV.GZ": VALID_LOG_FILE,
    "_odd [1]+%20*.csv.gz": gzip.compress(b"seq\n1\n1"),
    "two parts.csv.gz": gzip.compress(b"seq\n1\n") + gzip.compress(b"2\n"),
    "drifted.csv.gz": gzip.compress(
        '﻿MEMO,Seq,Zone.Name\r\n"a, ""b""", 1 ,北\r\n\r\nshort\r\n,2,,surplus\r\n'.encode()
    ),
}
LABEL_FILE = "﻿churn_yn,actor_account_id\r\n1,007\r\n1,007\r\n0,\r\n".encode()
_LOGS = {
    "a.csv.gz": VALID_LOG_FILE,
    "cut.csv.gz": VALID_LOG_FILE[:99],
    "sub/b.csv.gz": VALID_LOG_FILE,
    "../c.csv.gz": VALID_LOG_FILE,
}
_PACKED = [
    make_archive(f"traindata{suffix}", _LOGS) for suffix in (".zip", ".tar", ".tar.gz")
]
ARCHIVES = [
    *_PACKED,
    *((f"cut_{name}", content[: len(content) // 2]) for name, content in _PACKED),
    make_archive(".traindata.zip", _LOGS),
    make_archive("TrainData.zip", {**_LOGS, "train_labeld.csv": LABEL_FILE}),
    make_archive(
        "labels.tar",
        {"train_labeld.csv": LABEL_FILE, "old/train_labeld.csv": LABEL_FILE},
    ),
]


@pytest.fixture(scope="module")
def game(tmp_path_factory, small_sample) -> str:
    data_dir = tmp_path_factory.mktemp("files")
    return write_game_data(
        data_dir, small_sample, log_files=FILES.items(), delivery_archives=ARCHIVES
    )


def read_stored_files(data_dir: str, table: str) -> list[tuple[str, bytes]]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def parse_csv(content: bytes) -> tuple[list[str], list[list[str]]]:
    lines = [
        line
        for line in content.decode("utf-8-sig").replace("\r", "").split("\n")
        if line
    ]
    header, *rows = csv.reader(lines or [""])
    return [name.lower() for name in header], rows


def try_decompress(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content)
    except CORRUPT_FILE_ERRORS:
        return None


def records(content: bytes | None, fields=LOG_FIELDS) -> list[tuple]:
    header, rows = parse_csv(content or b"")
    return [
        tuple(dict(zip(header, row)).get(f) or None for f in fields) for row in rows
    ]


def logs(data_dir: str) -> dict[str, bytes | None]:
    files = read_stored_files(data_dir, "log_files")
    return {
        name: try_decompress(content)
        for name, content in files
        if name.endswith(".csv.gz")
    }


def members(name: str, content: bytes) -> dict[str, bytes]:
    try:
        if name.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                return {member: archive.read(member) for member in archive.namelist()}
        tar_bytes = gzip.decompress(content) if name.endswith(".gz") else content
        with tarfile.open(fileobj=io.BytesIO(tar_bytes)) as archive:
            return {
                m.name: archive.extractfile(m).read() for m in archive if m.isfile()
            }
    except CORRUPT_FILE_ERRORS:
        return {}


@pytest.mark.parametrize("query", [jobs.land_log_files, stream_land_log_files])
def test_landing_is_idempotent_and_quarantines_corrupt_files(spark, game, out, query):
    expected = [
        (name, *record)
        for name, content in logs(game).items()
        for record in records(content)
    ]
    query(spark, game, out)
    assert_rows(query(spark, game, out), expected)
    quarantined = {path.name for path in Path(out).glob("**/quarantine/*.gz")}
    assert quarantined == {
        name for name, content in logs(game).items() if content is None
    }


def test_landing_preserves_extra_columns_and_source_files(spark, tmp_path, out):
    input_dir = write_folder(
        tmp_path / "inbox", {"drifted.csv.gz": FILES["drifted.csv.gz"]}
    )
    landed_df = land(list_files(spark, input_dir), out).rows
    assert_rows(
        landed_df.selectExpr("seq", "memo", "extra_columns['zone.name']"),
        [(" 1 ", 'a, "b"', "北"), (None, "short", None), ("2", None, None)],
    )
    assert Path(input_dir, "drifted.csv.gz").exists()


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 1000)
    monkeypatch.setattr(csv_files, "CHUNK_BYTES", 500)
    landed_df = land(
        list_files(
            spark, write_folder(tmp_path / "inbox", {"a.csv.gz": VALID_LOG_FILE})
        ),
        out,
    ).rows
    assert len(landed_df.inputFiles()) > 2
    assert_rows(landed_df.select(*LOG_FIELDS), records(try_decompress(VALID_LOG_FILE)))


@pytest.mark.parametrize(("held_blocks", "times"), [(1000, 1), (2, 2)])
def test_valid_log_is_reopened_only_if_it_exceeds_buffer(
    spark, tmp_path, out, monkeypatch, held_blocks, times
):
    access_log_path = str(tmp_path / "opened")
    original_open_file = csv_files.open_file

    def spy_open_file(path: str):
        with open(access_log_path, "a") as access_log:
            access_log.write(f"{path}\n")
        return original_open_file(path)

    monkeypatch.setattr(csv_files, "open_file", spy_open_file)
    monkeypatch.setattr(csv_files, "CHUNK_BYTES", 500)
    monkeypatch.setattr(csv_files, "HELD_BLOCKS", held_blocks)
    expected_statuses = {
        "whole.csv.gz": "readable",
        "no checksum.csv.gz": "damaged",
        "empty.csv.gz": "empty",
    }
    input_dir = write_folder(
        tmp_path / "inbox", {name: FILES[name] for name in expected_statuses}
    )
    result = land(list_files(spark, input_dir), out)
    assert_rows(
        result.rows.select(*LOG_FIELDS), records(try_decompress(VALID_LOG_FILE))
    )
    assert (
        dict(result.files.select("file_name", "status").collect()) == expected_statuses
    )
    assert Path(access_log_path).read_text().count("whole.csv.gz") == times


def test_resumed_landing_reports_status_and_counts_for_every_file(spark, game):
    expected = [
        (
            name,
            "quarantined" if content is None else "landed",
            len(records(content)),
            len({record[0] for record in records(content)} - {None}),
        )
        for name, content in logs(game).items()
    ]
    assert_rows(jobs.resume_landing(spark, game), expected)


def test_restart_discards_uncommitted_batch(spark, tmp_path, out, monkeypatch):
    input_dir = write_folder(
        tmp_path / "inbox", {f"{n}.csv.gz": VALID_LOG_FILE for n in range(3)}
    )
    files = list_files(spark, input_dir)
    assert LandingArea(spark, out).land_pending(files, max_files=1) == 1
    with monkeypatch.context() as patch:
        patch.setattr(landing, "mark_finished", lambda *_: None)
        LandingArea(spark, out).land_pending(files, max_files=1)
    landing_area = LandingArea(spark, out)
    assert [landing_area.land_pending(files), landing_area.land_pending(files)] == [
        2,
        0,
    ]
    assert landing_area.read().rows.count() == 3 * len(
        records(try_decompress(VALID_LOG_FILE))
    )


@pytest.mark.parametrize("separate_headers", [headers.MAX_SEPARATE_HEADERS, 1])
def test_schema_merge_preserves_columns_from_all_headers(
    spark, game, monkeypatch, separate_headers
):
    monkeypatch.setattr(headers, "MAX_SEPARATE_HEADERS", separate_headers)
    file_counts, non_null_counts, total_rows = Counter(), Counter(), 0
    for header, rows in (parse_csv(content or b"") for content in logs(game).values()):
        file_counts.update(header if rows else [])
        non_null_counts.update(
            name for row in rows for name, cell in zip(header, row) if cell
        )
        total_rows += len(rows)
    expected = [
        (name, count, non_null_counts[name], total_rows - non_null_counts[name])
        for name, count in file_counts.items()
    ]
    assert_rows(jobs.read_landed_logs(spark, game), expected)


def test_audit_reports_every_file(spark, game):
    def audit_file(name: str, content: bytes) -> tuple:
        if not name.endswith(".csv.gz"):
            return "skipped", *[None] * 5
        if not content or try_decompress(content) is None:
            return "damaged" if content else "empty", *[None] * 5
        header, rows = parse_csv(try_decompress(content))
        return (
            "ok" if rows else "no_records",
            len(rows),
            sum(len(row) < len(header) for row in rows),
            sum(len(row) > len(header) for row in rows),
            ",".join(sorted(set(LOG_FIELDS) - set(header))),
            ",".join(sorted(set(header) - set(LOG_FIELDS))),
        )

    expected = [
        (name, *audit_file(name, content))
        for name, content in read_stored_files(game, "log_files")
    ]
    assert_rows(log_file_audit(spark, game), expected)


def test_only_valid_top_level_logs_from_valid_archives_are_landed(spark, game, out):
    expected = [
        (name, member, *record)
        for name, content in read_stored_files(game, "delivery_archives")
        if "traindata" in name and not name.startswith(".")
        for member, compressed in members(name, content).items()
        if member.endswith(".csv.gz") and "/" not in member
        for record in records(try_decompress(compressed))
    ]
    jobs.extract_deliveries(spark, game, out)
    assert_rows(jobs.extract_deliveries(spark, game, out), expected)
    failures = (
        spark.read.parquet(f"{out}/unpacked/members")
        .filter("error IS NOT NULL")
        .collect()
    )
    failed_archives = {row.archive_name for row in failures}
    assert {name for name, _ in ARCHIVES if name.startswith("cut_")} <= failed_archives
    assert Path(out, "unpacked/labels/labels.tar/train_labeld.csv").exists()
    assert not Path(out, "unpacked/logs/c.csv.gz").exists()


def test_large_archive_is_unpacked_in_ranges(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(archives, "BYTES_PER_TASK", 2 * len(VALID_LOG_FILE))
    contents = {
        f"{'long name ' * n}{n}.csv.gz": VALID_LOG_FILE + bytes(n) for n in range(14)
    }
    valid_archives = dict(
        make_archive(f"traindata{suffix}", contents)
        for suffix in (".zip", ".tar", ".tgz")
    )
    # Corrupt one byte of the last member so that only that member fails.
    corrupt_zip = bytearray(valid_archives["traindata.zip"])
    corrupt_zip[corrupt_zip.rindex(VALID_LOG_FILE) + 100] ^= 1
    input_dir = write_folder(
        tmp_path / "inbox",
        {**valid_archives, "flawed_traindata.zip": bytes(corrupt_zip)},
    )

    members_df = deliveries.unpack_archives(
        archives.classify_archives(list_files(spark, input_dir)), out
    )
    assert_rows(
        members_df.selectExpr("archive_name", "file_name", "error IS NOT NULL"),
        [
            *(
                ("flawed_traindata.zip", member, member == [*contents][-1])
                for member in contents
            ),
            *((name, member, False) for name in valid_archives for member in contents),
        ],
    )
    for name in valid_archives:
        assert {
            f.name: f.read_bytes() for f in Path(out, "logs", name).glob("*.gz")
        } == contents


def test_labels_are_loaded_from_non_traindata_archives(spark, game):
    expected = [
        (name, *record)
        for name, content in read_stored_files(game, "delivery_archives")
        if "traindata" not in name and not name.startswith(".")
        for record in records(
            members(name, content).get("train_labeld.csv"), LABEL_FIELDS
        )
    ]
    assert_rows(jobs.load_label_files(spark, game), expected)


def test_unreadable_zip_members_are_reported_and_valid_members_are_landed(
    spark, tmp_path, out
):
    def make_corrupt_zip(
        name: str, field_offset: int, xor_mask: int
    ) -> tuple[str, bytes]:
        """Build a ZIP with one corrupted byte in the first member's central directory entry."""
        _, content = make_archive(
            name, {"bad.csv.gz": VALID_LOG_FILE, "good.csv.gz": VALID_LOG_FILE}
        )
        pos = content.index(b"PK\x01\x02") + field_offset
        return (
            name,
            content[:pos] + bytes([content[pos] ^ xor_mask]) + content[pos + 1 :],
        )

    input_archives = [
        make_corrupt_zip("encrypted_traindata.zip", 8, 0x01),
        make_corrupt_zip("method_traindata.zip", 10, 0x01),
        make_corrupt_zip("checksum_traindata.zip", 16, 0xFF),
        make_archive(
            "deep_traindata.tar",
            {"folder/" * 43 + "stray": b"x", "é" * 150 + ".csv.gz": VALID_LOG_FILE},
        ),
    ]
    (tmp_path / "in").mkdir()
    for name, content in input_archives:
        (tmp_path / "in" / name).write_bytes(content)
    landed_df = deliveries.extract(
        list_files(spark, str(tmp_path / "in")), out
    ).log.rows
    rows_per_log = len(gzip.decompress(VALID_LOG_FILE).splitlines()) - 1
    assert_rows(
        landed_df.groupBy("archive_name").count(),
        [(name, rows_per_log) for name, _ in input_archives],
    )
    failed_df = spark.read.parquet(f"{out}/unpacked/members").filter(
        "error IS NOT NULL"
    )
    expected = [(name, "bad.csv.gz") for name, _ in input_archives[:3]]
    assert_rows(failed_df.select("archive_name", "file_name"), expected)


def test_max_columns_limits_schema_growth_from_headerless_logs(spark, tmp_path, out):
    input_dir = tmp_path / "logs"
    input_dir.mkdir()
    for i in range(20):
        (input_dir / f"{i}.csv.gz").write_bytes(
            gzip.compress(f"{i},a\n99,b\n".encode())
        )
    files = list_files(spark, str(input_dir))
    with pytest.raises(ValueError, match="21 columns"):
        headers.land_by_header(files, out, max_columns=20)
    assert not Path(out, "rows").exists()

    landed_df = headers.land_by_header(files, out, max_columns=21).rows
    assert set(landed_df.columns) == {headers.ORIGIN_COLUMN, "a", *map(str, range(20))}
    assert_rows(landed_df.select("a"), [("b",)] * 20)
