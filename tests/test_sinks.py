import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from playtrace.paths import qualify_path
from playtrace.sinks import stored_table
from playtrace.sinks.csv_export import export_csv
from playtrace.sinks.record_set import RecordSet
from playtrace.sinks.stored_table import StoredTable
from playtrace.sinks.workspace import (
    IterationCheckpointer,
    materialize,
    shared_folder,
    staged,
)
from playtrace.sources.storage import child_path, original_name
from tests.made_up import make_df
from tests.support import assert_rows, in_order


@pytest.fixture
def pairs(spark):
    return lambda *records: make_df(spark, records, "key string, n int")


def test_upsert_replaces_all_rows_for_matching_keys(spark, pairs, out):
    table = StoredTable(spark, out, ["key"])
    table.overwrite(pairs(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(pairs(("a", 6), ("d", 7), ("d", 7)), clear=pairs(("b", 0)))
    table.upsert(pairs((None, 8), ("b", 9)), clear=pairs(("a", 0)))
    expected = [("b", 9), ("c", 5), ("d", 7), ("d", 7), (None, 8)]
    assert_rows(StoredTable(spark, out, ["key"]).read(), expected)
    assert_rows(table.publish("published_pairs"), expected)


def test_pending_changes_are_compacted_into_snapshot(spark, pairs, out, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    table = StoredTable(spark, out, ["key"])
    for n in range(3):
        table.upsert(pairs(("same", n), (f"k{n}", n)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert_rows(table.read(), [("same", 2), ("k0", 0), ("k1", 1), ("k2", 2)])


def test_writer_removes_only_its_own_outdated_versions(spark, pairs, out):
    StoredTable(spark, out, ["key"]).overwrite(pairs(("a", 0)))
    table = StoredTable(spark, out, ["key"])
    table.overwrite(pairs(("a", 1)))
    table.overwrite(pairs(("a", 2)))
    previous_df = table.read()
    table.overwrite(pairs(("a", 3)))
    assert sorted(int(version_dir.name[:8]) for version_dir in Path(out).iterdir()) == [
        1,
        3,
        4,
    ]
    assert_rows(previous_df, [("a", 2)])


def test_interrupted_upsert_leaves_table_unchanged(spark, pairs, out, monkeypatch):
    table = StoredTable(spark, out, ["key"])
    table.overwrite(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(pairs(("a", 2)).withColumn("n", raise_error("lost").cast("int")))
    with monkeypatch.context() as patch:
        patch.setattr(stored_table, "mark_finished", lambda *_: None)
        table.upsert(pairs(("a", 3), ("b", 3)))
    assert_rows(table.read(), [("a", 1)])
    table.upsert(pairs(("a", 4)))
    assert_rows(table.read(), [("a", 4)])


def test_record_set_deduplicates_across_batches_and_replays(spark, out):
    def make_batch(*records):
        return make_df(spark, records, "name string, date date")

    early_row = ("a", date(2024, 1, 1))
    late_row = ("b", date(2024, 3, 1))
    null_row = (None, None)
    record_set = RecordSet(spark, out)
    assert_rows(
        record_set.add(make_batch(early_row, early_row, null_row), 0),
        [early_row, null_row],
    )
    for _ in range(2):
        assert_rows(
            RecordSet(spark, out).add(make_batch(early_row, late_row, null_row), 1),
            [late_row],
        )
    assert_rows(record_set.read(), [early_row, late_row, null_row])


def test_export_writes_single_standard_csv_file(spark, tmp_path):
    names = [
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "back\\slash",
        "한글",
        "#1",
        "",
        None,
    ]
    records = [(name, Decimal("0.000001") * n) for n, name in enumerate(names)]
    df = make_df(spark, records, "name string, minutes decimal(27,6)").repartition(3)
    path = tmp_path / "export.csv"
    export_csv(df.limit(1), str(path))
    exported_df = export_csv(df, str(path))

    with path.open(newline="", encoding="utf-8") as file:
        header, *csv_rows = csv.reader(file)
    assert header == ["name", "minutes"]
    assert in_order(csv_rows) == in_order((name or "", f"{n:f}") for name, n in records)
    assert_rows(exported_df, [(name or None, f"{n:f}") for name, n in records])


def test_materialize_writes_to_shared_directory(spark, pairs):
    materialized_df = materialize(pairs(("a", 1)))
    shared_dir = qualify_path(spark, shared_folder(spark)).removeprefix("file:")
    assert all(shared_dir in file for file in materialized_df.inputFiles())
    assert_rows(materialized_df, [("a", 1)])


def test_staging_directory_is_removed_on_exit(pairs):
    with staged(pairs(("a", 1))) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists()
    assert not staging_dir.exists()


def test_checkpointer_keeps_only_latest_state(pairs):
    checkpointer = IterationCheckpointer()
    state_df = pairs(("a", 0))
    files = []
    for _ in range(3):
        state_df = checkpointer.advance(state_df.withColumn("n", col("n") + 1))
        files.append(Path(state_df.inputFiles()[0].removeprefix("file://")))
    assert [file.exists() for file in files] == [False, False, True]
    assert_rows(state_df, [("a", 3)])


def test_cluster_never_falls_back_to_local_directory():
    def make_fake_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        shared_folder(make_fake_session({"spark.checkpoint.dir": "hdfs:/shared/"}))
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session({}))


@pytest.mark.parametrize(
    "name", ["../up.csv", "/etc/x", "..", "_x", "a%2Fb", "a*b:c", "한 글"]
)
def test_child_path_prevents_traversal_and_round_trips(name):
    path = child_path("/folder", name)
    assert Path(path).resolve().parent == Path("/folder")
    assert original_name(path) == name
