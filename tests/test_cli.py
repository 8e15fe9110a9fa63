from pathlib import Path

import pytest

from playtrace.catalog import get_all_queries
from playtrace.cli import main
from tests.made_up import (
    ACTIONS_CSV,
    CODES_CSV,
    make_archive,
    make_event,
    write_folder,
    make_log_file,
)
from tests.support import assert_rows

LOG = make_log_file(
    [
        make_event("a", 0, "Die"),
        make_event("a", 20, "LeaveWorld"),
        make_event("b", 0, "Mine"),
    ]
)
LABELS = b"actor_account_id,churn_yn,survival_time\na,1,3\n"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner backed by a temp directory with synthetic inputs and both dictionaries."""
    archives = [
        make_archive("traindata.zip", {"a.csv.gz": LOG}),
        make_archive("labels.zip", {"train_labeld.csv": LABELS}),
    ]
    write_folder(tmp_path / "archives", dict(archives))
    write_folder(tmp_path / "logs", {"a.csv.gz": LOG})
    write_folder(
        tmp_path, {"actions.csv": ACTIONS_CSV.encode(), "codes.csv": CODES_CSV.encode()}
    )
    dictionary_args = "--actions @/actions.csv --codes @/codes.csv"

    def run_cli(command: str, *extra_args: str) -> None:
        args = command.replace("DICTIONARIES", dictionary_args).split()
        main([arg.replace("@", str(tmp_path)) for arg in args] + list(extra_args))

    return run_cli


def test_extract_consolidate_and_features_produce_export(run, spark, tmp_path, capsys):
    run("extract @/archives --out @/raw")
    run("consolidate @/raw/landed/rows DICTIONARIES --out @/events")
    run(
        "features @/events/consolidated --labels @/raw/labels/rows --out @/abt --tilt-seconds 20"
    )
    assert Path(tmp_path, "abt/tilt_agg.csv").read_text().splitlines()[1:] == [
        "a,1,0,0,0,0.333333,2,1,3"
    ]
    query = "SELECT max(logname_en) FROM full_data JOIN labels USING (actor_account_id)"
    run("sql @/events/consolidated --labels @/raw/labels/rows", query)
    assert "LeaveWorld|" in capsys.readouterr().out.splitlines()[-3]
    spark.sql("DROP TABLE tilt_agg")
    run(
        "sql @/events/consolidated --labels @/raw/labels/rows --features @/abt",
        "TABLE tilt_agg",
    )
    assert "0.333333|" in capsys.readouterr().out


def test_full_run_executes_pipeline_end_to_end(run, spark, tmp_path):
    run("full-run @/archives DICTIONARIES --out @/run --series-days 7 --save @/kept")
    assert spark.table("time_series_table").count() == 2 * 7
    saved_df = spark.read.parquet(f"{tmp_path}/kept/result")
    assert_rows(
        saved_df.select("actor_account_id", "count_die_tilt", "frequency_days"),
        [("a", 0, 1)],
    )


def test_update_merges_late_batch_into_warehouse(run, tmp_path):
    write_folder(
        tmp_path / "later", {"a.csv.gz": make_log_file([make_event("a", 15, "Die")])}
    )
    run("extract @/archives --out @/raw")
    run("land @/later --out @/landed")
    run(
        "load @/raw/landed/rows --labels @/raw/labels/rows DICTIONARIES --out @/store --show 0"
    )
    run("update 2024-01-02 @/landed/rows DICTIONARIES --out @/store --show 0")
    export_path = Path(tmp_path, "store/features/tilt_agg.csv")
    assert export_path.read_text().splitlines()[1:] == ["a,1,0,0,0,0.333333,3,1,3"]


def test_watch_streams_landed_logs(run, spark, tmp_path):
    run("land @/logs --incremental --out @/landed")
    run(
        "watch play-sessions @/landed/0000000000/rows DICTIONARIES --out @/live --save @/kept"
    )
    saved_df = spark.read.parquet(f"{tmp_path}/kept/result")
    assert_rows(
        saved_df.select("actor_account_id", "event_count"), [("a", 2), ("b", 1)]
    )


def test_queries_are_listed_and_run_by_name(run, small_sample, capsys):
    run("list")
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in get_all_queries())
    run("query activity_span", small_sample)
    assert "minutes_played: decimal(27,6)" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        run("query unheard_of", small_sample)
