"""Tests for batch job outputs, idempotency and recovery after interruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrace import GameData
from playtrace.operators.decode import DuplicateKeyError
from playtrace.plans import dictionaries, merges
from playtrace.plans import queries as jobs
from playtrace.plans.event_tables import consolidate, store_typed_events
from playtrace.plans.feature_tables import ALL_TABLES, TIME_SERIES, FeatureTables
from playtrace.plans.full_run import FullRun
from playtrace.quality.decoding import validate
from tests import made_up
from tests.made_up import (
    CODES,
    decoder,
    make_event,
    make_events_df,
    make_df,
    make_log_df,
)
from tests.support import assert_matches_sql, assert_rows, rows

DAY = 86400


def test_consolidate_limits_rows_per_file_and_overwrites_output(spark, out):
    log_df = make_log_df(
        spark, [make_event("a", n, "Die") for n in range(25)]
    ).coalesce(1)
    for _ in range(2):
        consolidate(log_df, decoder(spark), out, rows_per_file=10)
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(out).glob("*.parquet")
    ]
    assert sorted(row_counts) == [5, 10, 10]


def test_duplicate_dictionary_keys_raise_and_preserve_previous_output(spark, out):
    log_df = make_log_df(spark, [make_event("a", 0, "Die")])
    consolidate(log_df, decoder(spark), out)
    with pytest.raises(DuplicateKeyError):
        consolidate(log_df, decoder(spark, codes=CODES * 2), out)
    assert spark.read.parquet(out).count() == 1


def test_typed_events_are_partitioned_by_date(spark, out):
    store_typed_events(make_events_df(spark, [make_event("a", 9 * DAY, "Die")]), out)
    log = [
        make_event("a", 0, "Die"),
        make_event("a", DAY, "Die"),
        make_event("a", 0, "Die", time="?"),
    ]
    result = store_typed_events(make_events_df(spark, log), out)
    assert (result.rows.count(), result.unreadable_times) == (3, 1)
    partitions = sorted(path.name for path in Path(out).glob("event_date=2*"))
    assert partitions == ["event_date=2024-01-01", "event_date=2024-01-02"]


def test_validate_quarantines_invalid_rows_without_data_loss(spark, out):
    log_df = make_log_df(
        spark,
        [
            make_event("a", 0, "Die", " 02"),
            make_event(None, 0, "Die", "2.0", seq=None),
            make_event(None, 0, "Die", time="", logid="x"),
        ],
    )
    result = validate(log_df, decoder(spark), out)
    assert_rows(
        result.sound.unionByName(result.quarantined.drop("reasons")), rows(log_df)
    )
    assert result.sound.count() == 1
    assert result.rows_per_fault == dict(
        no_seq=1, no_account=2, bad_time=1, unknown_action=1, bad_code=1
    )


def test_dictionary_update_redecodes_stored_events(spark, out):
    codes = ["1", "02", "3", "3", "4", "x", None]
    log_df = make_log_df(
        spark, [make_event("a", 0, "DuelEnd(PC)", code) for code in codes]
    )
    old_decoder = decoder(spark)
    new_decoder = decoder(
        spark, codes=[CODES[0], ("Outcome", 2, "Lost"), ("Outcome", 4, "Fled")]
    )
    table = dictionaries.decoded_event_table(spark, out)
    table.overwrite(old_decoder.consolidate(log_df))
    report_df = dictionaries.apply_dictionary_update(
        table, old_decoder.codes, new_decoder.codes
    )
    assert_rows(table.read(), rows(new_decoder.consolidate(log_df)))
    assert_rows(
        report_df.select("code", "change", "event_count"),
        [(2, "reworded", 1), (3, "removed", 2), (4, "added", 1)],
    )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.upsert_redelivered_events, "merged_log"),
        (jobs.apply_label_revisions, "revised_labels"),
    ],
)
def test_merge_is_idempotent(spark, odd_game, out, job, definition):
    job(spark, odd_game, out)
    assert_matches_sql(job(spark, odd_game, out), definition, odd_game)


def test_redelivered_rows_with_null_seq_are_quarantined(spark, out):
    table = merges.log_table(spark, f"{out}/log")
    table.overwrite(make_log_df(spark, [make_event("stored", 0, "Die", seq=None)]))
    merges.merge_delivery(
        table,
        make_log_df(spark, [make_event("new", 0, "Die", seq=None)]),
        f"{out}/aside",
    )
    assert_rows(table.read().select("actor_account_id"), [("stored",)])
    assert_rows(
        spark.read.parquet(f"{out}/aside").select("actor_account_id"), [("new",)]
    )


def test_refresh_is_idempotent(spark, odd_game, out):
    data = GameData(spark, odd_game)
    tables = FeatureTables(spark, out, [TIME_SERIES])
    tables.build(data.events())
    for _ in range(2):
        tables.refresh(data.log(), data.table("log_redelivery"), data.decoder.events)
    assert_matches_sql(spark.table(TIME_SERIES), "refreshed_time_series", odd_game)


def test_refresh_recomputes_only_affected_accounts(spark, out):
    log = [
        make_event("untouched", 0, "Die"),
        make_event("provoked", 5, "LeaveWorld"),
        make_event("emptied", 0, "Die", seq="moved"),
    ]
    delivery_df = make_log_df(spark, [make_event("provoked", 0, "Die", seq="moved")])
    label_rows = [(row["actor_account_id"], "0", "1") for row in log]
    labels_df = make_df(
        spark,
        label_rows,
        "actor_account_id string, churn_yn string, survival_time string",
    )
    tables = FeatureTables(spark, out, ["tilt_agg"])
    tables.build(make_events_df(spark, log), labels_df)
    # The extra row would appear in the result if its account were recomputed.
    extended_log_df = make_log_df(
        spark, [*log, make_event("untouched", 1, "LeaveWorld")]
    )
    tables.refresh(extended_log_df, delivery_df, decoder(spark).events, labels_df)
    assert_rows(
        spark.table("tilt_agg").select(
            "actor_account_id", "count_die_tilt", "activity_count"
        ),
        [("untouched", 0, 1), ("provoked", 1, 2)],
    )


def test_interrupted_run_resumes_and_matches_reference_sql(
    spark, tmp_path, out, monkeypatch
):
    # Unquoted CSV cannot distinguish empty strings from nulls or store values containing commas.
    log = [
        {name: value or None for name, value in row.items()}
        for row in made_up.edge_case_log(seed=6, size=400)
        if "," not in (row["actor_account_id"] or "")
    ]
    labels = [
        ("bot", "0", "9+"),
        ("bot", "1", None),
        ("a", "1", "2"),
        ("absent", "1", "2"),
    ]
    label_file = b"actor_account_id,churn_yn,survival_time\nbot,0,9+\nbot,1,\na,1,2\nabsent,1,2\n"
    archives = [
        made_up.make_archive(
            "traindata_1.zip", {"a.csv.gz": made_up.make_log_file(log[:150])}
        ),
        made_up.make_archive(
            "traindata_2.tar.gz", {"a.csv.gz": made_up.make_log_file(log[150:])}
        ),
        made_up.make_archive("labels.tar", {"train_labeld.csv": label_file}),
    ]
    data_dir = made_up.write_game_data(
        tmp_path / "game",
        action_log=log,
        churn_labels=labels,
        delivery_archives=archives,
    )
    input_dir = made_up.write_folder(tmp_path / "inbox", dict(archives))

    def make_pipeline() -> FullRun:
        return FullRun(spark, input_dir, decoder(spark), out)

    assert make_pipeline().run(stop_after="landed") == ["unpacked", "landed"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureTables, "export_tilt_csv", _interrupt)
        make_pipeline().run()
    assert [make_pipeline().run(), make_pipeline().run()] == [["features"], []]

    result_df = jobs.archives_to_features(spark, data_dir, out)
    assert_matches_sql(result_df, "labelled_activity", data_dir)
    for name in ALL_TABLES:
        assert_matches_sql(spark.table(name), name, data_dir)
    assert len(Path(out, "features/tilt_agg.csv").read_text().splitlines()) == 1 + 3


def _interrupt(_):
    raise InterruptedError
