"""Test that warehouse updates match a full rebuild, even when interrupted or replayed."""

from pathlib import Path
from unittest.mock import patch

import pytest

from playtrace import GameData
from playtrace.plans import merges
from playtrace.plans.queries import refresh_tilt_agg
from playtrace.plans.warehouse import Warehouse
from playtrace.sinks.stored_table import StoredTable
from playtrace.sinks.workspace import shared_folder
from tests.made_up import decoder, make_event, make_df, make_log_df, write_game_data
from tests.support import assert_matches_sql, assert_rows

LABEL_SCHEMA = "actor_account_id string, churn_yn string, survival_time string"


def test_interrupted_update_completes_on_retry(spark, odd_game, out):
    data = GameData(spark, odd_game)
    delivery = data.table("log_redelivery")
    revisions = data.table("label_revisions")
    Warehouse(spark, out, data.decoder).load(data.log(), data.labels())
    for step in ("merges.merge_delivery", "warehouse.mark_finished"):
        interrupt_patch = patch(f"playtrace.plans.{step}", side_effect=InterruptedError)
        with interrupt_patch, pytest.raises(InterruptedError):
            Warehouse(spark, out, data.decoder).update("march", delivery, revisions)

    warehouse = Warehouse(spark, out, data.decoder)
    warehouse.update("march", delivery, revisions)
    assert_matches_sql(warehouse.log.read(), "merged_log", odd_game)
    assert_matches_sql(warehouse.labels.read(), "revised_labels", odd_game)
    assert_matches_sql(
        warehouse.tables.labelled_features(), "updated_features", odd_game
    )
    assert_matches_sql(
        spark.table("time_series_table"), "refreshed_time_series", odd_game
    )


def test_replayed_delivery_does_not_overwrite_newer_data(spark, out):
    def make_leave_delivery(seconds: int):
        return make_log_df(
            spark, [make_event("a", seconds, "LeaveWorld", seq="corrected")]
        )

    warehouse = Warehouse(spark, out, decoder(spark))
    log = make_log_df(spark, [make_event("a", 0, "Die")])
    labels = make_df(spark, [("a", "1", "3")], LABEL_SCHEMA)
    warehouse.load(log, labels)
    for name, seconds in [("first", 60), ("second", 5), ("first", 60)]:
        warehouse.update(name, make_leave_delivery(seconds))
    assert_rows(
        spark.table("tilt_agg").select("count_die_tilt", "activity_count"), [(1, 2)]
    )
    with pytest.raises(FileExistsError):
        warehouse.load(log, labels)
    with pytest.raises(ValueError, match="series length"):
        Warehouse(spark, out, decoder(spark), series_days=7).update(
            "third", make_leave_delivery(9)
        )


@pytest.mark.parametrize(
    ("name", "error"), [("../up", ValueError), ("fine", FileNotFoundError)]
)
def test_update_requires_valid_name_and_loaded_warehouse(spark, out, name, error):
    with pytest.raises(error):
        Warehouse(spark, out, decoder(spark)).update(name, make_log_df(spark, []))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_merge_revisions_is_independent_of_batch_order(
    spark, medium_sample, out, order
):
    data = GameData(spark, medium_sample)
    merges.label_table(spark, out).overwrite(merges.with_empty_revision(data.labels()))
    for batch_id in order:
        revisions = data.table("label_revisions").filter(
            f"pmod(revision_id, 3) = {batch_id}"
        )
        merges.merge_revisions(merges.label_table(spark, out), revisions)
    assert_matches_sql(
        merges.label_table(spark, out).read(), "revised_labels", medium_sample
    )


def test_refresh_writes_only_affected_account_and_cleans_up_step_folders(
    spark, tmp_path, out
):
    def list_step_folders() -> set[Path]:
        return set(
            Path(shared_folder(spark).removeprefix("file:")).glob("playtrace/step-*")
        )

    accounts = [f"p{n}" for n in range(20)]
    data_dir = write_game_data(
        tmp_path,
        action_log=[make_event(account, 0, "Die") for account in accounts],
        log_redelivery=[make_event("p3", 5, "LeaveWorld")],
        churn_labels=[(account, "1", "2") for account in accounts],
    )
    folders_before = list_step_folders()
    for _ in range(2):
        refreshed = refresh_tilt_agg(spark, data_dir, out).select(
            "actor_account_id", "count_die_tilt"
        )
        assert_rows(
            refreshed, [(account, int(account == "p3")) for account in accounts]
        )
    _, *incremental_paths = sorted(map(str, Path(out, "tilt_agg").iterdir()))
    assert_rows(
        spark.read.parquet(*incremental_paths).select("actor_account_id").distinct(),
        [("p3",)],
    )
    assert list_step_folders() == folders_before


def test_small_upserts_do_not_rewrite_large_table(spark, out):
    table = StoredTable(spark, out, ["id"])
    table.overwrite(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    for i in range(10):
        updates = spark.range(1, numPartitions=1).selectExpr(
            f"{i % 4}L AS id", f"{i}L AS value"
        )
        table.upsert(updates, clear=spark.range(100 + i, 101 + i, numPartitions=1))
    assert len(list(Path(out).glob("*-snapshot-*"))) == 1
    for stored in (table.read(), table.publish("barely_changed")):
        assert stored.count() == 50_000 - 10
        assert_rows(stored.filter("id < 4"), [(0, 8), (1, 9), (2, 6), (3, 7)])
