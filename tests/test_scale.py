"""Scalability tests for task skew, column pruning, shuffle volume and scan counts."""

import json
import random
import re
import time
import uuid
from collections import defaultdict
from pathlib import Path

import pytest

from playtrace.catalog import get_all_queries
from playtrace.operators import keys
from playtrace.sinks.record_set import RecordSet
from playtrace.sinks.stored_table import StoredTable
from playtrace.social.communities import communities
from playtrace.social.links import PlayGraph
from playtrace.streaming.sessions import InactivityAlerts, PlaySessions
from tests.made_up import ACTIONS, make_event, write_game_data
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
ROWS_PER_SKEW_CASE = 20_000
PARTITIONS = 24

# Simulate large-data query plans: no input is small enough to broadcast, and any key may be skewed.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def write_skewed_game_data(directory: Path) -> str:
    """Write three equal skew cases: one bot, a duplicated leave, and a shared seq and link_id."""
    rng = random.Random(0)

    def make_random_event(account: str, **fields) -> dict:
        action = rng.choice(ACTIONS[:6])[1]
        return make_event(account, rng.uniform(0, 20 * 86400), action, 2, **fields)

    log = [
        *(make_random_event("bot") for _ in range(ROWS_PER_SKEW_CASE)),
        *[make_event("p0", 5, "LeaveWorld")] * ROWS_PER_SKEW_CASE,
        *(
            make_random_event(f"p{n % 5000}", seq="shared", link_id="festival")
            for n in range(ROWS_PER_SKEW_CASE)
        ),
    ]
    rng.shuffle(log)
    labels = [(f"p{n}", str(n % 2), str(n % 30)) for n in range(5000)] + [
        ("bot", "0", "9+")
    ]
    redelivery = [row for row in log[:900] if row["actor_account_id"] != "p0"]
    return write_game_data(
        directory, action_log=log, log_redelivery=redelivery, churn_labels=labels
    )


@pytest.fixture(scope="module")
def lopsided_game(tmp_path_factory) -> str:
    return write_skewed_game_data(tmp_path_factory.mktemp("lopsided"))


def rows_per_task(spark, action, metric: str = "Total Records Read") -> list[list[int]]:
    """Run `action` and return the shuffle rows (or bytes) read per task, grouped by stage."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    start_offset = event_log.stat().st_size
    sc.setLocalProperty("measured", tag)
    action()
    sc.setLocalProperty("measured", f"end of {tag}")
    spark.range(1).collect()
    sc.setLocalProperty("measured", None)

    # Spark writes its event log asynchronously but in order, so poll for the end marker.
    content = b""
    while f"end of {tag}".encode() not in content:
        time.sleep(0.05)
        content = event_log.read_bytes()[start_offset:]
    lines = content[: content.index(f"end of {tag}".encode())].splitlines()[:-1]
    jobs = [json.loads(line) for line in lines if tag.encode() in line]
    stage_ids = {stage_id for job in jobs for stage_id in job.get("Stage IDs", [])}
    reads_by_stage = defaultdict(list)
    for task in (
        json.loads(line) for line in lines if b'"SparkListenerTaskEnd"' in line[:40]
    ):
        shuffle_read = task["Task Metrics"]["Shuffle Read Metrics"][metric]
        reads_by_stage[task["Stage ID"]].append(shuffle_read)
    return [
        reads
        for stage_id, reads in reads_by_stage.items()
        if stage_id in stage_ids and any(reads)
    ]


def as_on_a_cluster(spark):
    session = spark.newSession()
    for name, value in CLUSTER_CONF.items():
        session.conf.set(name, value)
    return session


def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def run_with_cluster_conf(spark, query: str, data_dir: str) -> list[list[int]]:
    session = as_on_a_cluster(spark)
    return rows_per_task(
        spark,
        lambda: QUERIES[query](session, data_dir)
        .write.format("noop")
        .mode("append")
        .save(),
    )


@pytest.mark.parametrize(
    "query",
    [
        "tilt_agg",
        "time_series_table",
        "churn_feature_table",
        "tilt_event_pairs",
        "action_transitions",
        "last_action_before_leave",
        "play_sessions",
        "dedupe_events",
        "repeated_seq_audit",
        "upsert_redelivered_events",
        "team_tilt_contagion",
    ],
)
def test_hot_keys_do_not_cause_task_skew(spark, lopsided_game, monkeypatch, query):
    monkeypatch.setattr(keys, "KEYS_MAX_BYTES", 0)
    stages = run_with_cluster_conf(spark, query, lopsided_game)
    assert stages
    for task_rows in stages:
        assert max(task_rows) < max(
            ROWS_PER_SKEW_CASE / 4, 2 * sum(task_rows) / PARTITIONS
        )


@pytest.mark.parametrize(
    "query",
    [
        "tilt_counts",
        "action_transitions",
        "last_action_before_leave",
        "automation_signals",
    ],
)
def test_single_hour_burst_is_distributed_across_tasks(spark, tmp_path, query):
    burst = [
        make_event("bot", n * 3600 / ROWS_PER_SKEW_CASE, ("Die", "LeaveWorld")[n % 2])
        for n in range(ROWS_PER_SKEW_CASE)
    ]
    data_dir = write_game_data(tmp_path, action_log=burst)
    assert (
        max(map(max, run_with_cluster_conf(spark, query, data_dir)))
        < ROWS_PER_SKEW_CASE / 4
    )


def test_late_duplicates_are_detected_without_shuffling_history(spark, out):
    session = as_on_a_cluster(spark)
    records_df = session.range(ROWS_PER_SKEW_CASE + 50).selectExpr(
        "id", "date'2024-01-01' AS date"
    )
    record_set = RecordSet(session, out)
    record_set.add(records_df.filter(f"id < {ROWS_PER_SKEW_CASE}"), 0)
    stages = rows_per_task(
        spark,
        lambda: record_set.add(
            records_df.filter(f"id >= {ROWS_PER_SKEW_CASE - 50}"), 1
        ),
    )
    assert sum(map(sum, stages)) < 1000
    assert record_set.read().count() == ROWS_PER_SKEW_CASE + 50


@pytest.mark.parametrize("job", [PlaySessions, InactivityAlerts])
def test_small_batch_does_not_shuffle_stored_spans(spark, out, job):
    session = as_on_a_cluster(spark)
    events_df = session.range(ROWS_PER_SKEW_CASE + 50).selectExpr(
        "string(id % 5000) AS actor_account_id",
        "id * 600000000 AS micros",
        "'Mine' AS logname_en",
    )
    streaming_job = job(session, out)
    in_first_batch = f"micros < {ROWS_PER_SKEW_CASE} * 600000000L"
    streaming_job._absorb(events_df.filter(in_first_batch), 0)
    stages = rows_per_task(
        spark,
        lambda: streaming_job._absorb(events_df.filter(f"NOT {in_first_batch}"), 1),
    )
    assert streaming_job.result().count() > ROWS_PER_SKEW_CASE / 2
    assert sum(map(sum, stages)) < ROWS_PER_SKEW_CASE / 4


def test_small_redelivery_is_upserted_without_shuffling_log(spark, lopsided_game):
    stages = run_with_cluster_conf(spark, "upsert_redelivered_events", lopsided_game)
    assert sum(map(sum, stages)) < ROWS_PER_SKEW_CASE / 4


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        ("update_warehouse", "updated_features"),
        ("refresh_active_days", "refreshed_active_days"),
        ("upsert_redelivered_events", "merged_log"),
        ("refresh_time_series", "refreshed_time_series"),
        ("refresh_tilt_agg", "refreshed_tilt_agg"),
    ],
)
def test_redelivery_too_large_to_broadcast_does_not_shuffle_log(
    spark, tmp_path, monkeypatch, query, definition
):
    monkeypatch.setattr(keys, "KEYS_MAX_BYTES", 0)
    log = [make_event(f"p{n % 20}", 10 * n, "Mine") for n in range(ROWS_PER_SKEW_CASE)]
    redelivery = [
        make_event(f"p{n + 1}", 5, "Die", seq=log[n]["seq"]) for n in range(15)
    ]
    redelivery.append(make_event("p1", 6, "LeaveWorld"))
    labels = [(f"p{n}", "1", "2") for n in range(20)]
    data_dir = write_game_data(
        tmp_path, action_log=log, log_redelivery=redelivery, churn_labels=labels
    )
    session = without_broadcasts(spark)
    stages = rows_per_task(
        spark,
        lambda: assert_matches_sql(
            QUERIES[query](session, data_dir), definition, data_dir
        ),
    )
    assert sum(map(sum, stages)) < ROWS_PER_SKEW_CASE / 4


def write_no_tilt_game_data(directory: Path) -> str:
    """Write a log with a leave an hour after each death; the redelivery adds a tilt per account."""
    accounts = [f"p{n}" for n in range(ROWS_PER_SKEW_CASE // 20)]
    log = [
        make_event(a, 3600 * n, ("Die", "LeaveWorld")[n % 2])
        for a in accounts
        for n in range(20)
    ]
    redelivery = [make_event(account, 5, "LeaveWorld") for account in accounts]
    labels = [(account, "1", "2") for account in accounts]
    return write_game_data(
        directory, action_log=log, log_redelivery=redelivery, churn_labels=labels
    )


def assert_tilt_refresh_matches_sql(session, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES["refresh_tilt_agg"](session, data_dir), "refreshed_tilt_agg", data_dir
    )


def test_triggers_and_non_tilt_leaves_are_not_shuffled_after_classification(
    spark, tmp_path
):
    session = as_on_a_cluster(spark)
    data_dir = write_no_tilt_game_data(tmp_path)
    stages = rows_per_task(
        spark, lambda: assert_tilt_refresh_matches_sql(session, data_dir)
    )
    # The build and the refresh each shuffle these events twice: to deduplicate and to sort by time.
    assert sum(sum(task_rows) > ROWS_PER_SKEW_CASE / 4 for task_rows in stages) == 4


def test_refresh_sizes_partitions_by_bytes_and_restores_conf(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playtrace.session.SHUFFLE_BYTES", 64 * 2**10)
    session = spark.newSession()
    data_dir = write_no_tilt_game_data(tmp_path)
    # The default minimum partition size (1 MB) would put the whole dataset in one task.
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    original_conf = session.conf.getAll
    stages = rows_per_task(
        spark, lambda: assert_tilt_refresh_matches_sql(session, data_dir)
    )
    assert max(map(max, stages)) < ROWS_PER_SKEW_CASE / 10
    assert session.conf.getAll == original_conf


def test_new_sequence_numbers_are_looked_up_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "KEYS_MAX_BYTES", 0)
    log = [make_event("a", 0, "Die"), make_event("b", 5, "LeaveWorld")]
    redelivery = [
        log[1] | {"actor_account_id": "a"},
        *(make_event("a", n, "Mine") for n in range(1000)),
    ]
    labels = [("a", "1", "2"), ("b", "0", "9+")]
    data_dir = write_game_data(
        tmp_path, action_log=log, log_redelivery=redelivery, churn_labels=labels
    )
    session = without_broadcasts(spark)
    stages = rows_per_task(
        spark, lambda: assert_tilt_refresh_matches_sql(session, data_dir)
    )
    assert sum(map(sum, stages)) < 5 * len(redelivery)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        ("dedupe_events", "first_deliveries"),
        ("stream_dedupe_events", "distinct_records"),
    ],
)
def test_deduplication_does_not_shuffle_unique_records(
    spark, tmp_path, query, definition
):
    memo = "x" * 1000
    log = [make_event("a", n, "Mine", memo=memo) for n in range(1000)]
    # Spark's hash functions skip nulls, so these two distinct records collide.
    log += [log[0] | {"entity_code": "7"}, log[0] | {"target_code": "7"}]
    data_dir = write_game_data(
        tmp_path, action_log=log[100:] + log[500:510], log_redelivery=log[:110]
    )
    session = without_broadcasts(spark)
    stages = rows_per_task(
        spark,
        lambda: assert_matches_sql(
            QUERIES[query](session, data_dir), definition, data_dir
        ),
        metric="Local Bytes Read",
    )
    assert 0 < sum(map(sum, stages)) < len(log) * len(memo) / 4


def test_label_propagation_does_not_shuffle_all_memberships_per_iteration(spark):
    rematches_df = (
        without_broadcasts(spark)
        .range(ROWS_PER_SKEW_CASE)
        .selectExpr(
            "string(id % 200) AS actor_account_id", "string(id div 2) AS link_id"
        )
    )
    stages = rows_per_task(spark, lambda: communities(PlayGraph(rematches_df)))
    assert sum(map(sum, stages)) < 8 * ROWS_PER_SKEW_CASE


def test_published_table_shuffles_each_changed_key_once(spark, out):
    session = without_broadcasts(spark)
    table = StoredTable(session, out, ["key"])
    table.overwrite(session.range(20).selectExpr("id AS key", "id"))
    table.upsert(session.range(ROWS_PER_SKEW_CASE).selectExpr("id % 10 AS key", "id"))
    published_df = table.publish("many_rows_per_key")
    assert sum(map(sum, rows_per_task(spark, published_df.collect))) < 1000
    assert published_df.count() == ROWS_PER_SKEW_CASE + 10


def test_link_shared_by_all_players_is_not_expanded_into_pairs(spark, lopsided_game):
    stages = run_with_cluster_conf(spark, "neighbour_churn_exposure", lopsided_game)
    assert sum(map(sum, stages)) < 10 * ROWS_PER_SKEW_CASE


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        ("tilt_counts", "seq time logid actor_account_id log_detail_code"),
        ("daily_event_counts", "seq time logid actor_account_id log_detail_code"),
        ("active_accounts", "time logid actor_account_id"),
        ("action_mix", "logid actor_account_id"),
    ],
)
def test_log_is_scanned_once_with_column_pruning_and_pushdown(
    spark, small_sample, capsys, query, columns
):
    plan = get_query_plan(QUERIES[query](spark, small_sample), capsys)
    (scan,) = re.findall(
        r"action_log.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert "IsNotNull(actor_account_id)" in scan[0]
    assert re.findall(r"(\w+):", scan[1]) == columns.split()
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_tilt_event_pairs_reuses_one_scan_for_both_sides(spark, small_sample, capsys):
    pairs_df = QUERIES["tilt_event_pairs"](as_on_a_cluster(spark), small_sample)
    assert pairs_df.collect()
    pairs_df.explain()
    executed_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert executed_plan.count("FileScan parquet [seq#") == 1


@pytest.mark.parametrize("query", ["daily_tilt_trend", "tilt_rate_by_trigger"])
def test_action_filter_is_pushed_down_to_dictionary_scan(
    spark, small_sample, capsys, query
):
    plan = get_query_plan(QUERIES[query](spark, small_sample), capsys)
    (pushed_filters,) = re.findall(
        r"action_dictionary.parquet\]\nPushedFilters: (.*)", plan
    )
    assert "In(logname_en" in pushed_filters
