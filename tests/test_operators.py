"""Test skew-safe operators against brute force, using narrow time slices to cover boundaries."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from playtrace.names import ACCOUNT
from playtrace.operators.day_grid import FillStrategy, build_day_grid
from playtrace.operators.intervals import join_preceding
from playtrace.operators.keys import KeySet, semi_join_keys, anti_join_keys
from playtrace.operators.ranking import with_global_rank
from playtrace.operators.spans import blocks, merge_spans
from playtrace.operators.timeline import (
    look_ahead,
    look_back,
    with_running_totals,
    with_lead_columns,
)
from playtrace.operators.totals import Total
from playtrace.sinks.workspace import materialize
from tests.made_up import make_df
from tests.support import assert_rows

_rng = random.Random(7)
POINTS = [
    (_rng.choice("aaabc"), _rng.randint(-150, 150), row_id, _rng.random() < 0.3)
    for row_id in range(260)
]


@pytest.fixture
def points(spark):
    return make_df(
        spark, POINTS, f"{ACCOUNT} string, micros bigint, id bigint, marked boolean"
    )


def marked_times(account: str) -> list[int]:
    return [
        micros
        for row_account, micros, _, marked in POINTS
        if row_account == account and marked
    ]


@pytest.mark.parametrize(("look", "direction"), [(look_back, 1), (look_ahead, -1)])
@pytest.mark.parametrize("reach", [0, 7, 40])
def test_time_gap_to_nearest_marked_row(points, look, direction, reach):
    def get_expected_gap(account, micros):
        gaps = [
            (micros - marked_micros) * direction
            for marked_micros in marked_times(account)
        ]
        return min((gap for gap in gaps if 0 <= gap <= reach), default=None)

    result_df = look(points, {"gap": col("marked")}, reach, width=16)
    assert_rows(
        result_df.select("id", "gap"),
        [(n, get_expected_gap(a, t)) for a, t, n, _ in POINTS],
    )


@pytest.mark.parametrize("from_end", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_running_totals_accumulate_across_slices(points, from_end, strict):
    def get_expected_totals(account, micros):
        gaps = {
            t: (t - micros if from_end else micros - t) for t in marked_times(account)
        }
        times = [t for t in marked_times(account) if gaps[t] >= strict]
        return (sum(times), max(times)) if times else (None, None)

    marked_micros = expr("if(marked, micros, NULL)")
    totals = [
        Total("total", F.sum, marked_micros),
        Total("latest", F.max, marked_micros),
    ]
    result_df = with_running_totals(points, totals, from_end, strict, width=16).select(
        "id", "total", "latest"
    )
    assert_rows(result_df, [(n, *get_expected_totals(a, t)) for a, t, n, _ in POINTS])


@pytest.mark.parametrize("depth", [1, 3])
def test_lead_columns_cross_slice_boundaries(points, depth):
    expected = []
    for _, account_points in groupby(sorted(POINTS), key=lambda point: point[0]):
        ids = [point[2] for point in account_points] + [None] * depth
        expected += [ids[i : i + depth + 1] for i in range(len(ids) - depth)]
    result_df = with_lead_columns(
        points, ["id"], tie_breakers=["id"], depth=depth, width=16
    )
    assert_rows(
        result_df.select("id", *(f"id_{offset + 1}" for offset in range(depth))),
        expected,
    )


@pytest.mark.parametrize("reach", [0, 7])
def test_interval_join_finds_each_pair_once(points, reach):
    earlier_df = points.filter("marked").selectExpr(
        ACCOUNT, "micros AS earlier_micros", "id AS cause"
    )
    expected = [
        (later[2], earlier[2])
        for later in POINTS
        for earlier in POINTS
        if earlier[3] and earlier[0] == later[0] and 0 <= later[1] - earlier[1] <= reach
    ]
    assert_rows(
        join_preceding(points, earlier_df, reach).select("id", "cause"), expected
    )


def test_spans_split_only_when_max_gap_is_exceeded(points):
    max_gap, expected = 4, []
    for account, micros, _, _ in sorted(POINTS):
        if (
            expected
            and expected[-1][0] == account
            and micros - expected[-1][2] <= max_gap
        ):
            expected[-1][2:] = [micros, expected[-1][3] + 1]
        else:
            expected.append([account, micros, micros, 1])
    totals = [Total("size", F.sum, lit(1))]
    spans_df = merge_spans(blocks(points, max_gap, totals), max_gap, totals)
    assert_rows(
        spans_df.select(ACCOUNT, "first_micros", "last_micros", "size"), expected
    )


@pytest.mark.parametrize("fill", FillStrategy)
def test_day_grid_fills_idle_days(spark, fill):
    num_days, rng = 6, random.Random(3)
    activity_by_account = {
        f"p{n}": {
            date(2024, 2, 20) + timedelta(d): d + 1
            for d in rng.sample(range(14), n % 7)
        }
        for n in range(1, 60)
    }
    expected = []
    for account, values in ((a, v) for a, v in activity_by_account.items() if v):
        grid = [max(values) - timedelta(offset) for offset in range(num_days, 0, -1)]
        for rn, day in enumerate(grid, 1):
            before = [values[d] for d in grid if d in values and d <= day]
            after = [values[d] for d in grid if d in values and d > day]
            value = {
                FillStrategy.NEAREST: next(iter(before[-1:] + after), None),
                FillStrategy.FORWARD: before[-1] if before else None,
                FillStrategy.ZERO: values.get(day, 0),
            }[fill]
            expected.append((account, day, rn, day not in values, value))

    records = [
        (a, day, value)
        for a, values in activity_by_account.items()
        for day, value in values.items()
    ]
    daily_df = make_df(spark, records, f"{ACCOUNT} string, date date, n bigint")
    assert_rows(
        build_day_grid(daily_df, ["n"], num_days, fill).drop("stale_days"), expected
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(spark, [("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, n int")
    keys_df = make_df(spark, [("a",), ("a",), (None,)], "key string")
    assert_rows(semi_join_keys(df, keys_df, ["key"]), [("a", 1), ("a", 2), (None, 3)])
    assert_rows(anti_join_keys(df, keys_df, ["key"]), [("b", 4)])


def test_key_set_matches_exactly_despite_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr("playtrace.operators.keys.KEYS_MAX_BYTES", 0)
    monkeypatch.setattr("playtrace.operators.keys.FILTER_MAX_BLOCKS", 1)
    matched_keys = [(None,), *((f"k{n}",) for n in range(120))]
    unmatched_keys = [(f"other {n}",) for n in range(200)]
    df = make_df(spark, (matched_keys + unmatched_keys) * 2, "key string")
    key_set = KeySet(make_df(spark, matched_keys, "key string"))
    assert 2 * len(matched_keys) < key_set.split(df)[0].count() < df.count()
    assert_rows(key_set.inside(df, materialize), matched_keys * 2)
    assert_rows(key_set.outside(df), unmatched_keys * 2)


def test_global_rank_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores_df = session.range(500, numPartitions=5).selectExpr(
        "id", "id * 37 % 50 AS score"
    )
    expected_order = sorted(range(500), key=lambda n: (-(n * 37 % 50), n))
    ranked_df = with_global_rank(scores_df, "rank", desc("score"), "id")
    assert_rows(ranked_df.select("rank", "id"), enumerate(expected_order, 1))
