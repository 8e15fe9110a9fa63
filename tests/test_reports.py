"""Test reports against small datasets with hand-computed results."""

import math
from datetime import date, timedelta

from playtrace import TiltRule
from playtrace.analysis.churn import (
    adjusted_risk,
    estimate_survival_curves,
    tilt_association,
)
from playtrace.analysis.newcomers import first_day_retention
from playtrace.analysis.patches import tilt_effect
from playtrace.analysis.presence import concurrent_accounts, weekly_lifecycle
from playtrace.analysis.triggers import leave_rate_by_losing_streak
from playtrace.quality.drift import feature_drift
from playtrace.quality.labels import find_id_variants
from playtrace.rules import BAD_EVENTS
from playtrace.social.defeats import leave_rate_by_teammates
from tests.made_up import START, make_event, make_events_df, make_df, make_log_df
from tests.support import assert_rows

DEATH_TILT_RULE = TiltRule(triggers=BAD_EVENTS[:1])
LABELS_DDL = "actor_account_id string, churn_yn string, survival_time string"
TILTS_DDL = "actor_account_id string, count_die_tilt long"


def test_concurrency_counts_short_sessions_and_zero_fills_outages(spark):
    sessions = [
        ("a", 10, 40),
        ("b", 15, 45),
        ("c", 20, 50),
        ("d", 25, 55),
        ("e", 40, 100),
    ]
    sessions += [("a", 3.5 * 3600, 5 * 3600), ("b", 4 * 3600, 4 * 3600)]
    log = [make_event(account, start, "SignIn") for account, start, _ in sessions]
    log += [make_event(account, end, "LeaveWorld") for account, _, end in sessions]
    hourly_metrics = [(4, 180 / 3600), (0, 0.0), (0, 0.0), (1, 0.5), (1, 1.0)]
    assert_rows(
        concurrent_accounts(make_events_df(spark, log)),
        [
            (START + timedelta(hours=hour), *metrics)
            for hour, metrics in enumerate(hourly_metrics)
        ],
    )


def test_weekly_lifecycle_counts_lapsed_accounts_in_empty_weeks(spark):
    active_weeks = {"a": [0, 3, 4], "b": [0], "c": [0, 4], "d": [3]}
    log = [
        make_event(a, timedelta(weeks=week), "Mine")
        for a, weeks in active_weeks.items()
        for week in weeks
    ]
    assert_rows(
        weekly_lifecycle(make_events_df(spark, log)),
        [
            (date(2024, 1, 1), 3, 3, 0, 0, 0),
            (date(2024, 1, 8), 0, 0, 0, 0, 3),
            (date(2024, 1, 15), 0, 0, 0, 0, 0),
            (date(2024, 1, 22), 2, 1, 0, 1, 0),
            (date(2024, 1, 29), 2, 0, 1, 1, 1),
        ],
    )


def test_leave_rate_by_teammates_counts_other_losers_who_left(spark):
    log = [
        make_event(account, 0, "DuelEnd(Team)", 2, link_id="duel") for account in "abc"
    ]
    log += [
        make_event("a", 3, "LeaveWorld"),
        make_event("b", 10, "LeaveWorld"),
        make_event("c", 11, "LeaveWorld"),
    ]
    expected = [(2, 1, 2, 2, 1.0), (2, 2, 1, 0, 0.0)]
    assert_rows(leave_rate_by_teammates(make_events_df(spark, log)), expected)


def test_patch_windows_include_start_and_exclude_end(spark):
    log = [
        make_event("a", offset, "Die") for offset in (-3601, -3600, -1, 100, 3600)
    ] + [make_event("b", 0, "Die")]
    log += [
        make_event("a", 5, "LeaveWorld"),
        make_event("a", 110, "LeaveWorld"),
        make_event("b", 0, "LeaveWorld"),
    ]
    later_release = START + timedelta(days=9)
    patches_df = make_df(
        spark,
        [(1, START, [None, "Die"]), (2, later_release, [None, "die"]), (3, None, None)],
        "patch_id long, released_at timestamp, changed_actions array<string>",
    )
    assert_rows(
        tilt_effect(
            make_events_df(spark, log), patches_df, DEATH_TILT_RULE, timedelta(hours=1)
        ),
        [
            (1, "die", START, True, 2, 1, 0.5, 2, 2, 1.0, 0.5, 0.5 / math.sqrt(3 / 16)),
            (2, "die", later_release, False, 0, 0, None, 0, 0, None, None, None),
        ],
    )


def test_new_account_retention_includes_day_seven(spark):
    activity = [("a", 0, "Mine"), ("a", 0, "Die"), ("a", 7, "Mine"), ("b", 0, "Mine")]
    activity += [("b", 8, "Die"), ("c", 1, "SignIn"), ("too new", 2, "Mine")]
    log = [
        make_event(account, timedelta(days=day), action)
        for account, day, action in activity
    ]
    assert_rows(
        first_day_retention(make_events_df(spark, log)),
        [("Mine", 2, 1, 0.5, 0.0), ("Die", 1, 1, 1.0, 0.0), ("SignIn", 1, 0, 0.0, 0.5)],
    )


def test_win_resets_losing_streak(spark):
    log = [
        make_event("a", n * 5000, "DuelEnd(PC)", code)
        for n, code in enumerate([2, 2, 1, 2, 2, 2])
    ]
    log += [make_event("a", 5010, "LeaveWorld"), make_event("a", 25001, "LeaveWorld")]
    assert_rows(
        leave_rate_by_losing_streak(make_events_df(spark, log)),
        [(0, 1, 0, 0.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 1, 1, 1.0)],
    )


def test_adjusted_risk_controls_for_play_frequency(spark):
    groups = [
        (1, 1, [1]),
        (1, 0, [1, 1, 0, 0]),
        (9, 1, [1, 1, 0, 0]),
        (9, 0, [1, 0, 0, 0]),
    ]
    accounts = [
        (days, tilts, churn)
        for days, tilts, churn_labels in groups
        for churn in churn_labels
    ]
    features_df = make_df(
        spark, accounts, "frequency_days long, count_die_tilt long, churn int"
    )
    assert_rows(
        adjusted_risk(features_df, DEATH_TILT_RULE),
        [("die", 5, 8, (3 / 5) / (3 / 8), 2.0)],
    )


def test_tilt_association_matches_contingency_table(spark):
    tilt_df = make_df(spark, list(zip("abcdefgh", [3, 1, 1, 1, 0, 0, 0, 0])), TILTS_DDL)
    labels_df = make_df(spark, list(zip("abcdefgh", "11101000", "1" * 8)), LABELS_DDL)
    assert_rows(
        tilt_association(tilt_df, labels_df, DEATH_TILT_RULE),
        [("die", 4, 3, 4, 1, 3.0, 2.0)],
    )


def test_censored_accounts_remain_at_risk_through_last_day(spark):
    tilt_df = make_df(spark, [(account, 1) for account in "abcd"], TILTS_DDL)
    labels_df = make_df(
        spark, list(zip("abcd", "1010", ["2", "2+", "5", "9+"])), LABELS_DDL
    )
    assert_rows(
        estimate_survival_curves(tilt_df, labels_df, DEATH_TILT_RULE),
        [
            (True, 2, 4, 1, 1, 0.75),
            (True, 5, 2, 1, 0, 0.375),
            (True, 9, 1, 0, 1, 0.375),
        ],
    )


def test_most_frequent_id_variant_is_canonical(spark):
    log_df = make_log_df(
        spark,
        [make_event(account, 0, "Die") for account in ("ab", "ab", "AB", "c", None)],
    )
    assert_rows(
        find_id_variants(log_df, make_df(spark, [(" ab", "1", "3")], LABELS_DDL)),
        [("ab", "ab", 3, 2, 0), ("AB", "ab", 3, 1, 0), (" ab", "ab", 3, 0, 1)],
    )


def test_drift_stays_finite_when_all_accounts_change_bin(spark):
    weeks = [(date(2024, 1, 1), 0, 2), (date(2024, 1, 8), 1, 3)]
    snapshots_df = make_df(spark, weeks, "cutoff date, moved long, steady long")
    assert_rows(
        feature_drift(snapshots_df, ["moved", "steady"]),
        [
            (date(2024, 1, 8), "moved", 1, 1, math.log(3), "shifted"),
            (date(2024, 1, 8), "steady", 1, 1, 0.0, "stable"),
        ],
    )
