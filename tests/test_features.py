"""Test feature logic on small event logs that can be verified by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from playtrace import EventKind, TiltRule, Trigger
from playtrace.features.activity import frequency, ranked_dates
from playtrace.features.series import daily_counts, filled_series
from playtrace.features.sessions import play_sessions
from playtrace.features.snapshots import weekly_snapshots
from playtrace.features.tilt import labelled_tilt_counts, tilt_counts
from tests.made_up import START, make_event, make_events_df, make_df
from tests.support import assert_rows

DAY = 86400


def test_tilt_window_bounds_are_inclusive(spark):
    delays = {"same": 0, "ten": 10, "late": 10.000001, "before": -0.000001}
    log = []
    for account, delay in delays.items():
        # The window spans midnight.
        log += [
            make_event(account, DAY - 5, "Die"),
            make_event(account, DAY - 5 + delay, "LeaveWorld"),
        ]
    counts_df = tilt_counts(make_events_df(spark, log)).select(
        "actor_account_id", "count_die_tilt"
    )
    assert_rows(counts_df, [("same", 1), ("ten", 1), ("late", 0), ("before", 0)])


def test_leave_event_counts_once_per_trigger_kind(spark):
    leave = make_event("a", 9, "LeaveWorld")
    log = [
        make_event("a", 1, "Die"),
        make_event("a", 2, "Die"),
        make_event("a", 3, "DuelEnd(PC)", 2),
        make_event("a", 4, "DuelEnd(Team)", 1),
        make_event("b", 5, "ResultOfTransform", 2),
        leave,
        leave,
        make_event("a", 10, "LeaveWorld", seq=leave["seq"]),
        make_event("a", 10, "LeaveWorld", seq=None),
        make_event("a", 10, "LeaveWorld", time="unreadable"),
        make_event(None, 1, "Die"),
        make_event(None, 2, "LeaveWorld"),
    ]
    assert_rows(
        tilt_counts(make_events_df(spark, log)), [("a", 1, 0, 1, 0), ("b", 0, 0, 0, 0)]
    )


def test_outcome_triggers_and_window_are_configurable(spark):
    rule = TiltRule(
        "Mine", (Trigger("won", "DuelEnd(PC)", 1, column="rests"),), timedelta(hours=3)
    )
    log = [
        make_event("a", 0, "DuelEnd(PC)", 1),
        make_event("a", 3 * 3600, "Mine"),
        make_event("a", 3 * 3600 + 1, "Mine"),
        make_event("a", 1, "LeaveWorld"),
    ]
    counts_df = tilt_counts(make_events_df(spark, log), rule)
    assert counts_df.columns == ["actor_account_id", "rests"]
    assert_rows(counts_df, [("a", 1)])


@pytest.mark.parametrize(
    "settings",
    [
        {"window": timedelta(seconds=-1)},
        {"triggers": ()},
        {
            "triggers": (
                Trigger("a", "Die", column="n"),
                Trigger("b", "Mine", column="n"),
            )
        },
    ],
)
def test_rejects_invalid_tilt_rule(settings):
    with pytest.raises(ValueError):
        TiltRule(**settings)


def test_base_table_has_one_row_per_label_for_active_accounts(spark):
    log = [
        make_event("a", 0.9, "Die"),
        make_event("a", 2.1, "LeaveWorld"),
        make_event("a", 0, "Mine", time=None),
        make_event("a", 1, "Mine", seq=None),
        make_event("timeless", 0, "Mine", time=None),
        make_event("unlabelled", 0, "Mine"),
    ]
    records = [
        ("a", "1", "3"),
        ("a", "0", "9+"),
        ("timeless", None, None),
        ("absent", "1", "1"),
    ]
    labels_df = make_df(
        spark, records, "actor_account_id string, churn_yn string, survival_time string"
    )
    assert_rows(
        labelled_tilt_counts(make_events_df(spark, log), labels_df),
        [
            ("a", 1, 0, 0, 0, Decimal("0.033333"), 3, "1", "3"),
            ("a", 1, 0, 0, 0, Decimal("0.033333"), 3, "0", "9+"),
            ("timeless", 0, 0, 0, 0, None, 1, None, None),
        ],
    )


def test_active_days_and_months_are_distinct_across_years(spark):
    log = [make_event("a", day * DAY, "Mine") for day in (0, 0, 30, 366)]
    events_df = make_events_df(
        spark,
        [*log, make_event("a", 0, "Mine", time=None), make_event(None, 0, "Mine")],
    )
    assert_rows(frequency(events_df), [("a", 3, 2), (None, 1, 1)])
    expected_dates = [date(2025, 1, 1), date(2024, 1, 31), date(2024, 1, 1), None]
    assert_rows(
        ranked_dates(events_df),
        [("a", day, rank) for rank, day in enumerate(expected_dates, 1)],
    )


def test_series_ends_before_last_active_day(spark):
    log = [
        make_event("a", 1 * DAY, "Die"),
        make_event("a", 1 * DAY, "Die"),
        make_event("a", 3 * DAY, "Mine"),
        make_event("a", 5 * DAY, "Die"),
        make_event("once", 5 * DAY, "Die"),
        make_event(None, 4 * DAY, "Die"),
        make_event(None, 5 * DAY, "Die"),
    ]
    daily_df = daily_counts(make_events_df(spark, log), [EventKind("deaths", "Die")])
    filled = [(True, 2), (False, 2), (True, 2), (False, 0), (True, 0)]
    expected = {"a": filled, "once": [(True, None)] * 5, None: [(True, None)] * 5}
    assert_rows(
        filled_series(daily_df, days=5),
        [
            (account, date(2024, 1, rn), rn, *values)
            for account, days in expected.items()
            for rn, values in enumerate(days, 1)
        ],
    )


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    log = [
        make_event("a", 0, "SignIn"),
        make_event("a", 1800, "Die"),
        make_event("a", 1805, "LeaveWorld"),
    ]
    sessions_df = play_sessions(
        make_events_df(spark, [*log, make_event("a", 3605.000001, "LeaveWorld")])
    )
    second_session_start = START + timedelta(seconds=3605.000001)
    assert_rows(
        sessions_df,
        [
            ("a", 1, START, START + timedelta(seconds=1805), 3, True),
            ("a", 2, second_session_start, second_session_start, 1, False),
        ],
    )


def test_late_arriving_trigger_affects_only_later_snapshots(spark):
    leave = make_event("a", DAY, "LeaveWorld")
    trigger = make_event(
        "a", DAY - 1, "Die", received_at=leave["received_at"] + timedelta(days=10)
    )
    snapshots_df = weekly_snapshots(
        make_events_df(spark, [leave, trigger]), lit(date(2024, 1, 15))
    )
    assert_rows(
        snapshots_df,
        [("a", date(2024, 1, 8), 1, 6, 1, 0), ("a", date(2024, 1, 15), 2, 13, 1, 1)],
    )
