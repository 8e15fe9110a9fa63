"""Test that approximate and iterative results are within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from playtrace.analysis import queries
from tests.support import assert_rows, run_reference_sql, rows


def test_sketches_estimate_active_accounts_within_five_percent(
    spark, medium_sample, out
):
    exact = rows(run_reference_sql("active_accounts", medium_sample))
    estimates = rows(queries.approx_active_accounts(spark, medium_sample, out))
    assert estimates == [
        (date, *(pytest.approx(count, rel=0.05, abs=2) for count in counts))
        for date, *counts, _ in exact
    ]
    sketches = spark.read.parquet(f"{out}/daily_sketches").collect()
    assert len(sketches) == len(exact)
    assert max(len(row.sketch) for row in sketches) < 20_000


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, odd_game):
    delays = defaultdict(list)
    for trigger in run_reference_sql("followed_triggers", odd_game).to_pylist():
        if trigger["micros_to_leave"] is not None:
            delays[trigger["kind"]].append(trigger["micros_to_leave"])
    quantiles = rows(queries.approx_leave_delay_quantiles(spark, odd_game))
    assert len(quantiles) == 6 * len(delays)
    for kind, percentile, count, delay in quantiles:
        sorted_delays = sorted(delays[kind])
        assert count == len(sorted_delays) and delay in sorted_delays
        target_rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert bisect_left(sorted_delays, delay) + 1 - tolerance <= target_rank
        assert target_rank <= bisect_right(sorted_delays, delay) + tolerance


def test_leave_probabilities_match_markov_chain_reference(spark, odd_game):
    transitions = defaultdict(dict)
    for action, next_action, _, _, probability in rows(
        run_reference_sql("action_transitions", odd_game)
    ):
        transitions[action][next_action] = probability
    actions = set(run_reference_sql("steps", odd_game)["logname_en"].to_pylist()) - {
        "LeaveWorld"
    }
    leave_probs, expected = dict.fromkeys(actions, 0.0), []
    for step_count in range(1, 11):
        prev_probs = leave_probs | {"LeaveWorld": 1.0}
        leave_probs = {
            a: sum((p * prev_probs[b] for b, p in transitions[a].items()), 0.0)
            for a in actions
        }
        expected += [
            (action, step_count, value) for action, value in leave_probs.items()
        ]
    assert_rows(queries.leave_chance_by_action(spark, odd_game), expected)
