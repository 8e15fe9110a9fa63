"""Test that every query expressible in plain SQL exactly matches its reference statement."""

from pathlib import Path

import pytest

from playtrace.catalog import get_all_queries
from playtrace.statements import statement_names
from tests.support import assert_matches_sql, run_reference_sql

QUERIES = get_all_queries()

# Queries whose SQL statement is named after its result rather than the query.
STATEMENT_NAME_OVERRIDES = {
    "apply_label_revisions": "revised_labels",
    "approx_heavy_accounts": "heavy_accounts",
    "build_feature_tables": "feature_table_summary",
    "consolidate_events": "consolidated_events",
    "dedupe_events": "first_deliveries",
    "export_tilt_csv": "tilt_csv_records",
    "load_action_dictionary": "checked_action_draft",
    "load_code_dictionary": "checked_code_draft",
    "query_event_views": "actions_by_churn",
    "redecode_events": "redecoded_entries",
    "refresh_active_days": "refreshed_active_days",
    "refresh_tilt_agg": "refreshed_tilt_agg",
    "refresh_time_series": "refreshed_time_series",
    "stream_account_profiles": "account_profiles",
    "stream_consolidate_events": "consolidated_events",
    "stream_daily_counts": "daily_event_counts",
    "stream_dedupe_events": "distinct_records",
    "stream_inactivity_alerts": "inactivity_alerts",
    "stream_leave_rate_windows": "leave_rate_windows",
    "stream_play_sessions": "sessions_with_leaves",
    "stream_tilt_alerts": "tilt_alerts",
    "update_warehouse": "updated_features",
    "upsert_redelivered_events": "merged_log",
    "validate_raw_events": "faulty_rows",
}
STATEMENTS = {
    name: name for name in QUERIES if name in statement_names()
} | STATEMENT_NAME_OVERRIDES

# Output column names and types that downstream consumers depend on.
_RESULT_COLUMNS_TEXT = (
    Path(__file__).with_name("result_columns.txt").read_text(encoding="utf-8")
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMNS_TEXT.splitlines())


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, odd_game, query):
    assert run_reference_sql(STATEMENTS[query], odd_game).num_rows > 0
    result_df = QUERIES[query](spark, odd_game)
    assert_matches_sql(result_df, STATEMENTS[query], odd_game)
    if query in EXPECTED_COLUMNS:
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[query]


@pytest.mark.parametrize("query", ["typed_event_table", "weekly_feature_snapshots"])
def test_result_is_independent_of_session_time_zone(spark, odd_game, query):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    assert_matches_sql(QUERIES[query](session, odd_game), query, odd_game)


@pytest.mark.parametrize("query", ["tilt_counts", "daily_tilt_series", "play_sessions"])
def test_result_is_independent_of_ansi_mode(spark, odd_game, query):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    assert_matches_sql(QUERIES[query](session, odd_game), query, odd_game)
