"""Session features: gap-based play sessions and visits from sign-in to leave."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from playtrace.functions.clock import duration_to_micros
from playtrace.names import ACCOUNT, ACTION, LEAVE, SIGN_IN
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.spans import blocks, merge_spans
from playtrace.operators.timeline import with_lead_columns
from playtrace.operators.totals import Total
from playtrace.rules import SESSION_GAP, TILT, TiltRule


def play_sessions(
    events: DataFrame, session_gap: timedelta = SESSION_GAP, rule: TiltRule = TILT
) -> DataFrame:
    """Sessionize each account's events at gaps over `session_gap`; flag sessions ending in tilt."""
    if rule.window > session_gap:
        raise ValueError(
            "the tilt window cannot be longer than the pause that ends a session"
        )
    micros = col("micros")
    totals = [
        Total("event_count", F.sum, lit(1)),
        Total("last_leave", F.max, when(rule.is_outcome(), micros)),
        Total("last_trigger", F.max, when(rule.is_trigger(), micros)),
    ]
    gap_micros = duration_to_micros(session_gap)
    sessions = merge_spans(
        blocks(filter_timeline_events(events), gap_micros, totals), gap_micros, totals
    )
    tilt_condition = (
        f"last_leave = last_micros AND last_leave - last_trigger <= {rule.reach}"
    )
    return sessions.selectExpr(
        ACCOUNT,
        "int(span_number) AS session_number",
        "timestamp_micros(first_micros) AS session_start",
        "timestamp_micros(last_micros) AS session_end",
        "event_count",
        f"coalesce({tilt_condition}, false) AS ended_in_tilt",
    )


def session_events(events: DataFrame) -> DataFrame:
    """Return each account's distinct sign-in and leave events, with visit duration in `length`.

    A visit is a sign-in whose next row is a leave event (flagged by `leaves`); its duration is set
    on the sign-in row. Sign-ins sort first when timestamps tie.
    """
    boundary_events = filter_timeline_events(
        events.filter(col(ACTION).isin(SIGN_IN, LEAVE))
    ).select(ACCOUNT, "micros", (col(ACTION) == LEAVE).alias("leaves"))
    paired_events = with_lead_columns(
        boundary_events.distinct(), ["micros", "leaves"], tie_breakers=["leaves"]
    )
    length_expr = "if(leaves_1 AND NOT leaves, micros_1 - micros, NULL) AS length"
    return paired_events.selectExpr(ACCOUNT, "micros", "leaves", length_expr)


def signed_in_time(events: DataFrame) -> DataFrame:
    """Aggregate visit counts, durations and unmatched sign-in and leave counts per account."""
    return (
        session_events(events)
        .groupBy(ACCOUNT)
        .agg(
            expr("count(length) AS visit_count"),
            expr("coalesce(sum(length), 0) AS total_micros"),
            expr("max(length) AS longest_micros"),
            expr("count_if(NOT leaves) - count(length) AS unmatched_sign_ins"),
            expr("count_if(leaves) - count(length) AS unmatched_leaves"),
        )
    )
