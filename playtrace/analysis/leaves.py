"""Per-leave reports: the preceding action and the time until the player returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from playtrace.features.tilt import distinct_role_timestamps
from playtrace.names import ACCOUNT, ACTION, LEAVE
from playtrace.operators.decode import filter_timeline_events
from playtrace.operators.timeline import look_back, with_running_totals
from playtrace.operators.totals import Total
from playtrace.rules import OUTCOME, SIGN_IN_EVENT, TILT, TiltRule


def last_action_per_leave(events: DataFrame) -> DataFrame:
    """Return the account's latest non-leave event at or before each leave, with no lookback limit.

    Timestamp ties are broken by smallest action name, then smallest code, with null codes last.
    """
    is_leave = col(ACTION) == LEAVE
    timeline = filter_timeline_events(events).select(
        ACCOUNT, "micros", ACTION, when(~is_leave, col("code")).alias("code")
    )
    sort_key = expr(
        f"struct(-micros AS recency, {ACTION}, code IS NULL AS undecoded, code)"
    )
    with_latest = with_running_totals(
        timeline.distinct(), [Total("latest", F.min, when(~is_leave, sort_key))]
    )
    return with_latest.filter(is_leave).selectExpr(
        ACCOUNT,
        "timestamp_micros(micros) AS leave_time",
        f"latest.{ACTION} AS last_action",
        "latest.code AS last_code",
        "micros + latest.recency AS delay_micros",
    )


def time_to_return(events: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Return each leave with its tilt flag and the time until the account's next sign-in."""
    kind = col("kind")
    role_timestamps = distinct_role_timestamps(events, [*rule.roles, SIGN_IN_EVENT])
    next_sign_in = Total("back", F.min, when(kind == SIGN_IN_EVENT.name, col("micros")))
    with_return = with_running_totals(
        role_timestamps, [next_sign_in], from_end=True, strict=True
    )
    with_trigger_delay = look_back(
        with_return.filter(kind != SIGN_IN_EVENT.name),
        {"delay": kind.isin(rule.kinds)},
        rule.reach,
    )
    return with_trigger_delay.filter(kind == OUTCOME).selectExpr(
        ACCOUNT,
        "timestamp_micros(micros) AS leave_time",
        "delay IS NOT NULL AS tilted",
        "timestamp_micros(back) AS return_time",
        "back - micros AS away_micros",
    )
