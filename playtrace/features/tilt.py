"""Tilt features. Tilt is leaving the game within seconds of a negative event (a trigger)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from playtrace.features.activity import activity_totals, minutes_played
from playtrace.functions.clock import utc_date
from playtrace.names import ACCOUNT
from playtrace.operators.decode import filter_has_account, filter_timeline_events
from playtrace.operators.intervals import join_preceding
from playtrace.operators.timeline import look_ahead, look_back
from playtrace.operators.totals import Total, merge_aggregates, initial_values
from playtrace.rules import OUTCOME, TILT, EventKind, TiltRule, matches_any

# Role IDs for rows in `preaggregate_tilt_events`. Trigger kinds use the subsequent IDs.
_TOTALS, _LEAVE = 0, 1


def tilt_counts(
    events: DataFrame,
    rule: TiltRule = TILT,
    per: Sequence[str] = (),
    totals: Sequence[Total] = (),
) -> DataFrame:
    """Count distinct tilted leave events (by `seq`) per active account and trigger kind.

    A leave event counts once per kind, regardless of how many triggers precede it. `per` adds
    grouping columns, such as `date`, whose values come from the leave event. `totals` are
    aggregated over all events in the same scan of the log.
    """
    keys = [ACCOUNT, *per]
    total_aggs = merge_aggregates(totals)
    return (
        preaggregate_tilt_events(filter_has_account(events), rule, per, totals)
        .groupBy(*keys, "seq")
        .agg(*min_delay_aggs(rule), *total_aggs)
        .groupBy(*keys)
        .agg(*tilt_count_aggs(rule), *total_aggs)
    )


def preaggregate_tilt_events(
    events: DataFrame, rule: TiltRule, per: Sequence[str], totals: Sequence[Total]
) -> DataFrame:
    """Pre-aggregate events into tilted leave rows and totals rows for tilt counting.

    Leave rows have a `seq`, one delay column per trigger kind and null totals. One additional row
    per account and `per` group has a null `seq` and the `totals` over all of the group's events.
    """
    keys = [ACCOUNT, *per]
    role = col("role_number")
    is_leave_with_seq = rule.is_outcome() & isnotnull("seq")
    role_conditions = dict(
        enumerate(
            [is_leave_with_seq, *(kind.matches() for kind in rule.triggers)], _LEAVE
        )
    )
    role_ids = when(
        matches_any(rule.roles) & isnotnull("micros"),
        array(
            lit(_TOTALS),
            *(when(role_conditions[role_id], role_id) for role_id in role_conditions),
        ),
    ).otherwise(array(lit(_TOTALS)))

    # Totals rows have no timestamp, so map-side aggregation reduces them to one row per key.
    # Trigger and leave rows are shuffled without totals, so they can be filtered out as soon as
    # the leave events are classified.
    role_rows = (
        events.select(
            *keys,
            "micros",
            "seq",
            *initial_values(totals),
            explode(role_ids).alias("role_number"),
        )
        .filter(role.isNotNull())
        .select(
            *keys,
            role,
            when(role != _TOTALS, col("micros")).alias("micros"),
            when(role == _LEAVE, col("seq")).alias("seq"),
            *(
                when(role == _TOTALS, col(total.name)).alias(total.name)
                for total in totals
            ),
        )
    )
    group_cols = [*keys, "role_number", "micros", "seq"]
    role_rows = (
        role_rows.groupBy(*group_cols).agg(*merge_aggregates(totals))
        if totals
        else role_rows.distinct()
    )
    trigger_conditions = {
        kind: role == role_id for role_id, kind in enumerate(rule.kinds, _LEAVE + 1)
    }
    delays = look_back(role_rows, trigger_conditions, rule.reach)
    return delays.filter(
        (role == _TOTALS) | ((role == _LEAVE) & _is_tilted(rule))
    ).drop(role)


def labelled_tilt_counts(
    events: DataFrame, labels: DataFrame, rule: TiltRule = TILT
) -> DataFrame:
    """Build the base table of tilt counts and activity, one row per label of an active account."""
    features = tilt_counts(events, rule, totals=activity_totals())
    return features.join(labels, ACCOUNT).select(
        ACCOUNT,
        *rule.columns,
        minutes_played(),
        "activity_count",
        "churn_yn",
        "survival_time",
    )


def classify_leaves(events: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Return distinct leave events with a non-null `seq`, adding `date` and a `tilted` flag.

    One column per trigger kind holds the microseconds since the latest such trigger in the window.
    """
    flagged_events = filter_timeline_events(
        events.filter(matches_any(rule.roles))
    ).select(
        ACCOUNT,
        "micros",
        when(rule.is_outcome(), col("seq")).alias("seq"),
        *(trigger.matches().alias(trigger.name) for trigger in rule.triggers),
    )
    delays = look_back(
        flagged_events.distinct(), {kind: col(kind) for kind in rule.kinds}, rule.reach
    )
    return delays.filter("seq IS NOT NULL").withColumns(
        {"date": utc_date("micros"), "tilted": _is_tilted(rule)}
    )


def min_delay_aggs(rule: TiltRule) -> list[Column]:
    """Return minimum-delay aggregates per trigger kind, for merging leave events by `seq`."""
    return [expr(f"min(`{kind}`) AS `{kind}`") for kind in rule.kinds]


def tilt_count_aggs(rule: TiltRule) -> list[Column]:
    """Return aggregates for the tilt count columns. Input must be deduplicated by `seq`."""
    return [
        expr(f"count(seq, `{kind.name}`)").alias(kind.column) for kind in rule.triggers
    ]


def with_roles(events: DataFrame, roles: Sequence[EventKind]) -> DataFrame:
    """Explode timeline events into one row per matching role, with the role name in `kind`."""
    role_names = array(*(when(role.matches(), role.name) for role in roles))
    matched_events = filter_timeline_events(events.filter(matches_any(roles)))
    return matched_events.withColumn("kind", explode(role_names)).filter(
        "kind IS NOT NULL"
    )


def distinct_role_timestamps(
    events: DataFrame, roles: Sequence[EventKind]
) -> DataFrame:
    """Return the distinct event timestamps per account and role (`kind`)."""
    return with_roles(events, roles).select(ACCOUNT, "micros", "kind").distinct()


def with_followed(df: DataFrame, is_outcome: Column, rule: TiltRule) -> DataFrame:
    """Add `followed`: whether an outcome for the same account follows within the rule's window."""
    outcome_delays = look_ahead(df, {"wait": is_outcome}, rule.reach)
    return outcome_delays.withColumn("followed", isnotnull("wait")).drop("wait")


def follow_rate_aggs(count_alias: str) -> list[Column]:
    """Return aggregates over `with_followed` output: row count, followed count and their ratio."""
    return [
        count("*").alias(count_alias),
        expr("count_if(followed) AS followed_count"),
        expr("count_if(followed) / count(*) AS leave_rate"),
    ]


def tilt_pairs(events: DataFrame, rule: TiltRule = TILT) -> DataFrame:
    """Pair each distinct trigger with every leave event in its window, for auditing tilt counts."""
    # Filters on an aggregate are not pushed below its shuffle, so both sides of the join reuse
    # the same exchange and scan.
    role_events = (
        with_roles(events, rule.roles)
        .groupBy(ACCOUNT, "kind", "seq", "micros")
        .agg(F.max(col("kind") == OUTCOME).alias("is_leave"))
    )
    triggers = role_events.filter("NOT is_leave").selectExpr(
        ACCOUNT, "kind", "seq AS trigger_seq", "micros AS earlier_micros"
    )
    leave_events = role_events.filter("is_leave").select(ACCOUNT, "seq", "micros")
    return join_preceding(leave_events, triggers, rule.reach).selectExpr(
        ACCOUNT,
        "kind",
        "trigger_seq",
        "timestamp_micros(earlier_micros) AS trigger_time",
        "seq AS leave_seq",
        "timestamp_micros(micros) AS leave_time",
        "micros - earlier_micros AS delay_micros",
    )


def _is_tilted(rule: TiltRule) -> Column:
    return isnotnull(coalesce(*rule.kinds))
