"""Business rules that define bad events, tilt and daily metrics."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, equal_null, lit

from playtrace.functions.clock import duration_to_micros
from playtrace.names import (
    ACTION,
    BAD_RESULT,
    DIE,
    ITEM_UPGRADE,
    LEAVE,
    SIGN_IN,
    SOLO_DUEL,
    TEAM_DUEL,
)


@dataclass(frozen=True)
class EventKind:
    """An event type defined by an action and an optional decoded result code."""

    name: str
    action: str
    code: int | None = None

    def matches(self) -> Column:
        """Return a predicate that is true for this event type and false (never null) otherwise."""
        action_matches = col(ACTION) == self.action
        if self.code is None:
            return action_matches
        return action_matches & equal_null("code", lit(self.code))


@dataclass(frozen=True)
class Trigger(EventKind):
    """A bad event type and the feature column that counts the leave events it triggers."""

    column: str = field(kw_only=True)


def matches_any(kinds: Sequence[EventKind]) -> Column:
    """Return a predicate that matches any of the given event types."""
    # A separate action predicate can be pushed down to filter the log before result code decoding.
    action_matches = col(ACTION).isin([kind.action for kind in kinds])
    return action_matches & reduce(operator.or_, (kind.matches() for kind in kinds))


BAD_EVENTS = (
    Trigger("die", DIE, column="count_die_tilt"),
    Trigger("broke_item", ITEM_UPGRADE, BAD_RESULT, column="count_broke_item_tilt"),
    Trigger("lost_duel_pc", SOLO_DUEL, BAD_RESULT, column="lost_duel_pc_tilt"),
    Trigger("lost_duel_team", TEAM_DUEL, BAD_RESULT, column="lost_duel_team_tilt"),
)

SIGN_IN_EVENT = EventKind("(sign-in)", SIGN_IN)

DAILY_MEASURES = (
    EventKind("die_count", DIE),
    EventKind("leave_world_count", LEAVE),
    EventKind("break_item_count", ITEM_UPGRADE, BAD_RESULT),
    EventKind("lost_duel_pc_count", SOLO_DUEL, BAD_RESULT),
    EventKind("lost_duel_team_count", TEAM_DUEL, BAD_RESULT),
)

# The `kind` value for outcome events in tables that also contain triggers.
OUTCOME = "(outcome)"

SERIES_DAYS = 28
SESSION_GAP = timedelta(minutes=30)


@dataclass(frozen=True)
class TiltRule:
    """Defines tilt as a player performing `outcome` within `window` after a trigger (inclusive)."""

    outcome: str = LEAVE
    triggers: tuple[Trigger, ...] = BAD_EVENTS
    window: timedelta = timedelta(seconds=10)

    def __post_init__(self) -> None:
        if self.window < timedelta(0):
            raise ValueError("the tilt window cannot be negative")
        if not self.triggers:
            raise ValueError("a tilt rule needs at least one trigger")
        if not len(self.triggers) == len(set(self.kinds)) == len(set(self.columns)):
            raise ValueError("triggers need distinct names and distinct columns")

    @property
    def reach(self) -> int:
        """The window duration in microseconds."""
        return duration_to_micros(self.window)

    @property
    def kinds(self) -> list[str]:
        return [trigger.name for trigger in self.triggers]

    @property
    def columns(self) -> list[str]:
        return [trigger.column for trigger in self.triggers]

    @property
    def roles(self) -> tuple[EventKind, ...]:
        """The event types used by this rule: the triggers and the outcome, named `OUTCOME`."""
        return (*self.triggers, EventKind(OUTCOME, self.outcome))

    def is_outcome(self) -> Column:
        return col(ACTION) == self.outcome

    def is_trigger(self) -> Column:
        return matches_any(self.triggers)


TILT = TiltRule()
