"""Spark jobs that turn a game's action logs into churn features, reports and models."""

from playtrace.rules import EventKind, TiltRule, Trigger
from playtrace.sources.game_data import GameData

__all__ = ["EventKind", "GameData", "TiltRule", "Trigger"]
