"""Mergeable aggregates, used to split large groups into partial aggregations."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column


class Total(NamedTuple):
    """An aggregate of `value` whose `combine` also merges partial results (sum, min, max)."""

    name: str
    combine: Callable[[str | Column], Column]
    value: Column


def initial_values(totals: Iterable[Total]) -> list[Column]:
    """Return each aggregate's per-row input value, aliased to the aggregate's name."""
    return [total.value.alias(total.name) for total in totals]


def merge_aggregates(totals: Iterable[Total]) -> list[Column]:
    """Return aggregate expressions that merge initial values or partial results."""
    return [total.combine(total.name).alias(total.name) for total in totals]
