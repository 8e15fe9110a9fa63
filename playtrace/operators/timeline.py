"""Skew-resistant window operations over each account's time-ordered events.

An automated account can hold a third of the log, so no window here spans all of an account's rows.
Windows are partitioned by account and time slice, and slice boundaries are handled in one of three
ways:

* bounded ranges: rows near the end of a slice are replicated into the next one (`look_back`,
  `look_ahead`, `with_overlapping_slices`);
* running totals: each slice starts from the total of the preceding slices (`with_running_totals`);
* lead values: only the few rows at slice boundaries are windowed per account (`with_lead_columns`).

The last two merge in two stages, from minutes to hours and from hours to the account, so that
neither a burst nor years of steady play end up in one task.

All inputs need the account column and `micros`. Callers deduplicate rows first, so slice size is
bounded by the timestamp resolution, and the number of slices per account by the date range.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    when,
    xxhash64,
)

from playtrace.functions.clock import HOUR, MINUTE, period_index
from playtrace.names import ACCOUNT
from playtrace.operators.totals import Total, merge_aggregates, initial_values
from playtrace.sinks.workspace import materialize

# Unbounded operations need a summary row per slice. Bounded ones do not, so their slices can be
# narrow enough to spread even a burst of a few minutes from one account across tasks.
SLICE_WIDTH = HOUR
NARROW_WIDTH = MINUTE
PARTS_PER_SLICE = 20

# The partition key of a slice. Spark sorts fastest when the first key alone decides the order, so
# it leads with a hash of the other two columns, which resolves nearly every comparison.
SLICE_KEY = ("slice_hash", "time_slice", ACCOUNT)
_SLICE_HELPER_COLUMNS = ("slice_hash", "time_slice")


def slice_window(*order_by: str | Column) -> WindowSpec:
    """Return a window partitioned by account and time slice."""
    return Window.partitionBy(*SLICE_KEY).orderBy(*order_by)


def _with_slice_hash(sliced: DataFrame) -> DataFrame:
    return sliced.withColumn("slice_hash", xxhash64("time_slice", ACCOUNT))


def with_overlapping_slices(
    rows: DataFrame,
    reach: int,
    replicate_if: Column,
    width: int,
    time_expr: str = "micros",
) -> DataFrame:
    """Add the `SLICE_KEY` columns and replicate boundary rows into the next slice.

    A row is replicated if it matches `replicate_if` and is within `reach` of the end of its slice.
    Replicas have `lent` = 1 and must be dropped after the window has been applied.
    """
    width = max(width, reach)
    slice_index = period_index(time_expr, width)
    overlaps_next = replicate_if & expr(
        f"pmod({time_expr}, {width}) >= {width - reach}"
    )
    slices = when(overlaps_next, array(slice_index, slice_index + 1)).otherwise(
        array(slice_index)
    )
    return _with_slice_hash(
        rows.select("*", posexplode(slices).alias("lent", "time_slice"))
    )


def rolling_sum(value: str | Column, reach: int) -> Column:
    """Sum `value` over the last `reach` (inclusive) on the output of `with_overlapping_slices`."""
    # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    window = slice_window("micros")
    cumulative_sum = F.sum(value).over(window)
    expired_sum = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, -reach - 1)
    )
    return cumulative_sum - coalesce(expired_sum, lit(0))


def look_back(
    rows: DataFrame,
    markers: Mapping[str, Column],
    reach: int,
    width: int = NARROW_WIDTH,
) -> DataFrame:
    """For each marker condition, add the microseconds since the account's latest matching row.

    Rows with the same timestamp are included. The value is null if no row matches within `reach`.
    """
    return _with_marker_gaps(rows, markers, reach, width, "micros")


def look_ahead(
    rows: DataFrame,
    markers: Mapping[str, Column],
    reach: int,
    width: int = NARROW_WIDTH,
) -> DataFrame:
    """Like `look_back`, but add the microseconds until the account's next matching row."""
    return _with_marker_gaps(rows, markers, reach, width, "-micros")


def _with_marker_gaps(
    rows: DataFrame,
    markers: Mapping[str, Column],
    reach: int,
    width: int,
    time_expr: str,
) -> DataFrame:
    sliced = with_overlapping_slices(
        rows, reach, reduce(operator.or_, markers.values()), width, time_expr
    )
    # Hashes do not compress, so compute the hash after the shuffle, which the window also reuses.
    sliced = _with_slice_hash(sliced.repartition("time_slice", ACCOUNT))
    row_time = col("now")
    window = slice_window(row_time)
    gaps = {
        name: row_time - F.max(when(marker, row_time)).over(window)
        for name, marker in markers.items()
    }
    bounded_gaps = {
        name: expr(f"if(`{name}` <= {reach}, `{name}`, NULL)") for name in markers
    }
    return (
        sliced.withColumn("now", expr(time_expr))
        .withColumns(gaps)
        .filter("lent = 0")
        .withColumns(bounded_gaps)
        .drop("now", "lent", *_SLICE_HELPER_COLUMNS)
    )


def with_running_totals(
    rows: DataFrame,
    totals: Sequence[Total],
    from_end: bool = False,
    strict: bool = False,
    width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add cumulative aggregates over the account's full history up to each row's timestamp.

    With `from_end`, aggregate the rows from that timestamp onward instead. Rows with the same
    timestamp are included unless `strict` is set. A running minimum or maximum of timestamps acts
    as an as-of join.
    """
    time_expr = "-micros" if from_end else "micros"
    initialized = materialize(
        rows.select("*", *initial_values(totals), expr(time_expr).alias("now"))
    )
    return _accumulate_by_slice(initialized, totals, _slice_widths(width), strict).drop(
        "now"
    )


def _slice_widths(width: int) -> list[int]:
    return [max(1, width // PARTS_PER_SLICE), width]


def _accumulate_by_slice(
    rows: DataFrame, totals: Sequence[Total], widths: Sequence[int], strict: bool
) -> DataFrame:
    """Compute running totals by `now` per slice, recursing over wider slices for the offsets."""

    def running_aggregates(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
        return {total.name: total.combine(total.name).over(frame) for total in totals}

    if not widths:
        return rows.withColumns(
            running_aggregates(Window.partitionBy(ACCOUNT).orderBy("now"))
        )
    width, *remaining_widths = widths
    slice_index = period_index("now", width)
    slice_totals = rows.groupBy(ACCOUNT, (slice_index * width).alias("now")).agg(
        *merge_aggregates(totals)
    )
    preceding_totals = _accumulate_by_slice(
        slice_totals, totals, remaining_widths, strict=True
    )
    # An offset row has a null time, so it sorts first and is in the frame of every row in its slice.
    offset_rows = preceding_totals.withColumn("time_slice", slice_index).drop("now")
    sliced = rows.withColumn("time_slice", slice_index).unionByName(
        offset_rows, allowMissingColumns=True
    )
    accumulated = _with_slice_hash(sliced).withColumns(
        running_aggregates(slice_window("now"))
    )
    return accumulated.filter("now IS NOT NULL").drop(*_SLICE_HELPER_COLUMNS)


def with_lead_columns(
    rows: DataFrame,
    columns: Sequence[str],
    tie_breakers: Sequence[str],
    depth: int = 1,
    width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add lead columns `<column>_1` to `<column>_<depth>` from the account's following rows.

    Rows are ordered by time and `tie_breakers`, which together must be unique within an account.
    """

    def lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{column}_{offset}": lead(column, offset).over(window)
            for column in columns
            for offset in range(1, depth + 1)
        }

    def add_leads(df: DataFrame, widths: Sequence[int]) -> DataFrame:
        if not widths:
            account_window = Window.partitionBy(ACCOUNT).orderBy(
                "micros", *tie_breakers
            )
            return df.withColumns(lead_columns(account_window))
        window = slice_window("micros", *tie_breakers)
        near_end = f"near_end_{len(widths)}"
        sliced = _with_slice_hash(
            df.withColumn("time_slice", period_index("micros", widths[0]))
        ).withColumns(
            {
                "near_start": lag("micros", depth).over(window).isNull(),
                near_end: lead("micros", depth).over(window).isNull(),
                **lead_columns(window),
            }
        )
        sliced = materialize(sliced.drop(*_SLICE_HELPER_COLUMNS))
        boundary_rows = add_leads(
            sliced.filter(f"near_start OR {near_end}").drop("near_start"), widths[1:]
        )
        resolved_rows = sliced.filter(f"NOT {near_end}").drop("near_start")
        return resolved_rows.unionByName(boundary_rows.filter(near_end)).drop(near_end)

    return add_leads(rows, _slice_widths(width))
