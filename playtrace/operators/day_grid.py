"""Build gap-filled daily time series from rows that exist only for active days."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import date_sub, desc, expr, first, lag, lead

from playtrace.names import ACCOUNT


class FillStrategy(Enum):
    """How to fill in values for inactive days."""

    NEAREST = "the previous active day of the series, else the next"
    FORWARD = "the previous active day of the series"
    ZERO = "zero"


def build_day_grid(
    daily_df: DataFrame, measures: Sequence[str], days: int, strategy: FillStrategy
) -> DataFrame:
    """Return one row for each of the `days` dates before an account's last active date.

    `daily_df` has one row per account and active `date`. The result has the account, `date`, `rn`
    (1 is the oldest), `null_row` (inactive day), the filled measures and `stale_days`, the age of
    the values. Each active day is exploded over the inactive days it fills, which avoids both a
    calendar join and a fill window.

    Rows with a null account do not belong to a single player, so they yield only inactive days.
    """
    if days < 1:
        raise ValueError("a series needs at least one day")
    latest_first = Window.partitionBy(ACCOUNT).orderBy(desc("date"))
    windowed_df = daily_df.withColumns(
        {
            "origin": date_sub(first("date").over(latest_first), days + 1),
            "previous_date": lead("date").over(latest_first),
            "next_date": lag("date").over(latest_first),
        }
    )
    fill_ranges = windowed_df.selectExpr(
        ACCOUNT,
        *(f"`{measure}`" for measure in measures),
        "origin",
        "datediff(date, origin) AS own_rn",
        f"if(previous_date > origin AND {ACCOUNT} IS NOT NULL, datediff(date, origin), 1) AS low",
        f"coalesce(datediff(next_date, origin) - 1, {days}) AS high",
    ).filter(
        f"own_rn >= 1 AND low <= high AND ({ACCOUNT} IS NOT NULL OR own_rn > {days})"
    )

    has_value, default = {
        FillStrategy.NEAREST: (f"own_rn <= {days}", "NULL"),
        FillStrategy.FORWARD: ("own_rn <= rn", "NULL"),
        FillStrategy.ZERO: ("own_rn = rn", "0"),
    }[strategy]
    return fill_ranges.withColumn(
        "rn", expr("explode(sequence(low, high))")
    ).selectExpr(
        ACCOUNT,
        "date_add(origin, rn) AS date",
        "rn",
        "rn != own_rn AS null_row",
        *(
            f"if({has_value}, `{measure}`, {default}) AS `{measure}`"
            for measure in measures
        ),
        f"if({has_value}, rn - own_rn, NULL) AS stale_days",
    )
