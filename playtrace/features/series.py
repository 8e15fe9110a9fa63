"""Daily counts per account and fixed-length time series for sequence models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    datediff,
    desc,
    expr,
    lead,
    row_number,
    sort_array,
    struct,
    when,
)

from playtrace.features.tilt import tilt_counts
from playtrace.names import ACCOUNT
from playtrace.operators.day_grid import FillStrategy, build_day_grid
from playtrace.operators.decode import filter_timeline_events
from playtrace.rules import (
    DAILY_MEASURES,
    SERIES_DAYS,
    TILT,
    EventKind,
    TiltRule,
    matches_any,
)
from playtrace.sources.labels import churn_by_account

_NON_MEASURE_COLUMNS = {ACCOUNT, "date", "seq", "rn", "null_row", "stale_days"}


def measure_columns(df: DataFrame) -> list[str]:
    """Return the measure column names in a DataFrame of daily flags, daily counts or a series."""
    return [column for column in df.columns if column not in _NON_MEASURE_COLUMNS]


def daily_measure_flags(
    events: DataFrame, measures: Sequence[EventKind] = DAILY_MEASURES
) -> DataFrame:
    """Project events to account, date, one flag per measure, and `seq` if any flag is set."""
    return events.select(
        ACCOUNT,
        "date",
        when(matches_any(measures), col("seq")).alias("seq"),
        *(measure.matches().alias(measure.name) for measure in measures),
    )


def count_flagged_events(flagged_events: DataFrame) -> DataFrame:
    """Count distinct `seq` values for each measure per account and date.

    Grouping by `seq` first deduplicates all measures in one pass and reduces skew from accounts
    with many events in a day.
    """
    measure_cols = measure_columns(flagged_events)
    return (
        flagged_events.groupBy(ACCOUNT, "date", "seq")
        .agg(*(expr(f"bool_or(`{name}`) AS `{name}`") for name in measure_cols))
        .groupBy(ACCOUNT, "date")
        .agg(
            *(
                expr(f"count(seq) FILTER (WHERE `{name}`) AS `{name}`")
                for name in measure_cols
            )
        )
    )


def daily_counts(
    events: DataFrame, measures: Sequence[EventKind] = DAILY_MEASURES
) -> DataFrame:
    """Return measure counts per account and active date, with 0 for measures without events."""
    return count_flagged_events(daily_measure_flags(events, measures))


def filled_series(daily: DataFrame, days: int = SERIES_DAYS) -> DataFrame:
    """Build a gap-filled series of the days before each account's last active day.

    Inactive days are forward-filled within the series. Leading gaps are backfilled from the next
    active day.
    """
    return build_day_grid(
        daily, measure_columns(daily), days, FillStrategy.NEAREST
    ).drop("stale_days")


def forward_filled_series(daily: DataFrame, days: int = SERIES_DAYS) -> DataFrame:
    """Build a forward-filled series with no lookahead; `stale_days` is the age of the counts."""
    return build_day_grid(daily, measure_columns(daily), days, FillStrategy.FORWARD)


def tilt_series(
    events: DataFrame, rule: TiltRule = TILT, days: int = SERIES_DAYS
) -> DataFrame:
    """Build a daily tilt count series per account and trigger kind, zero-filling inactive days."""
    daily = tilt_counts(filter_timeline_events(events), rule, per=["date"])
    return build_day_grid(daily, rule.columns, days, FillStrategy.ZERO).drop(
        "stale_days"
    )


def series_arrays(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Collect each series column into an array ordered by day, one row per labelled account."""
    columns = ["null_row", *measure_columns(series)]
    collected_series = series.groupBy(ACCOUNT).agg(
        F.min("date").alias("start_date"),
        sort_array(collect_list(struct("rn", *columns))).alias("days"),
    )
    return collected_series.join(churn_by_account(labels), ACCOUNT).selectExpr(
        ACCOUNT,
        "churn",
        "start_date",
        *(f"days.`{column}` AS `{column}`" for column in columns),
    )


def recent_active_days(daily: DataFrame, days: int = SERIES_DAYS) -> DataFrame:
    """Return each account's most recent active days with their counts, skipping inactive days."""
    recency_window = Window.partitionBy(ACCOUNT).orderBy(desc("date"))
    return daily.select(
        ACCOUNT,
        row_number().over(recency_window).alias("rank_number"),
        "date",
        datediff("date", lead("date").over(recency_window)).alias(
            "days_since_previous"
        ),
        *measure_columns(daily),
    ).filter(f"rank_number <= {days}")


def activity_trend(events: DataFrame, days: int = SERIES_DAYS) -> DataFrame:
    """Compute distinct event counts for each half of the series and the daily least-squares slope.

    Inactive days contribute zero to every sum, so the dense series is never built.
    """
    if days < 2:
        raise ValueError("a trend needs at least two days")
    daily = (
        filter_timeline_events(events)
        .groupBy(ACCOUNT, "date")
        .agg(count_distinct("seq").alias("n"))
    )
    last_date = F.max("date").over(Window.partitionBy(ACCOUNT))
    indexed_days = daily.withColumn(
        "rn", days + 1 - datediff(last_date, "date")
    ).withColumn("n", expr(f"if(rn BETWEEN 1 AND {days}, n, 0)"))
    # The sum of squared day indices, centred on (days + 1) / 2, is days * (days^2 - 1) / 12.
    slope_expr = f"6 * sum((2 * rn - {days + 1}) * n) / {days * (days**2 - 1)}"
    return indexed_days.groupBy(ACCOUNT).agg(
        expr(f"sum(if(rn <= {days // 2}, n, 0)) AS early_events"),
        expr(f"sum(if(rn > {days // 2}, n, 0)) AS late_events"),
        expr(f"round({slope_expr}, 6) AS slope"),
    )
