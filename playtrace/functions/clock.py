"""UTC calendar arithmetic on epoch microseconds.

Event times are represented as integer microseconds since the Unix epoch, so results do not depend
on the session time zone. Arguments of type `str` are column names or SQL expressions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(micros: str, bucket_width: int) -> Column:
    """Return the timestamp's bucket index, using floor division to handle times before 1970."""
    return expr(f"(({micros}) - pmod({micros}, {bucket_width})) div {bucket_width}")


def utc_date(micros: str) -> Column:
    return date_from_unix_date(period_index(micros, DAY).cast("int"))


def week_start(date: str | Column) -> Column:
    """Truncate the date to the Monday of its week."""
    return trunc(date, "week")


def span_minutes(first_micros: str, last_micros: str) -> Column:
    """Return elapsed minutes to six decimal places, truncating both timestamps to seconds first."""
    seconds = period_index(last_micros, SECOND) - period_index(first_micros, SECOND)
    return (seconds.cast("decimal(20,0)") / 60).cast("decimal(27,6)")
