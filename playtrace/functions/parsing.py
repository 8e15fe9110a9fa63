"""Strict parsers for the log's string values. Malformed input returns null and never fails a job.

Spark's casts do the parsing, but they are too lenient: they accept tabs, time zones and one-digit
months. The input is therefore validated first. Validation runs on every log row, so a fast path
that inspects a few bytes lets typical values skip the full check.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, when

TIMESTAMP_PATTERN = r"^ *+(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})? *+\z"


def to_integer(column: str, integer_type: str = "bigint") -> Column:
    """Parse digits with an optional sign: ' 07' returns 7, while '2.0' and overflows return null."""
    fast_path = f"{_is_digit_at(column, 1)} AND {_is_digit_at(column, -1)} AND NOT contains({column}, '.')"
    well_formed = f"{fast_path} OR trim(LEADING '0123456789+- ' FROM {column}) = ''"
    return expr(
        f"CASE WHEN {well_formed} THEN try_cast({column} AS {integer_type}) END"
    )


def to_micros(column: str) -> Column:
    """Parse a UTC `yyyy-MM-dd HH:mm:ss[.ffffff]` timestamp to epoch microseconds, or null if invalid."""
    # With separators at these positions, the cast only accepts the correct digit counts.
    millis_format_checks = [
        f"octet_length({column}) = 23",
        f"{_byte_at(column, 1)} BETWEEN binary('1') AND binary('9')",
        *(
            f"{_byte_at(column, pos)} = binary('{sep}')"
            for pos, sep in zip((5, 11, 20), "- .")
        ),
        *(_is_digit_at(column, pos) for pos in (21, 22, 23)),
    ]
    well_formed = expr(" AND ".join(millis_format_checks)) | rlike(
        column, lit(TIMESTAMP_PATTERN)
    )
    # Catalyst constant-folds the condition, so UTC sessions avoid parsing a time zone on every row.
    utc_string = (
        f"if(current_timezone() IN ('UTC', 'Etc/UTC'), {column}, trim({column}) || 'Z')"
    )
    return when(
        well_formed, expr(f"unix_micros(try_cast({utc_string} AS timestamp_ltz))")
    )


def _byte_at(column: str, position: int) -> str:
    return f"substr(binary({column}), {position}, 1)"


def _is_digit_at(column: str, position: int) -> str:
    byte = _byte_at(column, position)
    return f"{byte} >= binary('0') AND {byte} <= binary('9')"
