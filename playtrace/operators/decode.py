"""Decode raw log rows into events with action names, result codes and parsed timestamps."""

from collections import Counter
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    isnotnull,
    octet_length,
)

from playtrace.functions.clock import utc_date
from playtrace.functions.parsing import to_integer, to_micros
from playtrace.names import ACCOUNT, ACTION
from playtrace.sources.schemas import CONSOLIDATED_SCHEMA

BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 * 2**20


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has a duplicate key, which would duplicate events in a join."""


class Decoder:
    """Joins batch or streaming log rows to the action and result code lookup tables.

    `actions` has logid, logname_en and log_detail_name (the category of the action's codes);
    `codes` has category, code and code_description. Each is validated once, on first use.
    """

    def __init__(self, actions: DataFrame, codes: DataFrame) -> None:
        self.actions = actions
        self.codes = codes

    def name_actions(self, log: DataFrame, keep_unlisted: bool = False) -> DataFrame:
        """Add the action's name and category. Rows of unlisted actions go, or stay with nulls."""
        join_condition = to_integer("logid") == col("listed_logid")
        how = "left" if keep_unlisted else "inner"
        return log.join(self._action_lookup, join_condition, how).drop("listed_logid")

    def decode_results(self, df: DataFrame) -> DataFrame:
        """Add code and code_description; both are null if the category has no matching code."""
        code_matches = to_integer("log_detail_code") == col("code")
        join_condition = expr("log_detail_name = category") & code_matches
        return df.join(self._code_lookup, join_condition, "left").drop("category")

    def consolidate(self, log: DataFrame) -> DataFrame:
        """Build the consolidated event table: decoded rows with their raw values unchanged."""
        return self.decode_results(self.name_actions(log)).select(
            *CONSOLIDATED_SCHEMA.names
        )

    def events(self, log: DataFrame) -> DataFrame:
        """Return decoded rows with parsed timestamps, the input to every feature."""
        return with_event_time(self.decode_results(self.name_actions(log)))

    def named_events(self, log: DataFrame) -> DataFrame:
        """Return the same rows as `events`, without the cost of decoding result codes."""
        return with_event_time(self.name_actions(log))

    @cached_property
    def _action_lookup(self) -> DataFrame:
        log_id = to_integer("string(logid)").alias("listed_logid")
        return _validate_dictionary(
            self.actions.select(log_id, ACTION, "log_detail_name"), ["listed_logid"]
        )

    @cached_property
    def _code_lookup(self) -> DataFrame:
        key = ["category", "code"]
        return _validate_dictionary(self.codes.select(*key, "code_description"), key)


def with_event_time(df: DataFrame) -> DataFrame:
    """Parse the `time` string into `micros` and a UTC `date`; both are null if parsing fails."""
    return df.withColumn("micros", to_micros("time")).withColumn(
        "date", utc_date("micros")
    )


def filter_valid_time(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp."""
    # Explode blocks predicate pushdown, which would otherwise parse every timestamp twice.
    parsed_df = events.withColumn("micros", expr("explode(array(micros))"))
    return parsed_df.filter("micros IS NOT NULL").withColumn("date", utc_date("micros"))


def filter_has_account(events: DataFrame) -> DataFrame:
    """Return events with a non-null account ID."""
    return events.filter(isnotnull(ACCOUNT))


def filter_timeline_events(events: DataFrame) -> DataFrame:
    """Return events with both a non-null account ID and a valid timestamp."""
    return filter_valid_time(filter_has_account(events))


def _validate_dictionary(lookup_df: DataFrame, key: list[str]) -> DataFrame:
    """Drop null keys, raise on duplicate keys, and add a broadcast hint if the table is small."""
    entries = lookup_df.dropna(subset=key)
    row_bytes = octet_length(concat_ws("", *entries.columns))
    head = entries.select(*key, row_bytes).take(BROADCAST_MAX_ROWS + 1)
    is_small = (
        len(head) <= BROADCAST_MAX_ROWS
        and sum(row[-1] for row in head) <= BROADCAST_MAX_BYTES
    )
    if is_small:
        duplicates = [
            value for value, n in Counter(row[:-1] for row in head).items() if n > 1
        ]
    else:
        duplicates = [
            row[:-1]
            for row in entries.groupBy(*key).count().filter("count > 1").take(1)
        ]
    if duplicates:
        raise DuplicateKeyError(
            f"dictionary key {dict(zip(key, duplicates[0]))} is listed twice"
        )
    return broadcast(entries) if is_small else entries
