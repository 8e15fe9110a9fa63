"""Data quality checks for log decoding: invalid rows, dropped rows and undecoded result codes."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    when,
)

from playtrace.functions.parsing import to_integer
from playtrace.names import ACCOUNT, ACTION
from playtrace.operators.decode import Decoder, with_event_time
from playtrace.sinks.parquet import store

logger = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    sound: DataFrame
    quarantined: DataFrame
    rows_per_fault: dict[str, int]


def validation_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, in reporting order."""
    return {
        "no_seq": isnull("seq"),
        "no_account": isnull(ACCOUNT),
        "bad_time": isnull("micros"),
        "unknown_action": isnull(ACTION),
        "bad_code": isnotnull("log_detail_code")
        & isnull(to_integer("log_detail_code")),
    }


def with_failure_reasons(log: DataFrame, decoder: Decoder) -> DataFrame:
    """Add a `reasons` column of comma-separated failed checks, which is empty for valid rows."""
    parsed = with_event_time(decoder.name_actions(log, keep_unlisted=True))
    reasons = concat_ws(
        ",", *(when(failed, name) for name, failed in validation_checks().items())
    )
    return parsed.select(*log.columns, reasons.alias("reasons"))


def validate(log: DataFrame, decoder: Decoder, out: str) -> ValidationResult:
    """Split the log into `<out>/verdict=sound` and `<out>/verdict=quarantined` in one pass."""
    verdict = expr("if(reasons = '', 'sound', 'quarantined')")
    validated = with_failure_reasons(log, decoder).withColumn("verdict", verdict)
    stored = store(validated, out, partition_by=["verdict"])
    valid = stored.filter("verdict = 'sound'").select(*log.columns)
    quarantined = stored.filter("verdict = 'quarantined'").select(
        *log.columns, "reasons"
    )
    count_exprs = (
        f"count_if(contains(reasons, '{name}')) AS {name}"
        for name in validation_checks()
    )
    failure_counts = quarantined.selectExpr(*count_exprs).first().asDict()
    if any(failure_counts.values()):
        logger.warning(
            "rows were quarantined in %s, per fault: %s", out, failure_counts
        )
    return ValidationResult(valid, quarantined, failure_counts)


def find_unknown_actions(log: DataFrame, decoder: Decoder) -> DataFrame:
    """Report raw log IDs missing from the action dictionary. Consolidation drops their rows."""
    unmatched = decoder.name_actions(log, keep_unlisted=True).filter(isnull(ACTION))
    return (
        with_event_time(unmatched)
        .groupBy("logid")
        .agg(
            count("*").alias("row_count"),
            count_distinct(ACCOUNT).alias("account_count"),
            expr("timestamp_micros(min(micros)) AS first_time"),
            expr("timestamp_micros(max(micros)) AS last_time"),
        )
    )


def find_undecoded_codes(log: DataFrame, decoder: Decoder) -> DataFrame:
    """Report undecoded result codes and their failure reasons, for actions that have a category."""
    failures = (
        decoder.consolidate(log)
        .filter("log_detail_name IS NOT NULL AND code IS NULL")
        .groupBy(ACTION, expr("log_detail_name AS category"), "log_detail_code")
        .agg(
            count("*").alias("event_count"),
            count_distinct(ACCOUNT).alias("account_count"),
        )
    )
    categories = decoder.codes.selectExpr("category", "true AS has_codes").distinct()
    reason = (
        when(isnull("has_codes"), "unknown_category")
        .when(isnull("log_detail_code"), "missing")
        .when(isnull(to_integer("log_detail_code")), "not_integer")
        .otherwise("unlisted")
        .alias("reason")
    )
    return failures.join(categories, "category", "left").select(
        ACTION, "category", "log_detail_code", reason, "event_count", "account_count"
    )


def reconcile_files(log: DataFrame, decoder: Decoder) -> DataFrame:
    """Count the raw, retained, dropped, decoded and usable rows in each source file."""
    decoded = with_event_time(
        decoder.decode_results(decoder.name_actions(log, keep_unlisted=True))
    )
    return (
        decoded.withColumn("micros", expr(f"nvl2({ACTION}, micros, NULL)"))
        .groupBy("source_file")
        .agg(
            expr("count(*) AS raw_rows"),
            expr(f"count({ACTION}) AS kept_rows"),
            expr(f"count(*) - count({ACTION}) AS dropped_rows"),
            expr("count(code) AS decoded_rows"),
            expr(f"count(seq, {ACCOUNT}, micros) AS usable_rows"),
            expr("timestamp_micros(min(micros)) AS first_time"),
            expr("timestamp_micros(max(micros)) AS last_time"),
        )
    )
