"""Readers that load and validate the declared columns of the hand-edited CSV dictionaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr, when

from playtrace.functions.parsing import to_integer
from playtrace.operators.decode import Decoder
from playtrace.sources.plain_csv import read_declared_columns

# CSV column name -> dictionary column name.
ACTION_COLUMNS = {
    "logID": "logid",
    "LogName_EN": "logname_en",
    "Log_Detail_Code": "log_detail_name",
}
CODE_COLUMNS = {
    "Category": "category",
    "Code": "code",
    "Code_Description": "code_description",
}


def read_action_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct actions, each with a `status` of 'ok', 'invalid' or 'conflict'."""
    df = read_declared_columns(spark, path, ACTION_COLUMNS)
    df = df.withColumn("logid", to_integer("logid", "int"))
    return _with_status(df, key=["logid"], required=["logid", "logname_en"])


def read_code_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct result codes, each with a `status` of 'ok', 'invalid' or 'conflict'."""
    df = read_declared_columns(spark, path, CODE_COLUMNS)
    df = df.withColumn("code", to_integer("code", "int"))
    return _with_status(df, key=["category", "code"], required=["category", "code"])


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that have all required fields and a unique key."""
    return entries.filter("status = 'ok'").drop("status")


def decoder_from_csv(
    spark: SparkSession, actions_path: str, codes_path: str
) -> Decoder:
    """Build a decoder from both files. The decoder fails if a key has conflicting entries."""
    actions = read_action_dictionary(spark, actions_path).filter("status != 'invalid'")
    codes = read_code_dictionary(spark, codes_path).filter("status != 'invalid'")
    return Decoder(actions, codes)


def _with_status(df: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    is_incomplete = expr(" OR ".join(f"{column} IS NULL" for column in required))
    has_duplicate_key = count("*").over(Window.partitionBy(*key)) > 1
    status = (
        when(is_incomplete, "invalid")
        .when(has_duplicate_key, "conflict")
        .otherwise("ok")
    )
    return df.distinct().withColumn("status", status)
