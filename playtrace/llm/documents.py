"""Helpers for the documents table: text access, word splitting and keys for joining results back."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/documents.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce("text", lit(""))


def split_words(column: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(column, lit(WORD_PATTERN), 0)


def document_key(*extra_columns: Column) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls first."""
    return struct(doc_id(), xxhash64(text(), *extra_columns).alias("digest"))


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside its `key` to avoid column name collisions in joins."""
    return docs.select(struct("*").alias("row"), key.alias("key"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often array functions reference it."""
    return transform(array(value), lambda bound: func(bound))[0]
