"""Checkpoints and intermediate results on storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession

from playtrace.paths import delete_owned_folder
from playtrace.sinks.parquet import store

Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a temporary one only on a single machine."""
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured_folder or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.match(r"local($|\[|-cluster\[)", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _temporary_folder().name


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/playtrace/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder and read it back.

    The result has no lineage, survives executor loss, and has accurate size statistics for joins.
    """
    return store(rows, new_folder(rows.sparkSession, "step"))


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize the DataFrame and return it with the given aggregate metrics."""
    # An Observation would save this read, but in Spark 4.1 it leaves the session unserialisable,
    # which breaks scoring for any MLlib classifier subsequently fitted in that session.
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(*metrics).first()


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint `state_df`, which may derive from the previous checkpoint, then delete that one."""
        spark = state_df.sparkSession
        folder = new_folder(spark, "step")
        checkpoint_df = store(state_df, folder)
        if self._folder is not None:
            delete_owned_folder(spark, self._folder)
        self._folder = folder
        return checkpoint_df


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the shared folder and delete it on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        delete_owned_folder(spark, folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame and delete it on exit, so streaming jobs do not accumulate files."""
    with scratch_folder(rows.sparkSession, "step") as folder:
        yield store(rows, folder)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results, all of which are deleted on exit."""
    with scratch_folder(spark, "step") as folder:
        yield lambda rows: store(rows, f"{folder}/{uuid.uuid4().hex}")


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="playtrace-", ignore_cleanup_errors=True)
