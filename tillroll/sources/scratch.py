"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local
from tillroll.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the Spark application exits."""
    return f"{_session_folder(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the checkpoint directory and read them back.

    This truncates the lineage without relying on executor memory or local disks. It also gives the
    optimizer the table's actual size, so a later join broadcasts it only if it really is small.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialise`` whose tables are deleted on context exit."""
    with Location(
        spark, _session_folder(spark, get_checkpoint_dir(spark))
    ).working_folder() as work_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{work_dir.path}/{uuid.uuid4().hex}"
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _session_folder(spark: SparkSession, parent: str) -> str:
    return Location(spark, parent).temporary_folder("tillroll").path
