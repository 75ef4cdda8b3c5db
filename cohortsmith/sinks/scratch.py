"""Intermediate tables in the cluster's shared checkpoint directory.

A DataFrame reused by several branches or the next loop iteration is written once and read back.
Unlike a cached DataFrame, the table survives executor loss. It also has accurate size statistics,
so Spark broadcasts it only when it is actually small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.errors import InvalidJobError
from cohortsmith.sinks.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directories created by this process, keyed by Spark application ID.
_own_folders: dict[str, str] = {}
_folder_creation_lock = Lock()


def allocate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on storage shared by all executors."""
    app_id = spark.sparkContext.applicationId
    with _folder_creation_lock:
        if app_id not in _own_folders:
            _own_folders[app_id] = allocate_shared_folder(spark)
    return f"{_own_folders[app_id]}/{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame backed by that table."""
    return _write_and_read_back(
        df, allocate_scratch_path(df.sparkSession, "table"), df.sparkSession
    )


@contextmanager
def temporary_table(
    df: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize `df` to a scratch table that is deleted on exit, for long-running jobs.

    The table is read back with the `reader` session, which defaults to the session of `df`.
    """
    spark = reader or df.sparkSession
    path = allocate_scratch_path(spark, "temporary")
    try:
        yield _write_and_read_back(df, path, spark)
    finally:
        _delete_scratch_path(spark, path)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames backed by it become unusable."""
    scratch_dir = _own_folders.pop(spark.sparkContext.applicationId, None)
    if scratch_dir is not None:
        _delete_scratch_path(spark, scratch_dir)


def allocate_shared_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, not tracked by `release_scratch`."""
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return f"{base_dir.rstrip('/')}/cohortsmith-{uuid4().hex}"
    if not spark.sparkContext.master.startswith("local"):
        raise InvalidJobError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return "file://" + tempfile.mkdtemp(prefix="cohortsmith-")


def _write_and_read_back(df: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return reader.read.schema(df.schema).parquet(path)


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    location = Location(spark, path)
    location.file_system.delete(location.path, True)
