"""Spark session setup and tuning for cohort jobs. Jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins are written so that adaptive query execution (AQE) can split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Using JVM case mappings instead of ICU saves several seconds on each executor's first `lower`.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A weekly run generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate compressed shuffle size of a narrow row. Wider rows just mean fewer rows per task.
_SHUFFLED_ROW_BYTES = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` override the recommended settings."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("cohortsmith").config(conf=conf).getOrCreate()


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def size_tasks_by_rows(
    df: DataFrame, rows_per_task: int
) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions for `df` to about `rows_per_task` rows.

    Spark sizes tasks by compressed bytes, so one task can get tens of millions of narrow rows.
    Scans cannot be split below row group level, and explicit session settings take precedence.
    """
    spark = df.sparkSession
    num_tasks = ceil(df.count() / rows_per_task)
    cores = str(spark.sparkContext.defaultParallelism)
    scan_tasks = max(
        num_tasks, int(spark.conf.get("spark.sql.leafNodeDefaultParallelism", cores))
    )
    shuffle_tasks = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.minPartitionNum": str(scan_tasks),
        # The file open cost also acts as the minimum split size.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            rows_per_task * _SHUFFLED_ROW_BYTES
        ),
    }
    return use_default_settings(spark, settings)
