"""Overlap queries for the top-quartile cohorts by talk time, callback rate and hold time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.operators.aggregates import union_feeds
from cohortsmith.operators.overlap import Overlap
from cohortsmith.queries.standard import (
    TOP_QUARTILE,
    resolve_output_folder,
    get_ranked_rows,
)
from cohortsmith.sinks import exports
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources import cohort_files
from cohortsmith.sources.warehouse import Warehouse

# Metric and output file format for each cohort.
_METRICS = {"talk": "talk time", "callback": "callback rate", "hold": "hold time"}
_EXTENSIONS = {"talk": "csv", "callback": "tsv", "hold": "parquet"}


def overlap_membership_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohorts in three formats, read them back and summarise membership per expert."""
    folder = resolve_output_folder(spark, output_dir)
    overlap = Overlap.of(_publish_and_read_cohorts(spark, data_dir, folder))
    exports.write_overlap(overlap, f"{folder}/overlap")
    return overlap.membership_summary


def overlap_pairwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the experts shared by each pair of cohorts and export the counts as a square matrix."""
    overlap = Overlap.of(_build_cohorts(spark, data_dir))
    exports.export_pairwise(
        overlap, f"{resolve_output_folder(spark, output_dir)}/overlap"
    )
    return overlap.pairwise


def overlap_presence_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a boolean expert-by-cohort membership matrix and export it as CSV."""
    overlap = Overlap.of(_build_cohorts(spark, data_dir))
    exports.export_presence_matrix(
        overlap, f"{resolve_output_folder(spark, output_dir)}/overlap"
    )
    return overlap.presence_matrix


def read_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the experts and sites in each cohort's published file, regardless of file format."""
    published_cohorts = _publish_and_read_cohorts(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return union_feeds(
        cohort_df.select(F.lit(name).alias("cohort"), "expert_id", "site")
        for name, cohort_df in published_cohorts.items()
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct expert IDs across all cohorts."""
    return Overlap.of(_build_cohorts(spark, data_dir)).members.select("expert_id")


def _build_cohorts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    ranked_df = get_ranked_rows(
        Warehouse.from_folder(spark, data_dir), list(_METRICS.values())
    )
    selected_df = materialize(ranked_df.filter(TOP_QUARTILE.is_selected()))
    return {
        name: selected_df.filter(F.col("metric_key") == metric).drop("metric_key")
        for name, metric in _METRICS.items()
    }


def _publish_and_read_cohorts(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, DataFrame]:
    paths = {
        name: f"{folder}/{name}.{extension}" for name, extension in _EXTENSIONS.items()
    }
    for name, cohort_df in _build_cohorts(spark, data_dir).items():
        exports.export_cohort(cohort_df, paths[name])
    return {name: cohort_files.read_cohort(spark, path) for name, path in paths.items()}
