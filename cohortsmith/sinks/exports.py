"""Export cohort files and overlap reports for users and downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.overlap import Overlap
from cohortsmith.sources.cohort_files import get_separator
from cohortsmith.sources.csv_dialect import CSV_DIALECT


def export_cohort(df: DataFrame, path: str) -> None:
    """Write a cohort to `path`, inferring the format from its extension. `path` must not exist."""
    separator = get_separator(path)
    if separator is None:
        df.write.parquet(path)
    else:
        df.write.options(**CSV_DIALECT, sep=separator).csv(path)


def export_summary(overlap: Overlap, prefix: str) -> None:
    """Write `<prefix>_summary` as CSV, sorted by `sort_pos`, with cohort lists encoded as JSON."""
    summary = overlap.membership_summary.orderBy("sort_pos")
    _write_csv(
        summary.withColumn("files_list", F.to_json("files_list")), f"{prefix}_summary"
    )


def export_pairwise(overlap: Overlap, prefix: str) -> None:
    """Write the pairwise matrix of shared member counts to `<prefix>_pairwise` as CSV."""
    _write_csv(overlap.pairwise_matrix, f"{prefix}_pairwise")


def export_presence_matrix(overlap: Overlap, prefix: str) -> None:
    """Write `<prefix>_presence_matrix` as CSV."""
    _write_csv(overlap.presence_matrix, f"{prefix}_presence_matrix")


def write_overlap(overlap: Overlap, prefix: str) -> None:
    """Write all three overlap reports. The output paths must not exist."""
    export_summary(overlap, prefix)
    export_pairwise(overlap, prefix)
    export_presence_matrix(overlap, prefix)


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_DIALECT).csv(path)
