"""Publish cohorts as immutable, versioned outputs with sanitized, dated names.

Data is written under `_staging`, moved to its final path, then committed by writing a receipt
file that records its format and schema. An output is complete only if it has a receipt.
Concurrent writers to the same output directory are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortsmith.errors import InvalidJobError
from cohortsmith.sinks.location import Location
from cohortsmith.sources.csv_dialect import CSV_DIALECT, create_csv_reader
from cohortsmith.sources.parameters import create_parameter_frame

logger = logging.getLogger(__name__)

RECEIPT_FILE = "_receipt.json"

# Moved with the data files to distinguish a partially published output from a user's directory.
_OWNERSHIP_MARKER = "_cohortsmith"

_WRITE_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT}


def output_name(job_name: str, cohort_id: str, run_date: date) -> str:
    """Return `<job>_cohort_<id>_<date>`, sanitized for file systems and email clients.

    ASCII letters, digits, dots and hyphens are preserved. Each run of other characters between
    them is replaced with a single underscore.
    """
    tokens = re.findall(r"[A-Za-z0-9.-]+", f"{job_name}_cohort_{cohort_id}")
    return "_".join([*tokens, run_date.isoformat()])


@dataclass(frozen=True)
class StagedOutput:
    """Data that has been written to a staging location but not yet published."""

    location: Location
    format: str
    schema: StructType

    def read(self) -> DataFrame:
        reader = _create_reader(self.location.spark, self.format)
        return reader.schema(self.schema).load(str(self.location))


class OutputFolder:
    """Publishes cohorts to an output directory, which is created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def publish(self, df: DataFrame, name: str, format: str = "parquet") -> str:
        """Write `df` as the next available version of `name` and return the versioned name."""
        return self.publish_staged(self.stage(df, format), name)

    def publish_staged(
        self, staged: StagedOutput, name: str, metadata: Mapping[str, Any] | None = None
    ) -> str:
        """Publish a staged output with `metadata` in its receipt and return the versioned name."""
        (version,) = self.free_versions([name])
        self.place(staged, version)
        self.seal(staged, version, metadata)
        return version

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read one or more committed outputs, which must share the same format and schema."""
        receipts = [self.receipt(output) for output in (name, *other_names)]
        if None in receipts:
            missing = (name, *other_names)[receipts.index(None)]
            raise InvalidJobError(
                f"{self.root} holds no complete output named {missing!r}"
            )
        format = receipts[0]["format"]
        schema = receipts[0]["schema"]
        paths = [str(self.root / output) for output in (name, *other_names)]
        return (
            _create_reader(self.spark, format)
            .schema(StructType.fromJson(schema))
            .load(paths)
        )

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Compute `output_name, row_count` in one scan. Outputs must share a format and schema."""
        counts_df = create_parameter_frame(
            self.spark,
            [(name, 0) for name in names],
            "output_name string, row_count bigint",
        )
        if names:
            dir_name = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
            counts_df = counts_df.union(self.read(*names).select(dir_name, F.lit(1)))
        return counts_df.groupBy("output_name").agg(
            F.sum("row_count").alias("row_count")
        )

    def names(self) -> list[str]:
        """Return the names of all committed outputs."""
        return [
            name for name in self.root.child_names() if self.receipt(name) is not None
        ]

    def receipt(self, name: str) -> dict[str, Any] | None:
        """Return the commit metadata for `name`, or None if it was never committed."""
        return read_json_metadata(self.root / name / RECEIPT_FILE)

    def free_versions(self, names: Iterable[str]) -> list[str]:
        """Return the first available version (`name`, `name_v2`, ...) of each name, in order.

        Any existing file or directory makes its name unavailable, regardless of who created it.
        The exception is an incomplete output left by an interrupted run.
        """
        existing = set(self.root.child_names())
        versions = []

        def is_available(version: str) -> bool:
            return version not in versions and (
                version not in existing or self._is_broken(version)
            )

        for name in names:
            candidates = (name if n == 1 else f"{name}_v{n}" for n in count(1))
            versions.append(next(filter(is_available, candidates)))
        return versions

    def stage(self, df: DataFrame, format: str) -> StagedOutput:
        location = self.root / "_staging" / uuid4().hex
        _create_writer(df, format).save(str(location))
        return StagedOutput(location, format, df.schema)

    def stage_each(
        self,
        df: DataFrame,
        partition_col: Column,
        partition_values: Iterable[int],
        order_by: Sequence[Column],
        columns: Sequence[Column | str],
        format: str,
    ) -> dict[int, StagedOutput]:
        """Stage one output per integer partition value in a single sorted, partitioned write.

        The sort splits a large output across multiple files, whose names follow `order_by` order.
        A partition with no rows is staged as an empty output with the full schema.
        """
        location = self.root / "_staging" / uuid4().hex
        sorted_df = (
            df.withColumn("part", partition_col)
            .orderBy("part", *order_by)
            .select("part", *columns)
        )
        _create_writer(sorted_df, format).partitionBy("part").save(str(location))
        empty_df = sorted_df.drop("part").limit(0)
        written_partitions = set(location.child_names())
        return {
            value: (
                StagedOutput(location / f"part={value}", format, empty_df.schema)
                if f"part={value}" in written_partitions
                else self.stage(empty_df, format)
            )
            for value in partition_values
        }

    def place(self, staged: StagedOutput, name: str) -> None:
        """Move staged data to an available output name. It is uncommitted until `seal` is called.

        An existing incomplete output with that name is moved to `_incomplete` for inspection.
        """
        if self._is_broken(name):
            quarantine_dir = self.root / "_incomplete" / uuid4().hex
            quarantine_dir.make_folder()
            (self.root / name).move_to(quarantine_dir / name)
            logger.warning("moved the incomplete output %s to %s", name, quarantine_dir)
        (staged.location / _OWNERSHIP_MARKER).write_text("")
        staged.location.move_to(self.root / name)

    def seal(
        self, staged: StagedOutput, name: str, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Commit an output moved by `place` by writing its receipt, including any `metadata`."""
        receipt = {
            **(metadata or {}),
            "format": staged.format,
            "schema": staged.schema.jsonValue(),
        }
        (self.root / name / RECEIPT_FILE).write_text(json.dumps(receipt))

    def _is_broken(self, name: str) -> bool:
        return (self.root / name / _OWNERSHIP_MARKER).exists() and self.receipt(
            name
        ) is None


def check_format(format: str) -> str:
    """Validate that `format` is a supported output format and return it."""
    if format not in _WRITE_OPTIONS:
        raise InvalidJobError(
            f"unknown format {format!r}; use one of {list(_WRITE_OPTIONS)}"
        )
    return format


def read_json_metadata(location: Location) -> dict[str, Any] | None:
    """Read a small JSON file. Return None if it is missing or malformed (e.g. a partial write)."""
    if not location.exists():
        return None
    try:
        return json.loads(location.read_text())
    except json.JSONDecodeError:
        return None


def _create_reader(spark: SparkSession, format: str) -> DataFrameReader:
    if format == "csv":
        return create_csv_reader(spark).option("lineSep", "\n")
    return spark.read.format(format)


def _create_writer(df: DataFrame, format: str) -> DataFrameWriter:
    return df.write.format(check_format(format)).options(**_WRITE_OPTIONS[format])
