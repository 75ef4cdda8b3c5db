"""Read cohorts published by this library or by external systems."""

from __future__ import annotations

import posixpath
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.errors import InvalidJobError
from cohortsmith.sinks.outputs import OutputFolder
from cohortsmith.sources.csv_dialect import create_csv_reader

# Supported cohort file extensions and their field separators (None for Parquet).
_SEPARATORS = {".csv": ",", ".tsv": "\t", ".txt": "\t", ".parquet": None}


def read_cohort(
    spark: SparkSession, source: DataFrame | str | PathLike[str]
) -> DataFrame:
    """Read a cohort from a job output or a file. A DataFrame is returned unchanged.

    A file's format is inferred from its extension (case-insensitive). Columns in delimited files
    are read as strings to preserve leading zeros in IDs.
    """
    if isinstance(source, DataFrame):
        return source
    if not isinstance(source, (str, PathLike)):
        raise InvalidJobError(
            f"a cohort is a path or a DataFrame, not {type(source).__name__}"
        )
    path = str(source).rstrip("/")
    parent, name = posixpath.split(path)
    output_folder = OutputFolder(spark, parent or ".")
    if output_folder.receipt(name):
        return output_folder.read(name)
    separator = get_separator(path)
    if separator is None:
        return spark.read.parquet(path)
    return create_csv_reader(spark).option("sep", separator).load(path)


def get_separator(path: str) -> str | None:
    """Return the field separator for `path`, or None for Parquet. Raise if it is unsupported."""
    extension = posixpath.splitext(path)[1].lower()
    if extension not in _SEPARATORS:
        raise InvalidJobError(
            f"unsupported cohort file {path!r}; use one of {list(_SEPARATORS)}"
        )
    return _SEPARATORS[extension]
