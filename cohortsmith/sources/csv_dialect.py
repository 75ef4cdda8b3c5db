"""CSV dialect for reading and writing cohorts so that strings round-trip losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrameReader, SparkSession

# RFC 4180 without whitespace trimming. Nulls are empty fields; empty strings are quoted ("").
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def create_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Create a CSV reader configured with `CSV_DIALECT`.

    Spark reads any field matching `nullValue` as null, even if quoted. Using a random sentinel
    ensures that only unquoted empty fields are read as null.
    """
    return spark.read.format("csv").options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid4().hex
    )
