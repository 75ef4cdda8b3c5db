"""Small lookup DataFrames for joining job parameters or model terms to fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_parameter_frame(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
    schema: str | StructType,
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing fields with null.

    Converting through Arrow yields a relation of known size that needs no Python workers, so
    Spark broadcasts it automatically when it is small enough.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_like(df: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the schema of `df` but without its lineage."""
    return create_parameter_frame(df.sparkSession, [], df.schema)
