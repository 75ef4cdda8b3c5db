"""User-defined parameterized Spark SQL sources for metrics, comparisons and lookups."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import NullType

from cohortsmith.errors import InvalidJobError
from cohortsmith.functions.columns import column
from cohortsmith.sinks.location import Location
from cohortsmith.sources.warehouse import Warehouse


def sql_metric(tables: Warehouse, sql: str, params: Mapping[str, Any]) -> DataFrame:
    """Build a DataFrame from `sql`, where `{name}` is a logical table and `:name` is a parameter.

    Spark binds parameters as values, which prevents SQL injection. A list is bound as an array,
    for use with `array_contains`. All other braces are treated as literals.
    """
    table_refs: dict[str, DataFrame] = {}

    def resolve_or_escape(match: re.Match[str]) -> str:
        if match["name"] in tables.names:
            table_refs[match["name"]] = tables[match["name"]]
            return match[0]
        return match[0].replace("{", "{{").replace("}", "}}")

    escaped = re.sub(r"\{(?P<name>\w+)\}|[{}]", resolve_or_escape, sql)
    try:
        result = tables.spark.sql(
            escaped if table_refs else sql, args=dict(params), **table_refs
        )
    except AnalysisException as error:
        raise InvalidJobError(
            f"the SQL cannot be planned: {error.getMessage()}"
        ) from error
    # Cast NullType columns (e.g. `NULL AS site`) to string, as they cannot be written to files.
    untyped_cols = [
        field.name for field in result.schema if isinstance(field.dataType, NullType)
    ]
    return result.withColumns(
        {name: column(name).cast("string") for name in untyped_cols}
    )


def template_metric(
    tables: Warehouse, path: str, params: Mapping[str, Any]
) -> DataFrame:
    """Read a UTF-8 SQL template, with or without a byte-order mark, and pass it to `sql_metric`."""
    template = Location(tables.spark, path)
    if not template.exists():
        raise InvalidJobError(f"there is no SQL template at {path}")
    return sql_metric(tables, template.read_text(), params)
