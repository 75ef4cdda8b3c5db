"""Test helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def fact(
    expert_id: str | None,
    numerator: int | None,
    denominator: int | None = 10,
    **overrides: Any,
) -> dict[str, Any]:
    """Build a metric fact row, defaulting to Pace for client P on a day in the standard test week."""
    day = date(2026, 3, 5)
    defaults = {
        "metric": "Pace",
        "client": "P",
        "site": "s",
        "metric_date": day,
        "load_date": day,
    }
    measurement = {
        "expert_id": expert_id,
        "numerator": numerator,
        "denominator": denominator,
    }
    return {**defaults, **measurement, **overrides}


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def collect_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting aware timestamps to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    selected = table.select(columns) if columns else table
    return list(
        zip(
            *(
                [_normalise_value(value) for value in c.to_pylist()]
                for c in selected.columns
            )
        )
    )


def collect_values(data: DataFrame | pa.Table, column: str) -> list[Any]:
    return [value for (value,) in collect_rows(data, column)]


def read_parquet_rows(directory: object, *columns: str) -> list[tuple]:
    """Read rows from the part files of a Parquet directory in filename order."""
    part_files = sorted(Path(str(directory)).glob("part-*"))
    return [
        row
        for path in part_files
        for row in collect_rows(pq.ParquetFile(path).read(), *columns)
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, including duplicates; compare floats to nine digits."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert columns, types and rows match the DuckDB result of `sql`, and return the row count."""
    expected = run_duckdb_query(data_dir, sql)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalise_type, actual.schema.types)) == list(
        map(_normalise_type, expected.schema.types)
    )
    assert_rows_equal(collect_rows(actual), collect_rows(expected))
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if `df` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalise_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _normalise_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _values_equal(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
