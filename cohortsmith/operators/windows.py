"""Assign rows to any number of date windows in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.columns import ColumnOrName, all_of, any_of, column
from cohortsmith.scope import DateWindow, Scope, get_distinct_windows

WINDOW = ("window_start", "window_end")


def bind_window(
    df: DataFrame, windows: Sequence[DateWindow], date_col: ColumnOrName
) -> DataFrame:
    """Emit each row once per window containing its date, adding the window's start and end."""
    return bind_scopes(
        df, [Scope(window) for window in windows], date_col, dimensions=()
    )


def bind_scopes(
    df: DataFrame,
    scopes: Sequence[Scope],
    date_col: ColumnOrName,
    dimensions: Sequence[str],
) -> DataFrame:
    """Like `bind_window`, but filter each window to the `dimensions` values in its scopes.

    A single filter covering all scopes is pushed down to the scan. Each window then checks only
    the dimensions that it restricts further.
    """
    date_filters = {
        window: window.covers(column(date_col))
        for window in get_distinct_windows(scopes)
    }
    conditions = {}
    for window, date_filter in date_filters.items():
        window_scopes = [scope for scope in scopes if scope.window == window]
        narrowed_dims = [
            name
            for name in dimensions
            if _dimension_values(window_scopes, name) != _dimension_values(scopes, name)
        ]
        conditions[window] = date_filter & in_scopes(window_scopes, narrowed_dims)
    filtered = df.filter(any_of(date_filters.values()) & in_scopes(scopes, dimensions))
    return explode_windows(filtered, conditions)


def in_scopes(scopes: Sequence[Scope], dimensions: Sequence[str]) -> Column:
    """Return a predicate that is true where each dimension matches at least one scope.

    Metric names are matched case-insensitively, and all other dimensions exactly.
    """
    conditions = []
    for dimension in dimensions:
        values = _dimension_values(scopes, dimension)
        if None not in values:
            normalize = F.lower if dimension == "metric" else column
            conditions.append(
                normalize(dimension).isin([normalize(F.lit(v)) for v in sorted(values)])
            )
    return all_of(conditions)


def is_window(window: DateWindow) -> Column:
    """Return a predicate matching the rows assigned to `window`."""
    return (F.col("window_start") == window.start) & (F.col("window_end") == window.end)


def explode_windows(
    df: DataFrame, conditions: Mapping[DateWindow, Column]
) -> DataFrame:
    """Emit each row once per window whose condition it meets.

    The conditions are not pushed down to the scan, so any expensive column they reference, such
    as a parsed timestamp, is computed only once per row.
    """
    matched_windows = F.array(
        *(
            F.when(condition, _bounds(window))
            for window, condition in conditions.items()
        )
    )
    return df.select("*", F.inline(matched_windows)).filter(
        F.col("window_end").isNotNull()
    )


def _dimension_values(scopes: Sequence[Scope], dimension: str) -> set[str | None]:
    return {getattr(scope, dimension) for scope in scopes}


def _bounds(window: DateWindow) -> Column:
    start = F.lit(window.start)
    end = F.lit(window.end)
    return F.struct(start.alias("window_start"), end.alias("window_end"))
