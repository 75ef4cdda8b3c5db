"""Date windows and business dimensions that define the scope of a metric."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import Column

from cohortsmith.errors import InvalidJobError

# A reporting week ends on Friday, and its window starts on the Friday two weeks earlier.
FRIDAY = 4
LOOKBACK_DAYS = 14
WEEK = timedelta(days=7)


def as_date(value: date | str) -> date:
    """Convert a date, datetime or ISO date string to a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        raise InvalidJobError(
            f"{value!r} is not a date of the form yyyy-MM-dd"
        ) from None


@dataclass(frozen=True, order=True)
class DateWindow:
    """An inclusive date range whose bounds may be given as dates or ISO strings.

    A window that ends before it starts is empty.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))

    @classmethod
    def for_run(cls, run_date: date | str) -> DateWindow:
        """Return the weekly run window ending on the first Friday on or after `run_date`."""
        day = as_date(run_date)
        end = day + timedelta(days=(FRIDAY - day.weekday()) % 7)
        return cls(end - timedelta(days=LOOKBACK_DAYS), end)

    @classmethod
    def spanning(cls, windows: Iterable[DateWindow]) -> DateWindow:
        """Return the smallest window that covers all of `windows`."""
        starts, ends = zip(*((window.start, window.end) for window in windows))
        return cls(min(starts), max(ends))

    def covers(self, date_col: Column) -> Column:
        return date_col.between(self.start, self.end)


@dataclass(frozen=True)
class Scope:
    """A date window and dimension filters. A dimension set to None is not filtered."""

    window: DateWindow
    client: str | None = None
    business_unit: str | None = None
    metric: str | None = None

    @classmethod
    def from_inputs(cls, inputs: Mapping[str, Any], dimensions: Iterable[str]) -> Scope:
        """Build a scope from job inputs, which must include both dates and all `dimensions`."""
        dimensions = tuple(dimensions)
        require_inputs(inputs, (*dimensions, "date_start", "date_end"))
        window = DateWindow(inputs["date_start"], inputs["date_end"])
        return cls(window, **{name: inputs[name] for name in dimensions})

    def requiring(self, *dimensions: str) -> Scope:
        """Return this scope, or raise if its window or any of `dimensions` is None."""
        require_inputs(vars(self), ("window", *dimensions))
        return self


def get_distinct_windows(scopes: Iterable[Scope]) -> list[DateWindow]:
    """Return the distinct windows of `scopes`, sorted by date."""
    return sorted({scope.window for scope in scopes})


def require_inputs(inputs: Mapping[str, Any], names: Iterable[str]) -> None:
    """Raise `InvalidJobError` if any of the named inputs is missing or None."""
    missing = [name for name in names if inputs.get(name) is None]
    if missing:
        raise InvalidJobError(f"missing required inputs: {', '.join(missing)}")
