"""Exceptions and warnings. All are raised at planning time, before any fact data is read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class CohortError(Exception):
    """Base class for all errors that the library raises explicitly."""


class InvalidJobError(CohortError, ValueError):
    """A job, rule or setting is incomplete or inconsistent."""


class SchemaError(CohortError, TypeError):
    """A column has an unsupported data type."""


class MissingColumnError(CohortError, KeyError):
    """A required column is missing from a step's input."""

    def __str__(self) -> str:
        return str(self.args[0])


class JobWarning(UserWarning):
    """A job is valid but may not behave as intended."""


def require_columns(df: DataFrame, columns: Iterable[str], step: str) -> None:
    """Raise `MissingColumnError` if `df` is missing any of the `columns` required by `step`."""
    present = df.columns
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"{step} needs the columns {missing}, but found only {present}"
        )
