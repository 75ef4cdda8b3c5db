"""Helpers for referencing columns and combining conditions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(ref: ColumnOrName) -> Column:
    """Return `ref` as a Column, quoting names since user input may contain dots or backticks."""
    if isinstance(ref, Column):
        return ref
    return F.col("`" + ref.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. An empty input evaluates to true."""
    return _combine(list(conditions) or [F.lit(True)], and_)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. An empty input evaluates to false."""
    return _combine(list(conditions) or [F.lit(False)], or_)


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def _combine(
    conditions: Sequence[Column], op: Callable[[Column, Column], Column]
) -> Column:
    # Build a balanced tree to keep the expression shallow, even for long rule lists.
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return op(_combine(conditions[:middle], op), _combine(conditions[middle:], op))
