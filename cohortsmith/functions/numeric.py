"""Ratios, rounding and 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortsmith.functions.columns import ColumnOrName, column


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Return `num / den` as a double, or null if `den` is 0 or either input is null."""
    return F.try_divide(column(num).cast("double"), column(den).cast("double"))


def round_half_away(value: Column, scale: int) -> Column:
    """Round half away from zero to `scale` decimal places using double-precision arithmetic.

    Values are rounded before ranking, so rounding determines ties. Spark's `round` uses a double's
    decimal string representation and would break some ties differently from a SQL warehouse.
    """
    factor = 10.0**scale
    shifted = F.abs(value) * factor + 0.5
    rounded = (shifted - shifted % 1.0) / factor
    return F.when(value < 0, -1.0).otherwise(1.0) * rounded


def safe_ratio(num: ColumnOrName, den: ColumnOrName, scale: int = 3) -> Column:
    """Return the rounded ratio used to evaluate experts, or 0 if it is undefined."""
    return F.coalesce(round_half_away(safe_divide(num, den), scale), F.lit(0.0))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(column(value), F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where `condition` is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def clamp_to_flag(count: ColumnOrName) -> Column:
    """Return 1 where `count` is positive, otherwise 0."""
    return indicator(column(count) > 0)


def nan_to_null(value: ColumnOrName) -> Column:
    """Cast `value` to double and replace NaN with null, since Spark sorts NaN above all numbers."""
    return F.nanvl(column(value).cast("double"), F.lit(None).cast("double"))
