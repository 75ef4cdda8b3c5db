"""Joins for lookups, cohort restriction, calendars and effective-dated dimensions.

These joins use no broadcast hints. Spark broadcasts a side when its size is below the threshold,
and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import require_columns
from cohortsmith.functions.columns import ColumnOrName, all_of, column, is_true


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality.

    The result has the columns of `left`, followed by the non-key columns of `right`.

    Both inputs of a null-safe join come directly from a shuffle, even one that was just grouped
    by the same keys. Adaptive query execution (AQE) needs this plan shape to split a skewed key.
    """
    key_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how in ("right", "outer"):
        joined = joined.withColumns(
            {key: F.coalesce(column(key), alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Null keys never match. See `null_safe_join` for how skew is handled.
    """
    non_null_lookup = lookup.filter(all_of(column(key).isNotNull() for key in keys))
    return null_safe_join(df, non_null_lookup, keys, how)


def skewed_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames when either side may be skewed. Null keys never match.

    Spark can split skewed partitions on both sides of an inner join, but only on the left side of
    a left join. This therefore unions an inner join and an anti join that share a shuffle of `left`.
    """
    unmatched = lookup_join(
        left, right.select(*map(column, keys)).distinct(), keys, "left_anti"
    )
    return lookup_join(left, right, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def restrict_to_cohort(
    df: DataFrame, cohort: DataFrame, key: str = "expert_id"
) -> DataFrame:
    """Return the rows of `df` whose non-null `key` is in `cohort`, which can be of any size.

    Apply this after aggregating a metric: Spark pushes the join down to the facts if the cohort is
    small enough to broadcast, and otherwise joins the much smaller aggregated result.
    """
    require_columns(df, [key], "restricting to a cohort")
    require_columns(cohort, [key], "a cohort")
    return lookup_join(df, cohort.select(column(key)).distinct(), [key], "left_semi")


def join_calendar(
    facts: DataFrame,
    calendar: DataFrame,
    date_col: str,
    calendar_col: str = "event_date",
) -> DataFrame:
    """Add calendar columns to `facts`, keeping facts with an unmatched or null date."""
    require_columns(calendar, [calendar_col], "a calendar")
    days = calendar.withColumn("_day", column(calendar_col).try_cast("date")).drop(
        calendar_col
    )
    return facts.join(days, column(date_col) == F.col("_day"), "left").drop("_day")


def join_effective_dated(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    at: ColumnOrName,
    *,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    normalize: Callable[[Column], Column] = column,
    open_ended: bool = False,
    how: str = "left",
    crowded: bool = False,
) -> DataFrame:
    """Join each fact to every `dimension` row that has the same `key` and is valid on date `at`.

    Both validity bounds are inclusive. A null bound never matches, except that `open_ended`
    treats a null end date as "still valid". `normalize` is applied to the join key on both sides,
    and the result keeps the fact's original key value.

    Set `crowded` if the dimension itself may be skewed. A left join then runs as the union of an
    inner join and an anti join, as in `skewed_left_join`.
    """
    require_columns(
        dimension, [key, valid_from, valid_to], "an effective-dated dimension"
    )
    periods = dimension.withColumn("_key", normalize(column(key))).drop(key)
    day, end = column(at), column(valid_to)
    not_expired = (day <= end) | end.isNull() if open_ended else day <= end
    fact_key = normalize(column(key))
    in_period = (column(valid_from) <= day) & not_expired
    if not (crowded and how == "left"):
        return facts.join(periods, (fact_key == F.col("_key")) & in_period, how).drop(
            "_key"
        )
    # Spark infers no filter on the facts from this condition, so both joins reuse one shuffle.
    condition = fact_key.eqNullSafe(F.col("_key")) & is_true(in_period)
    periods = periods.filter(F.col("_key").isNotNull())
    # Deduplicate with a count: unlike `distinct`, it lets Spark reuse an earlier dimension shuffle.
    distinct_periods = (
        periods.groupBy("_key", column(valid_from), end).count().filter("count > 0")
    )
    matched = facts.join(periods, condition).drop("_key")
    return matched.unionByName(
        facts.join(distinct_periods, condition, "left_anti"), allowMissingColumns=True
    )
