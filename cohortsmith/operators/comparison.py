"""Compare a cohort against additional metrics, reshape it and enrich it with lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.functions.columns import column, is_true
from cohortsmith.operators.aggregates import MEASURES
from cohortsmith.operators.joins import lookup_join, null_safe_join
from cohortsmith.operators.selection import Selection, select_cohort

JOIN_KINDS = ("left", "inner", "right", "outer")

# Column naming conventions for comparisons and enrichments.
PRIMARY = "primary"
FLAG = "is_outlier"
COLLISION_SUFFIX = "__enr"
LINK = "recording_link"


def prefixed(comparison: str, name: str) -> str:
    """Return the prefixed name of a comparison column in the cohort."""
    return f"{comparison}__{name}"


def attach_comparison(
    cohort_df: DataFrame,
    metric_df: DataFrame,
    name: str,
    on: Sequence[str] = ("expert_id",),
    how: str = "left",
    key: str = "expert_id",
) -> DataFrame:
    """Join a second metric, renaming its columns other than `on` to `<name>__<column>`.

    A member gets one row per matching comparison row. Adding the site to the join keys keeps one
    row per site. A null `key` never matches; the other join keys use null-safe equality.
    """
    renamed_df = metric_df.toDF(
        *(c if c in on else prefixed(name, c) for c in metric_df.columns)
    )
    return _join_members(cohort_df, renamed_df, on, how, key, f"comparison {name!r}")


def flag_comparison_outliers(
    df: DataFrame, name: str, selection: Selection, key: str = "expert_id"
) -> DataFrame:
    """Add `<name>__is_outlier`, which is true if any of the member's comparison rows is selected.

    Percentiles are computed over the joined cohort rows, not the whole population. The selection's
    columns are resolved against the comparison's columns first. The flag is never null. `df` is
    read more than once, so materialize it first if it is expensive to compute.
    """
    calc_col = _comparison_column(df, name, selection.calc_col)
    den_col = _comparison_column(df, name, selection.den_col)
    require_columns(df, [key, calc_col, den_col], f"flagging comparison {name!r}")
    flag_col = prefixed(name, FLAG)
    members_df = df.filter(column(key).isNotNull())
    selected_df = select_cohort(
        members_df, replace(selection, calc_col=calc_col, den_col=den_col)
    )
    outliers_df = (
        selected_df.select(column(key)).distinct().withColumn(flag_col, F.lit(True))
    )
    joined_df = lookup_join(df.drop(flag_col), outliers_df, [key], "left")
    return joined_df.withColumn(flag_col, is_true(column(flag_col)))


def keep_flagged(df: DataFrame, name: str) -> DataFrame:
    """Keep the rows of members flagged by comparison `name`."""
    flag_col = prefixed(name, FLAG)
    require_columns(
        df, [flag_col], f"filtering on comparison {name!r}, which needs a selection,"
    )
    return df.filter(column(flag_col))


def flag_distribution(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count rows per comparison and flag value in a single pass."""
    flag_cols = {name: prefixed(name, FLAG) for name in names}
    require_columns(df, flag_cols.values(), "counting flags")
    flag_structs = [
        F.struct(F.lit(name).alias("comparison"), column(flag_col).alias(FLAG))
        for name, flag_col in flag_cols.items()
    ]
    unpivoted_df = df.select(F.inline(F.array(*flag_structs)))
    return unpivoted_df.groupBy("comparison", FLAG).agg(F.count("*").alias("row_count"))


def promote_metrics(df: DataFrame, name: str, keep_original: bool = True) -> DataFrame:
    """Replace the cohort's `num`, `den` and `calc` with those of comparison `name`.

    The original measures are renamed to `primary__<column>` or dropped. `num` is optional.
    """
    require_columns(
        df, [prefixed(name, "den"), prefixed(name, "calc")], f"promoting {name!r}"
    )
    existing_cols = set(df.columns)
    if keep_original:
        df = df.withColumnsRenamed(
            {
                m: prefixed(PRIMARY, m)
                for m in MEASURES
                if prefixed(PRIMARY, m) not in existing_cols
            }
        )
    promoted = {
        m: column(prefixed(name, m))
        for m in MEASURES
        if prefixed(name, m) in existing_cols
    }
    return df.drop(*MEASURES).withColumns(promoted)


def enrich(
    cohort_df: DataFrame,
    lookup_df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    on: Sequence[str] = ("expert_id",),
    how: str = "left",
    key: str = "expert_id",
) -> DataFrame:
    """Join a lookup table after renaming its columns with `column_mapping`.

    Columns that collide with the cohort's get the suffix `__enr`. The exception is
    `recording_link`, which the lookup overwrites, leaving null for unmatched members.
    """
    existing_cols = set(cohort_df.columns) - set(on)
    mapped_cols = [(column_mapping or {}).get(name, name) for name in lookup_df.columns]
    renamed_df = lookup_df.toDF(
        *(
            name + COLLISION_SUFFIX if name in existing_cols else name
            for name in mapped_cols
        )
    )
    joined_df = _join_members(cohort_df, renamed_df, on, how, key, "an enrichment")
    if LINK in existing_cols and LINK in mapped_cols:
        return joined_df.withColumn(LINK, F.col(LINK + COLLISION_SUFFIX)).drop(
            LINK + COLLISION_SUFFIX
        )
    return joined_df


def _comparison_column(df: DataFrame, name: str, col_name: str) -> str:
    prefixed_name = prefixed(name, col_name)
    return (
        prefixed_name
        if col_name in MEASURES or prefixed_name in df.columns
        else col_name
    )


def _join_members(
    cohort_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str,
    key: str,
    step: str,
) -> DataFrame:
    if how not in JOIN_KINDS:
        raise InvalidJobError(
            f"unknown join {how!r} in {step}; use one of {list(JOIN_KINDS)}"
        )
    if not on:
        raise InvalidJobError(f"{step} needs at least one column to join on")
    require_columns(cohort_df, on, f"the cohort of {step}")
    require_columns(other_df, on, step)
    collisions = sorted((set(cohort_df.columns) & set(other_df.columns)) - set(on))
    if collisions:
        raise InvalidJobError(
            f"{step} would add columns that the cohort already has: {collisions}"
        )
    if key in on:
        other_df = other_df.filter(column(key).isNotNull())
    return null_safe_join(cohort_df, other_df, on, how)
