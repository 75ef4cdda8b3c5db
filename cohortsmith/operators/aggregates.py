"""Aggregations. All use map-side partial aggregation, so a hot key shuffles one row per task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.functions.columns import ColumnOrName, column
from cohortsmith.functions.numeric import safe_ratio

MEASURES = ("num", "den", "calc")


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ratio_metric(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    num: ColumnOrName = "numerator",
    den: ColumnOrName = "denominator",
    scale: int = 3,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the sums `num` and `den` and their rounded ratio `calc`, grouped by `keys`.

    `also` lists additional aggregate expressions.
    """
    num, den = F.sum(column(num)), F.sum(column(den))
    return df.groupBy(*map(column, keys)).agg(
        num.alias("num"),
        den.alias("den"),
        safe_ratio(num, den, scale).alias("calc"),
        *also,
    )


def merge_flags(df: DataFrame, keys: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Take the maximum of each flag per `keys`, so a flag is set if any row sets it."""
    return df.groupBy(*map(column, keys)).agg(
        *(F.max(column(f)).alias(f) for f in flags)
    )


def dedup_rate(
    df: DataFrame, keys: Sequence[str], unit: str, num_flag: str, den_flag: str
) -> DataFrame:
    """Compute a ratio of flags, counting each `unit` (such as a contact) once per `keys`."""
    deduplicated_df = merge_flags(df, [*keys, unit], [num_flag, den_flag])
    return ratio_metric(deduplicated_df, keys, num_flag, den_flag)


def earliest(order_col: str, columns: Sequence[str]) -> Column:
    """Aggregate to a struct of `order_col` and `columns` from the row with the lowest `order_col`.

    Ties are broken by `columns` ascending, nulls last. All values come from the same row, even
    if some are null. The struct is null if `order_col` is null in every row.
    """
    fields = [column(order_col).alias(order_col)]
    for position, name in enumerate(columns):
        fields += [
            column(name).isNull().alias(f"_null_{position}"),
            column(name).alias(name),
        ]
    return F.min(F.when(column(order_col).isNotNull(), F.struct(*fields)))


def first_touch(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the `earliest` row's `order_col` and `columns` per `keys`, plus aggregates `also`."""
    grouped_df = df.groupBy(*map(column, keys)).agg(
        earliest(order_col, columns).alias("_first"), *also
    )
    first = F.col("_first")
    return grouped_df.withColumns(
        {name: first[name] for name in (order_col, *columns)}
    ).drop("_first")


def top_per_entity(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int = 1
) -> DataFrame:
    """Return each entity's top `k` rows by `order_by`, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so an entity's full set of rows is
    never shuffled to one partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
