"""Exact percentile ranks and row numbers, without shuffling a peer group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortsmith.functions.columns import ColumnOrName, column
from cohortsmith.functions.numeric import nan_to_null
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame

# Number of log-scale value bands per power of two. Each band is about 0.07% wide.
BANDS_PER_OCTAVE = 1024

# Exclusive upper bound on abs(log2(abs(x))) for any finite, non-zero double x.
_OCTAVE_LIMIT = 1075.0

# `monotonically_increasing_id` uses this many low bits for the row index and the rest for the
# partition id.
_POSITION_BITS = 33


def running_totals(
    counts: DataFrame, by: Sequence[str], value_col: str, amount_col: str, band: Column
) -> DataFrame:
    """Add the exclusive running sum (`below`) and group total (`total`) of `amount_col`.

    Rows must be unique on `by` and `value_col`. `band` buckets the values into ranges and must be
    non-decreasing in `value_col`. The sum is computed in two stages: within each band, then across
    band totals. A task therefore processes one band's values or one group's band totals, never a
    whole group.
    """
    banded = counts.withColumn("_band", band)
    group_cols = list(map(column, by))
    group_window = Window.partitionBy(*group_cols)
    band_totals = (
        banded.groupBy(*group_cols, "_band")
        .agg(F.sum(amount_col).alias("_size"))
        .select(
            *group_cols,
            "_band",
            _sum_before("_size", group_window.orderBy("_band")).alias(
                "_in_lower_bands"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    band_window = Window.partitionBy("_band", *group_cols).orderBy(value_col)
    partial_sums = banded.withColumn("below", _sum_before(amount_col, band_window))
    return (
        null_safe_join(partial_sums, band_totals, ["_band", *by])
        .withColumn("below", F.col("below") + F.col("_in_lower_bands"))
        .drop("_band", "_in_lower_bands")
    )


def value_ranks(
    df: DataFrame, value: ColumnOrName = "calc", by: Sequence[str] = ()
) -> DataFrame:
    """Return `ranked_value, ties, peers, percentile` per peer group `by` and distinct value.

    Rows are pre-aggregated to counts per value before the first shuffle, so ties add no ranking
    cost. Null and NaN values are counted separately and get a null percentile.
    """
    counts = (
        df.groupBy(*map(column, by), nan_to_null(value).alias("ranked_value"))
        .agg(F.count("*").alias("ties"))
        .withColumn("_unranked", F.isnull("ranked_value"))
    )
    band = _band("ranked_value")
    mean_rank = F.col("below") + (F.col("ties") + 1) / 2
    return running_totals(
        counts, [*by, "_unranked"], "ranked_value", "ties", band
    ).select(
        *map(column, by),
        "ranked_value",
        "ties",
        F.col("total").alias("peers"),
        F.when(~F.col("_unranked"), mean_rank / F.col("total")).alias("percentile"),
    )


def percentile_rank(
    df: DataFrame,
    value: ColumnOrName = "calc",
    by: Sequence[str] = (),
    *,
    name: str = "percentile",
    peers: str | None = None,
) -> DataFrame:
    """Add the ascending mean rank of `value` in its peer group, divided by the group's size.

    Ties share their rank: 10, 20, 20, 40 give 0.25, 0.625, 0.625, 1. Null and NaN values are not
    ranked and do not count towards the group size. `peers` names an optional output column for
    the group size. `df` is read twice, so materialize it first if it is expensive to compute.
    """
    output_cols = [F.col("percentile").alias(name)]
    if peers:
        output_cols.insert(0, F.col("peers").alias(peers))
    ranks = value_ranks(df, value, by).select(
        *map(column, by), F.col("ranked_value").alias("_value"), *output_cols
    )
    keyed_df = df.withColumn("_value", nan_to_null(value)).drop(name)
    return null_safe_join(keyed_df, ranks, ["_value", *by]).drop("_value")


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "sort_pos"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using a distributed sort on `order`.

    The sorted rows are materialized with their position in each partition, so task retries cannot
    change the numbering. Only the partition sizes are collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_partition", F.shiftright("_place", _POSITION_BITS))
    partition_sizes = dict(sorted(indexed.groupBy("_partition").count().collect()))
    offsets = create_parameter_frame(
        df.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=1)),
        "_partition bigint, _first bigint",
    )
    row_num = F.col("_first") + F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed.join(offsets, "_partition").select(
        *map(column, df.columns), row_num.alias(name)
    )


def _band(value_col: str) -> Column:
    """Return a log-scale band number, non-decreasing in the value, without scanning the data."""
    exponent = F.least(F.log2(F.abs(value_col)), F.lit(_OCTAVE_LIMIT))
    return F.signum(value_col).cast("long") * F.floor(
        (exponent + _OCTAVE_LIMIT) * BANDS_PER_OCTAVE
    )


def _sum_before(amount_col: str, ordered_window: WindowSpec) -> Column:
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(amount_col).over(cumulative_window) - F.col(amount_col)
