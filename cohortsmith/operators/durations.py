"""Compute the mean duration between start events in one table and stop events in another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.aggregates import ratio_metric, union_feeds
from cohortsmith.operators.joins import lookup_join, null_safe_join
from cohortsmith.operators.ranking import running_totals
from cohortsmith.sinks.scratch import materialize

# Keys with more distinct start times than this are aggregated without a pairwise join.
HOT_KEY_THRESHOLD = 64

_MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class TimedEvents:
    """Event rows with a `timestamp_ntz` column `at` and the result's grouping columns `by`."""

    rows: DataFrame
    at: str
    by: Sequence[str] = ()


def mean_duration(
    starts: TimedEvents,
    stops: TimedEvents,
    on: str,
    counted: str,
    crowded_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute `num, den, calc` over all start/stop pairs that share a non-null join key `on`.

    `num` sums the durations in seconds, each truncated toward zero. `den` counts the pairs whose
    start has a non-null `counted` value, and `calc` is their ratio in whole seconds.

    Duplicate starts are aggregated and materialized first, and non-skewed keys use a regular
    join. Hot keys, with more than `crowded_above` distinct starts, would make that join
    quadratic, so the same sum is computed for them from running counts.
    """
    group_keys = [on, *starts.by]
    starts_df = materialize(
        _to_microseconds(starts, on, "start")
        .groupBy(*group_keys, "start")
        .agg(F.count("*").alias("starts"), F.count(counted).alias("counted"))
    )
    stops_df = _to_microseconds(stops, on, "stop").select(on, *stops.by, "stop")
    hot_keys_df = materialize(
        starts_df.groupBy(*group_keys).count().filter(F.col("count") > crowded_above)
    )

    duration_dfs = []
    if not hot_keys_df.isEmpty():
        hot_starts_df = materialize(
            null_safe_join(starts_df, hot_keys_df, group_keys, "left_semi")
        )
        hot_stops_df = materialize(
            lookup_join(stops_df, hot_keys_df, [on], "left_semi")
        )
        duration_dfs.append(
            _sum_hot_key_durations(hot_starts_df, hot_stops_df, on, starts.by)
        )
        starts_df = null_safe_join(starts_df, hot_keys_df, group_keys, "left_anti")
    pair_seconds = F.expr(f"(stop - start) DIV {_MICROS_PER_SECOND} * starts")
    duration_dfs.append(
        lookup_join(stops_df, starts_df, [on]).withColumn("seconds", pair_seconds)
    )
    return ratio_metric(
        union_feeds(duration_dfs),
        [*starts.by, *stops.by],
        "seconds",
        "counted",
        scale=0,
    )


def _to_microseconds(events: TimedEvents, on: str, output_col: str) -> DataFrame:
    """Drop rows with a null join key and add the time in epoch microseconds as `output_col`."""
    since_epoch = F.col(events.at) - F.lit("1970-01-01").cast("timestamp_ntz")
    micros = (since_epoch.cast("decimal(19, 6)") * _MICROS_PER_SECOND).cast("long")
    return events.rows.filter(F.col(on).isNotNull()).withColumn(output_col, micros)


def _sum_hot_key_durations(
    starts_df: DataFrame, stops_df: DataFrame, on: str, by: Sequence[str]
) -> DataFrame:
    """Return a few rows per stop whose `seconds` and `counted` sum to the totals over its pairs.

    A pair's duration is the difference of its whole-second timestamps, which sums in closed form,
    plus the corrections from `_explode_truncation_checks`. Each correction counts the starts
    whose `value` exceeds the stop's.
    """
    start_seconds = F.expr(
        f"cast((start - pmod(start, {_MICROS_PER_SECOND})) DIV {_MICROS_PER_SECOND} AS decimal(18, 0))"
    )
    totals_df = starts_df.groupBy(on, *by).agg(
        F.sum(start_seconds * F.col("starts")).alias("whole_starts"),
        F.sum(F.when(start_seconds.isNotNull(), F.col("starts")))
        .cast("decimal(19, 0)")
        .alias("timed"),
        F.sum("counted").alias("counted"),
    )
    joined_stops_df = lookup_join(stops_df, totals_df, [on])
    closed_form = F.expr(
        f"(stop - pmod(stop, {_MICROS_PER_SECOND})) DIV {_MICROS_PER_SECOND} * timed - whole_starts"
    )

    group_keys = [on, *by, "test"]
    stop_checks_df = _explode_truncation_checks(joined_stops_df.drop("counted"), "stop")
    checks_df = union_feeds(
        [
            _explode_truncation_checks(starts_df, "start"),
            stop_checks_df.withColumn("starts", F.lit(0)),
        ]
    )
    counts_df = checks_df.groupBy(*group_keys, "band", "value").agg(
        F.sum("starts").alias("starts")
    )
    starts_above_df = running_totals(
        counts_df, group_keys, "value", "starts", F.col("band")
    ).select(*group_keys, "value", F.expr("total - below - starts").alias("above"))
    corrections_df = null_safe_join(
        stop_checks_df, starts_above_df, ["value", *group_keys]
    )
    return union_feeds(
        [
            joined_stops_df.withColumn("seconds", closed_form.cast("long")),
            corrections_df.withColumn("seconds", F.col("sign") * F.col("above")),
        ]
    )


def _explode_truncation_checks(df: DataFrame, time_col: str) -> DataFrame:
    """Explode each non-null timestamp into three rows, one per truncation check.

    A start contributes `sign` seconds if its `value` exceeds the stop's for the same `test`.
    """
    fraction = f"pmod({time_col}, {_MICROS_PER_SECOND})"
    hour = f"{time_col} DIV {3600 * _MICROS_PER_SECOND}"
    stack_expr = f"""stack(3,
        -- A start with the greater fraction borrows a second; the result is then rounded down.
        -1L, -1, {fraction}, {fraction} DIV 1000,
        -- A negative duration is cut toward zero, which gives a second back,
        -2L, 1, {time_col}, {hour},
        -- unless the two fractions are equal and there was nothing to cut.
        {fraction}, -1, {time_col}, {hour}
    ) AS (test, sign, value, band)"""
    return df.filter(F.col(time_col).isNotNull()).selectExpr("*", stack_expr)
