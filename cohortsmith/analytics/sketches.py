"""Approximate aggregations that use bounded-size sketches to avoid shuffling every distinct key."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.analytics.tuning import QUANTILE_ACCURACY
from cohortsmith.functions.numeric import null_to_zero
from cohortsmith.metrics.events import parse_events
from cohortsmith.operators.aggregates import union_feeds
from cohortsmith.operators.filters import min_duration_filter

# Sketches have 2**n slots. These sizes give standard errors of about 0.6% and 0.4%.
_HLL_BITS = 15
_THETA_BITS = 16

# A frequent-items sketch that tracks n keys has a maximum error of 3.5 / n of the row count.
_TRACKED_PER_HEAVY_KEY = 40
_MERGE_GROUPS = 128

CALL_LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_daily_calls(events: DataFrame) -> DataFrame:
    """Count events and approximate distinct calls per feed and load date, per feed, and overall.

    Each event is added to one daily HyperLogLog sketch, and those are merged for the totals.
    """
    # Hash the ids first because the sketch ignores empty strings.
    call_hash = F.when(F.col("call_id").isNotNull(), F.xxhash64("call_id"))
    daily_sketches = (
        parse_events(events)
        .groupBy("feed", "load_date")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(call_hash, _HLL_BITS).alias("sketch"),
        )
    )
    aggregates = [
        null_to_zero(F.sum("events")).alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("calls"),
    ]
    grain = F.when(F.grouping("load_date") == 1, "feed").otherwise("day").alias("grain")
    by_feed = daily_sketches.groupingSets(
        [["feed", "load_date"], ["feed"]], "feed", "load_date"
    )
    # Unlike a grouping set, a global aggregate returns a row even when the input is empty.
    overall = daily_sketches.agg(F.lit("all").alias("grain"), *aggregates)
    totals = union_feeds([by_feed.agg(grain, *aggregates), overall])
    return totals.select("grain", "feed", "load_date", "event_count", "calls")


def approx_duration_quantiles(
    segments: DataFrame, quantiles: Mapping[str, float] = CALL_LENGTH_QUANTILES
) -> DataFrame:
    """Return the segment count and approximate duration quantiles per lower-cased routing key."""
    durations = F.percentile_approx(
        "length_sec", list(quantiles.values()), QUANTILE_ACCURACY
    )
    valid_segments = min_duration_filter(segments, "segstart", "segstop", 0)
    return valid_segments.groupBy(F.lower("routing_key").alias("routing_key")).agg(
        F.count("*").alias("segments"),
        *(durations[index].alias(name) for index, name in enumerate(quantiles)),
    )


def member_sketches(
    members: DataFrame, cohort_col: str, id_col: str = "expert_id"
) -> DataFrame:
    """Build a theta `sketch` of member ids per cohort. Sketches are exact for small cohorts."""
    valid_members = members.filter(F.col(id_col).isNotNull())
    sketch = F.theta_sketch_agg(F.xxhash64(id_col), _THETA_BITS).alias("sketch")
    return valid_members.groupBy(F.col(cohort_col).alias("cohort")).agg(sketch)


def approx_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union (`in_either`) and intersection (`shared`) size of each cohort pair.

    `sketches` is the output of `member_sketches`.
    """
    cohorts = sketches.agg(F.array_sort(F.collect_list("cohort")).alias("cohorts"))
    exploded = cohorts.select(
        "cohorts", F.posexplode("cohorts").alias("position", "cohort_a")
    )
    remaining_cohorts = F.slice("cohorts", F.col("position") + 2, F.size("cohorts"))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_BITS))
    overlap_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return (
        exploded.select("cohort_a", F.explode(remaining_cohorts).alias("cohort_b"))
        .join(sketches.toDF("cohort_a", "a"), "cohort_a")
        .join(sketches.toDF("cohort_b", "b"), "cohort_b")
        .select(
            "cohort_a",
            "cohort_b",
            union_size.alias("in_either"),
            overlap_size.alias("shared"),
        )
    )


def heavy_keys(df: DataFrame, key: Column, min_share: float = 0.01) -> DataFrame:
    """Return `key_value, row_estimate` for keys in at least `min_share` of non-null-key rows.

    Builds a frequent-items sketch in a single scan. It never undercounts and overcounts by less
    than `min_share / 20`, so keys just below the threshold may also be returned. Per-partition
    sketches are merged in two stages, which bounds the number that reach the final task.
    """
    top_k = math.ceil(2 / min_share)
    capacity = top_k * _TRACKED_PER_HEAVY_KEY
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {capacity})")
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    summary = (
        df.select(
            key.alias("key_value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .dropna()
        .groupBy("group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(F.floor(F.col("group") / _MERGE_GROUPS))
        .agg(F.sum("rows").alias("total"), top_keys.alias("frequent"))
    )
    candidates = summary.select(
        "total", F.inline("frequent").alias("key_value", "row_estimate")
    )
    return candidates.filter(F.col("row_estimate") / F.col("total") >= min_share).drop(
        "total"
    )
