"""Test that approximate results stay within their stated error bounds."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsmith.analytics import sketches, tuning
from cohortsmith.queries import (
    analysis,
    audits,
    audits_sql,
    selection,
    standard_sql,
    weekly_sql,
)
from tests.support import assert_rows_equal, run_duckdb_query, collect_rows


def group_values_by_key(rows):
    """Group the values of the last column into lists, keyed by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_is_quantile(estimate, values, probability, tolerance):
    values = np.array(values)
    assert estimate in values
    assert (
        np.mean(values < estimate) <= probability + tolerance
        and np.mean(values <= estimate) >= probability - tolerance
    )


@pytest.fixture(scope="module")
def peers(tangled_dir):
    sql = f"SELECT client, lower(metric), calc FROM ({standard_sql.RANKED_ROWS})"
    return group_values_by_key(collect_rows(run_duckdb_query(tangled_dir, sql)))


def test_percentile_cutoffs(spark, tangled_dir, peers):
    cutoffs = collect_rows(selection.approx_percentile_cutoffs(spark, tangled_dir))
    assert len(cutoffs) == 6 * len(peers)
    for client, metric, probability, group_size, cutoff in cutoffs:
        assert group_size == len(peers[client, metric])
        assert_is_quantile(cutoff, peers[client, metric], probability, 0.001)


def test_cohort_preview_selects_rows_at_or_above_approx_third_quartile(
    spark, tangled_dir, peers
):
    preview_df = selection.approx_cohort(spark, tangled_dir)
    selected = group_values_by_key(
        collect_rows(preview_df.select("client", F.lower("metric"), "calc"))
    )
    assert selected.keys() == peers.keys()
    for group, values in selected.items():
        assert sorted(values) == sorted(
            value for value in peers[group] if value >= min(values)
        )
        assert_is_quantile(min(values), peers[group], 0.75, 0.001)


def test_cutoffs_for_group_exceeding_sketch_capacity(spark):
    df = spark.range(200_000).select(F.sqrt(F.abs(F.hash("id") % 90_000)).alias("calc"))
    values = df.toArrow()["calc"].to_numpy()
    for _, probability, cutoff in collect_rows(
        tuning.approx_cutoffs(df, [], [0.2, 0.75, 0.95])
    ):
        assert_is_quantile(cutoff, values, probability, 0.001)


def test_duration_quantiles(spark, tangled_dir):
    sql = f"""
        SELECT lower(routing_key), {standard_sql.build_duration_sql("segstart", "segstop")} AS length
        FROM call_segments WHERE length >= 0"""
    durations = group_values_by_key(collect_rows(run_duckdb_query(tangled_dir, sql)))
    actual = collect_rows(audits.approx_duration_quantiles(spark, tangled_dir))
    assert len(actual) == len(durations)
    for key, segment_count, *quantiles in actual:
        assert segment_count == len(durations[key,])
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(estimate, durations[key,], probability, 0.001)


@pytest.mark.parametrize("data", ["tangled_dir", "medium_dir"])
def test_daily_calls(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT ['day', 'feed', '', 'all'][grouping(feed, load_date) + 1], feed, load_date,
            count(*), count(DISTINCT call_id)
        FROM ({standard_sql.TYPED_EVENTS}) GROUP BY ROLLUP (feed, load_date)"""
    expected = group_values_by_key(collect_rows(run_duckdb_query(data_dir, sql)))
    actual = group_values_by_key(
        collect_rows(audits.approx_daily_calls(spark, data_dir))
    )
    assert actual == {
        group: pytest.approx(counts, rel=0.02) for group, counts in expected.items()
    }


def test_daily_calls_returns_zero_total_for_empty_input(warehouse):
    totals_df = sketches.approx_daily_calls(warehouse()["behaviour_events"])
    assert collect_rows(totals_df) == [("all", None, None, 0, 0)]


def test_overlap_of_small_cohorts_is_exact(spark, tangled_dir):
    sql = f"SELECT window_end, expert_id FROM ({weekly_sql.ROLLING_COHORTS})"
    ids_by_week = group_values_by_key(collect_rows(run_duckdb_query(tangled_dir, sql)))
    cohorts = {week: set(ids) - {None} for (week,), ids in ids_by_week.items()}
    assert sorted(collect_rows(analysis.approx_overlap(spark, tangled_dir))) == [
        (a, b, len(cohorts[a] | cohorts[b]), len(cohorts[a] & cohorts[b]))
        for a, b in combinations(sorted(cohorts), 2)
    ]


def test_overlap_of_cohorts_exceeding_sketch_capacity(spark):
    def make_cohort(week, start_id, end_id):
        return spark.range(start_id, end_id).select(F.lit(week).alias("week"), "id")

    members_df = make_cohort(1, 0, 600_000).union(make_cohort(2, 400_000, 1_000_000))
    sketches_df = sketches.member_sketches(members_df, "week", "id")
    ((_, _, union_size, intersection_size),) = collect_rows(
        sketches.approx_overlap(sketches_df)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (1_000_000, 200_000), abs=20_000
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 1_100_000


@pytest.mark.parametrize("data", ["tangled_dir", "medium_dir"])
def test_heavy_keys_are_exact_within_sketch_capacity(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"SELECT * EXCLUDE (share) FROM ({audits_sql.KEY_SHARES}) WHERE share >= 0.01"
    assert_rows_equal(
        audits.heavy_keys(spark, data_dir),
        collect_rows(run_duckdb_query(data_dir, sql)),
    )


def test_heavy_keys_are_detected_across_partitions_in_high_cardinality_data(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id < 12_000, -2)
        .when(row_id >= 991_000, -3)
        .when(row_id % 2 == 1, -4)
        .otherwise(row_id)
    )
    actual = dict(
        collect_rows(sketches.heavy_keys(spark.range(1_000_000, numPartitions=16), key))
    )
    expected = {-1: 10_000, -2: 11_880, -4: 489_500}
    assert actual.keys() == expected.keys()
    assert all(0 <= actual[key] - count < 500 for key, count in expected.items())
