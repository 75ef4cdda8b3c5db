import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortsmith.operators.durations import TimedEvents, mean_duration
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize("crowded_above", [0, 20, 10_000])
def test_totals_match_brute_force_across_skew_thresholds(frame, crowded_above):
    rng = random.Random(3)

    def make_event():
        """Generate an event near the Unix epoch to cover timestamps and durations of both signs."""
        micros = rng.choice([0, 1, 500_000, 999_999, rng.randrange(1_000_000)])
        offset = timedelta(
            seconds=rng.choice([-4000, -2, -1, 0, 1, 4000]), microseconds=micros
        )
        timestamp = datetime(1970, 1, 1) + offset if rng.random() < 0.9 else None
        return rng.choice([*"aaaaaabbcd", None]), rng.choice(["x", None]), timestamp

    start_events = [(*make_event(), rng.choice([1, None])) for _ in range(300)]
    stop_events = [make_event() for _ in range(200)]
    expected = defaultdict(lambda: [0, 0])
    for start_key, kind, start, counted_value in start_events:
        for stop_key, expert, stop in stop_events:
            if start_key is not None and start_key == stop_key:
                seconds = (stop - start).total_seconds() if start and stop else 0
                expected[kind, expert][0] += int(seconds)
                expected[kind, expert][1] += counted_value is not None

    means_df = mean_duration(
        TimedEvents(
            frame("k string, kind string, t timestamp_ntz, n int", *start_events),
            "t",
            ["kind"],
        ),
        TimedEvents(
            frame("k string, expert string, t timestamp_ntz", *stop_events),
            "t",
            ["expert"],
        ),
        on="k",
        counted="n",
        crowded_above=crowded_above,
    )
    assert_rows_equal(
        means_df.drop("calc"), [(*group, *totals) for group, totals in expected.items()]
    )


def test_skewed_key_is_aggregated_without_materializing_ten_billion_pairs(spark):
    count = 100_000
    base_time = F.lit("2026-03-01").cast("timestamp_ntz")

    def make_events(offset_seconds):
        timestamp = base_time + F.make_dt_interval(secs=F.col("id") + offset_seconds)
        return TimedEvents(
            spark.range(count).withColumns({"k": F.lit("stuck"), "t": timestamp}), "t"
        )

    means_df = mean_duration(
        make_events(0), make_events(count + 0.5), on="k", counted="id"
    )
    assert collect_rows(means_df) == [(count**3, count**2, count)]
