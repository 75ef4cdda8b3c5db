"""Tests for job variants and cohort analyses, using synthetic facts and hand-computed results."""

import json
from datetime import date, timedelta
from math import sqrt

import pytest
from pyspark.sql import functions as F

from cohortsmith.analytics import coaching, fairness, movement
from cohortsmith.plans.batch import JobBatch
from cohortsmith.plans.job_table import iter_job_pages
from cohortsmith.queries import analysis, jobs, models
from cohortsmith.queries.warehouse import join_calendar
from tests.support import assert_rows_equal, fact, read_parquet_rows
from tests.tangled import write_tables
from tests.test_weekly import HIGH_SELECTION, make_job_spec
from tests.test_worked_calls import (
    DAY,
    NOON,
    make_checklist_hit,
    route,
    sale,
    segment,
    tag,
)

REPORTS_URL = "https://reports.example.invalid"

# Metric values for experts "1" to "5". Expert "5" is at a training site, and "4" at another site.
METRIC_VALUES = {
    "Resolution Time": [1000, 1999, 2000, 3000, 9000],
    "Cancellation Rate": [0.9, 0.9, 0.1, 0.0, 1.0],
    "Sales Rate": [0.5, 0.4, 0.0, 0.01, 0.0],
    "Sentiment": [10, 99, 99, 10, 10],
    "Callback Rate": [0.1, 0.2, 0.3, 0.9, 0.9],
    "Transfer Rate": [0.1, 0.2, 0.6, 0.5, 0.9],
}
SITES = ["Larkmere", "Larkmere", "Larkmere", "elsewhere", "TRN-1"]


@pytest.fixture(scope="module")
def team(spark, tmp_path_factory):
    """Write metric facts and call data. Expert n (1 to 4) has ten sales calls, each with 2n
    behaviours and a transfer time of 40n seconds. Their first call lasts 700n seconds.
    """
    rows_by_table = {
        "routing_dim": [route("k")],
        "metric_facts": [
            fact(
                str(n),
                round(value * 100),
                100,
                metric=metric,
                client="SUP-Quelvo",
                site=site,
            )
            for metric, values in METRIC_VALUES.items()
            for n, (value, site) in enumerate(zip(values, SITES), start=1)
        ],
    }
    behaviours = [
        "pitch",
        "devices",
        "rapport",
        "upcoming",
        "signup",
        "examples",
        "benefits",
        "price",
    ]
    transfer_fields = {
        "outdial_type": "client",
        "disposition": "transfer",
        "dialed_number": "1",
    }
    for n, call_index in (
        (n, call_index) for n in range(1, 5) for call_index in range(10)
    ):
        call_id = f"{n}-{call_index}"
        end_time = NOON + timedelta(seconds=700 * n * (call_index == 0))
        call_rows_by_table = {
            "call_segments": [segment(call_id, str(n), 60, segstop=end_time)],
            "call_tags": [
                tag(call_id, call_id, str(n), segstop=NOON + timedelta(seconds=40 * n))
            ],
            "call_transfers": [
                {
                    "reservation_id": call_id,
                    "event_date": DAY,
                    "outdial_segstart": NOON,
                    **transfer_fields,
                }
            ],
            "sales_funnel": [sale(call_id, 1, 0, 0)],
            "behaviour_events": [
                make_checklist_hit(call_id, name) for name in behaviours[: 2 * n]
            ],
        }
        for table, call_rows in call_rows_by_table.items():
            rows_by_table.setdefault(table, []).extend(call_rows)
    return write_tables(tmp_path_factory.mktemp("team"), rows_by_table)


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (jobs.job_threshold, ["calc"], [("4", 3000), ("3", 2000)]),
        (jobs.job_percentile, ["percentile"], [("1", 0.875), ("2", 0.875)]),
        (
            jobs.job_catch_all,
            ["percentile"],
            [("4", 1), ("3", 0.75), ("2", 0.5), ("1", 0.25)],
        ),
        (jobs.job_two_metrics, ["primary__calc", "calc"], [("1", 10, 0.9)]),
        (
            jobs.job_two_stage_exemplar,
            ["percentile", "recording_link"],
            [("2", 0.5, None)],
        ),
        (jobs.job_single_site, ["percentile", "reference_link"], [("3", 1, "3-0")]),
        (jobs.job_high_result_low_adherence, ["calc"], [("1", 0.2), ("2", 0.4)]),
        (jobs.job_low_result_low_adherence, ["primary__calc", "calc"], [("3", 0, 0.6)]),
        (jobs.job_adherence, ["num", "den"], [("1", 20, 100)]),
        (
            jobs.job_transfer_exemplar,
            ["calc", "recording_link"],
            [("4", 160, "4-0"), ("3", 120, "3-0")],
        ),
        (jobs.template_job, ["callback__cohort_rate", "example_rank"], [("4", 0.6, 1)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_variants_publish_sorted_cohort_members(
    spark, team, tmp_path, query, columns, expected
):
    query(spark, team, str(tmp_path))
    (receipt_path,) = tmp_path.glob("*/_receipt.json")
    assert read_parquet_rows(receipt_path.parent, "expert_id", *columns) == expected
    assert json.loads(receipt_path.read_text())["counts"]["rows_out"] == len(expected)


def test_trace_reports_deciding_stage_for_each_row(warehouse):
    facts = [
        fact("1", 9, -1),
        fact("2", 90, site="TRN"),
        fact("3", 9, 0),
        fact("4", 19),
    ]
    facts += [
        fact("5", 20),
        fact("6", 20),
        fact("5", 19, metric="b"),
        fact("6", 20, metric="b"),
    ]
    comparison = {"kind": "metric", "metric": "b", "selection": HIGH_SELECTION}
    spec = make_job_spec(
        1, denominator_limit=0, site_exclude=["trn"], comparison=comparison
    )
    tables = warehouse(metric_facts=facts, job_specs=[spec])
    ((table_jobs, _),) = iter_job_pages(tables["job_specs"])
    expected_verdicts = [
        "below_denominator_limit",
        "site_excluded",
        "not_measured",
        "missed_cut",
    ]
    expected_verdicts += ["failed_comparison", "selected"]
    trace_df = JobBatch(table_jobs, tables).trace()
    assert_rows_equal(
        trace_df.select("expert_id", "verdict"), zip("123456", expected_verdicts)
    )


def test_cohort_churn_and_streaks(frame):
    week_end_dates = [date(2026, 2, 13) + timedelta(weeks=week) for week in range(7)]
    weeks_by_expert = {"1": [0, 1, 2, 4, 5, 6], "2": [1, 2, 2], None: [0, 1, 2]}
    members_df = frame(
        "client string, expert_id string, window_end date, percentile double",
        *(
            ("P", expert, week_end_dates[week], week / 10)
            for expert in weeks_by_expert
            for week in weeks_by_expert[expert]
        ),
    )
    assert_rows_equal(
        movement.cohort_churn(members_df, week_end_dates[1:5]).drop("client"),
        [
            (week_end_dates[1], 1, 1, 0),
            (week_end_dates[2], 0, 2, 0),
            (week_end_dates[3], 0, 0, 2),
            (week_end_dates[4], 1, 0, 0),
        ],
    )
    assert_rows_equal(
        movement.cohort_streaks(members_df, latest_week=week_end_dates[6]).drop(
            "client"
        ),
        [
            ("1", week_end_dates[0], week_end_dates[2], 3, 0.2, False),
            ("1", week_end_dates[4], week_end_dates[6], 3, 0.6, True),
        ],
    )


def test_site_representation_for_single_site_cohort(frame):
    """With two of four rows selected, a two-row site has expected count 1 and variance 1/3."""
    ranked_df = frame("client string, site string", *(("P", site) for site in "aabb"))
    sites_df = fairness.site_representation(
        ranked_df, selected=F.col("site") == "a", by=["client"]
    )
    assert_rows_equal(
        sites_df, [("P", "a", 2, 2, 1.0, sqrt(3)), ("P", "b", 2, 0, 1.0, -sqrt(3))]
    )


def test_iterative_trim_detects_masked_outlier(spark, tmp_path):
    """In a group of only ten values, none can be over three standard deviations from the mean."""
    values_by_client = {"P": [0] * 20 + [100, -10_000], "small": [0] * 9 + [100]}
    facts = [
        fact(str(n), 10 * value, client=client)
        for client in values_by_client
        for n, value in enumerate(values_by_client[client])
    ]
    outliers_df = analysis.iterative_outlier_trim(
        spark, write_tables(tmp_path, {"metric_facts": facts})
    )
    assert_rows_equal(
        outliers_df.select("calc", "trim_round", "side"),
        [(-10_000.0, 1, "low"), (100.0, 2, "high")],
    )


def test_day_adjustment_reduces_error_by_75_percent_per_iteration(spark, tmp_path):
    """Expert levels start at 15 and 30, move to 16.25 and 27.5, and converge to 50/3 and 80/3."""
    observations = [("a", 1, 10), ("a", 2, 20), ("b", 2, 30)]
    facts = [
        fact(expert, value, 1, metric="Talk Time", metric_date=date(2026, 3, day))
        for expert, day, value in observations
    ]
    assert_rows_equal(
        analysis.day_adjusted_metric(
            spark, write_tables(tmp_path, {"metric_facts": facts})
        ),
        [
            ("P", "a", 2, 15.0, (50 - 5 / 4**9) / 3),
            ("P", "b", 1, 30.0, (80 + 10 / 4**9) / 3),
        ],
    )


def test_rate_shrinkage_is_weighted_by_prior_strength(spark, tmp_path):
    """The mean is 0.2 and the variance 0.0084, so the prior strength is 0.16 / 0.0084 - 1."""
    facts = [
        fact(expert, num, 100, metric="Sales Rate")
        for expert, num in [("a", 10), ("b", 30), ("c", 101)]
    ]
    facts += [fact(expert, 20, 100, metric="Callback Rate") for expert in "xy"]
    shrunk_df = models.shrunk_rates(
        spark, write_tables(tmp_path, {"metric_facts": facts})
    )
    assert_rows_equal(
        shrunk_df.select("expert_id", "prior_strength", "shrunk_rate"),
        [
            ("a", 379 / 21, 285.8 / 2479),
            ("b", 379 / 21, 705.8 / 2479),
            *((expert, 1000.0, 0.2) for expert in "xy"),
        ],
    )


def test_calendar_join_keeps_unmatched_facts_with_null_week(spark, tmp_path):
    metric_dates = [
        date(2026, 1, 30),
        date(2026, 1, 31),
        date(2026, 2, 6),
        date(2026, 3, 20),
        None,
    ]
    facts = [fact("1", 2**n, metric_date=day) for n, day in enumerate(metric_dates)]
    weekly_df = join_calendar(spark, write_tables(tmp_path, {"metric_facts": facts}))
    assert_rows_equal(
        weekly_df.select("week_end", "row_count", "num"),
        [(None, 2, 17), (date(2026, 2, 6), 2, 6), (date(2026, 3, 20), 1, 8)],
    )


def test_coaching_outcomes_use_sessions_within_14_days_after_window(frame, warehouse):
    bookings = [
        (1, "a", 14, "held", "Pace"),
        (2, "a", 3, "held", "Pace"),
        (2, "a", 3, "held", "Pace"),
        (2, "a", 1, "cancelled", "Pace"),
        (3, "b", 1, "held", None),
        (4, "c", 2, "HELD", "Pace"),
        *((5, "d", offset_days, "held", "Pace") for offset_days in (0, 15)),
    ]
    session_rows = [
        (session_id, expert, DAY + timedelta(offset_days), *rest)
        for session_id, expert, offset_days, *rest in bookings
    ]
    assignments_df = frame(
        "expert_id string, job_no long, coaching_override string, date_end date",
        *((expert, 1, "Pace", DAY) for expert in "abcd"),
    )
    outcomes_df = coaching.coaching_outcomes(
        assignments_df, warehouse(coaching_sessions=session_rows)["coaching_sessions"]
    )
    assert_rows_equal(
        outcomes_df.drop("job_no", "coaching_override"),
        [
            ("a", "coached", 2, 3),
            ("b", "other_topic", 0, None),
            ("c", "not_held", 0, None),
            ("d", "not_booked", 0, None),
        ],
    )
