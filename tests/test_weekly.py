"""Tests for the weekly job table run: validation, publishing, failure handling and restarts."""

import json
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from cohortsmith import (
    Files,
    InvalidJobError,
    JobWarning,
    OutputFolder,
    preview_weekly,
    run_weekly,
)
from cohortsmith.cli import execute, parse_arguments
from cohortsmith.plans.job_table import iter_job_pages
from cohortsmith.plans.kinds import EXEMPLAR_KINDS, METRIC_KINDS
from cohortsmith.plans.report import StageCounts
from cohortsmith.queries import weekly, weekly_sql
from tests.support import assert_matches_sql, fact, collect_values, read_parquet_rows

RUN_PARAMS = {"run_date": date(2026, 3, 12)}
HIGH_SELECTION = {"basis": "calc", "cut": 2.0, "direction": "lower_is_good"}
FACTS = [fact(str(number), number * 10) for number in range(1, 5)]


def make_job_spec(job_no, **overrides):
    defaults = {"job_name": "pace", "kind": "metric", "metric": "pace", "client": "P"}
    dates = {"date_start": date(2026, 2, 27), "date_end": date(2026, 3, 13)}
    return {
        "job_no": job_no,
        **defaults,
        **dates,
        "cohort_id": "1",
        "selection": HIGH_SELECTION,
        **overrides,
    }


@pytest.fixture(scope="module")
def tables(warehouse):
    specs = [
        make_job_spec(1),
        make_job_spec(2, job_name="nobody", metric="misspelt"),
        make_job_spec(3, selection={"cut": 0.5}),
        make_job_spec(4, job_name="faulty", kind="poll"),
        make_job_spec(5),
    ]
    return warehouse(metric_facts=FACTS, job_specs=specs)


EXPECTED_OUTPUT_NAMES = [
    "pace_cohort_1_2026-03-12",
    "nobody_cohort_1_2026-03-12",
    "pace_cohort_1_2026-03-12_v2",
    None,
    "pace_cohort_1_2026-03-12_v3",
]


def test_invalid_jobs_are_reported_with_failure_reason(warehouse):
    override_job_fields = {"kind": "override", "business_unit": "M"}
    invalid_cases = [
        ({"kind": "Metric"}, "unknown kind 'Metric'"),
        ({"client": None, "date_end": None}, "client, date_end"),
        ({"kind": "transfer"}, "business_unit"),
        ({**override_job_fields, "site_exclude": [None]}, "no site"),
        ({**override_job_fields, "site_equals": ""}, "no site"),
        ({"selection": {"basis": "CALC", "side": "both"}}, "both"),
        ({"comparison": {"metric": "other"}}, "unknown kind None"),
        (
            {"comparison": {"kind": "metric", "selection": {"side": "top"}}},
            "unknown side",
        ),
        ({"exemplar": {"kind": "chat"}}, "unknown kind 'chat'"),
        ({"exemplar": {"kind": "call"}}, "business_unit"),
    ]
    specs = [
        make_job_spec(job_no, **overrides)
        for job_no, (overrides, _) in enumerate(invalid_cases)
    ]
    specs += [
        make_job_spec(20, **override_job_fields, site_exclude=[]),
        make_job_spec(21, comparison={"kind": "metric"}),
    ]
    with pytest.warns(JobWarning, match="re-reads the primary"):
        ((jobs, failures),) = iter_job_pages(warehouse(job_specs=specs)["job_specs"])
    assert [job.job_no for job in jobs] == [20, 21]
    for report, (_, reason) in zip(failures, invalid_cases, strict=True):
        assert reason in report.reason


def test_outputs_are_sorted_and_versioned_per_job_and_rerun(tables, tmp_path):
    reports = run_weekly(
        tables["job_specs"], tables, str(tmp_path), **RUN_PARAMS
    ).reports
    assert [report.output_name for report in reports] == EXPECTED_OUTPUT_NAMES
    assert reports[0].counts == StageCounts(4, 4, 4, 3)
    assert read_parquet_rows(tmp_path / EXPECTED_OUTPUT_NAMES[0], "calc") == [
        (4.0,),
        (3.0,),
        (2.0,),
    ]
    assert read_parquet_rows(tmp_path / EXPECTED_OUTPUT_NAMES[2], "calc") == [
        (1.0,),
        (2.0,),
    ]
    empty_df, populated_df = (
        tables.spark.read.parquet(str(tmp_path / name))
        for name in EXPECTED_OUTPUT_NAMES[1:3]
    )
    assert empty_df.isEmpty() and empty_df.dtypes == populated_df.dtypes
    (summary_path,) = tmp_path.glob("_runs/*/summaries/*.json")
    assert "unknown kind" in json.loads(summary_path.read_text())[3]["reason"]

    (rerun_report,) = run_weekly(
        tables["job_specs"], tables, str(tmp_path), only="nobody", **RUN_PARAMS
    ).reports
    assert rerun_report.output_name == f"{EXPECTED_OUTPUT_NAMES[1]}_v2"


@pytest.mark.parametrize(("stop_at", "unfinished"), [(1, [1, 2, 3, 5]), (3, [3, 5])])
def test_resumed_run_matches_uninterrupted_run(tables, tmp_path, stop_at, unfinished):
    def run(**options):
        specs_df = tables["job_specs"]
        return run_weekly(
            specs_df, tables, str(tmp_path), run_id="week/11", **RUN_PARAMS, **options
        )

    def simulate_crash(job_no, name):
        if job_no == stop_at:
            (tmp_path / name / "_receipt.json").write_text('{"run_id": "w/')
            raise SystemExit

    folder = OutputFolder(tables.spark, str(tmp_path))
    with pytest.raises(SystemExit):
        run(on_placed=simulate_crash)
    assert folder.names() == sorted(EXPECTED_OUTPUT_NAMES[: stop_at - 1])

    resumed_job_nos = []
    resumed = run(
        on_placed=lambda job_no, name: resumed_job_nos.append(job_no), format="csv"
    )
    assert [report.output_name for report in resumed.reports] == EXPECTED_OUTPUT_NAMES
    assert resumed_job_nos == unfinished
    assert sorted(collect_values(resumed.cohorts, "job_no")) == [1, 1, 1, 3, 3, 5, 5, 5]
    assert folder.names() == sorted(filter(None, EXPECTED_OUTPUT_NAMES))
    assert (
        len(list(tmp_path.glob(f"_incomplete/*/{EXPECTED_OUTPUT_NAMES[stop_at - 1]}")))
        == 1
    )
    assert run().reports == resumed.reports


def test_unreadable_table_fails_only_dependent_job(warehouse, tmp_path):
    specs = [make_job_spec(1, kind="override", business_unit="M"), make_job_spec(2)]
    tables = warehouse(metric_facts=FACTS, job_specs=specs).bind(
        roster=Files(f"{tmp_path}/gone")
    )
    failed, succeeded = run_weekly(
        tables["job_specs"], tables, str(tmp_path), **RUN_PARAMS
    ).reports
    assert failed.status == "failed" and "gone" in failed.reason
    assert succeeded.status == "success" and succeeded.counts.rows_out == 3


def test_runtime_failure_is_isolated_from_other_jobs_in_plan(warehouse, tmp_path):
    overflow_facts = [fact("1", 2**62, metric="huge")] * 2
    specs = [make_job_spec(1), make_job_spec(2, metric="huge"), make_job_spec(3)]
    tables = warehouse(metric_facts=FACTS + overflow_facts, job_specs=specs)
    result = run_weekly(
        tables["job_specs"], tables, str(tmp_path), jobs_per_plan=2, **RUN_PARAMS
    )
    assert [report.output_name for report in result.reports] == [
        EXPECTED_OUTPUT_NAMES[0],
        None,
        EXPECTED_OUTPUT_NAMES[2],
    ]
    assert "overflow" in result.reports[1].reason
    assert sorted(collect_values(result.cohorts, "job_no")) == [1, 1, 1, 3, 3, 3]


def test_job_table_spanning_multiple_plans_returns_all_results(warehouse):
    specs = [make_job_spec(job_no) for job_no in range(10_000, 0, -1)] + [
        make_job_spec(10_001, kind="poll")
    ]
    tables = warehouse(metric_facts=FACTS, job_specs=specs)
    result = preview_weekly(tables["job_specs"], tables)
    assert [report.job_no for report in result.reports] == list(range(1, 10_002))
    assert {report.counts for report in result.reports[:-1]} == {
        StageCounts(4, 4, 4, 3)
    }
    assert result.reports[-1].status == "failed" and result.cohorts.count() == 30_000


def test_duplicate_job_no_is_rejected_before_first_page(warehouse):
    with pytest.raises(InvalidJobError, match="job_no of its own"):
        next(
            iter_job_pages(
                warehouse(
                    job_specs=[make_job_spec(1), make_job_spec(9), make_job_spec(9)]
                )["job_specs"],
                size=1,
            )
        )


@pytest.fixture
def measured(monkeypatch):
    """Record the kind name and warehouse for each call to a built-in kind's ``measure``."""
    calls = []

    def record_call(name, measure, tables, *args):
        calls.append((name, tables))
        return measure(tables, *args)

    for registry in (METRIC_KINDS, EXEMPLAR_KINDS):
        for name, kind in registry.items():
            monkeypatch.setitem(
                registry,
                name,
                replace(kind, measure=partial(record_call, name, kind.measure)),
            )
    return calls


def test_corrupt_file_fails_dependent_jobs_without_rescan(
    warehouse, tmp_path, measured
):
    transfer_specs = [
        make_job_spec(n, kind="transfer", client=f"C{n}", business_unit="S")
        for n in range(2, 9)
    ]
    tables = warehouse(
        metric_facts=FACTS, job_specs=[make_job_spec(1), *transfer_specs]
    )
    # Deliberately corrupted for the test.
    (tmp_path / "part-0.parquet").write_text("not Parquet")
    corrupt_tables = {
        name: tables.spark.read.schema(tables[name].schema).parquet(str(tmp_path))
        for name in ("call_transfers", "call_tags")
    }
    reports = preview_weekly(tables["job_specs"], tables.bind(**corrupt_tables)).reports
    assert [report.status for report in reports] == ["success", *["failed"] * 7]
    assert sorted(name for name, _ in measured) == ["metric", "transfer"]


def test_exemplar_lookup_is_limited_to_final_cohort_members(warehouse, measured):
    comparison = {"kind": "metric", "metric": "other", "selection": HIGH_SELECTION}
    specs = [
        make_job_spec(1),
        make_job_spec(
            2, comparison=comparison, exemplar={"kind": "call", "business_unit": "S"}
        ),
    ]
    tags = [
        {"reservation_id": "R", "expert_id": str(expert_no)}
        for expert_no in range(1, 5)
    ]
    facts = [*FACTS, fact("3", 90, metric="other")]
    tables = warehouse(metric_facts=facts, call_tags=tags, job_specs=specs)
    preview_weekly(tables["job_specs"], tables)
    assert collect_values(dict(measured)["call"]["call_tags"], "expert_id") == ["3"]


def test_job_group_cancellation_aborts_run(spark, tables, tmp_path):
    sc = spark.sparkContext
    sc.setJobGroup("cancelled", "a run that an operator has stopped")
    sc._jsc.sc().cancelJobGroupAndFutureJobs("cancelled")
    try:
        with pytest.raises(Exception, match="cancelled"):
            run_weekly(tables["job_specs"], tables, str(tmp_path))
    finally:
        sc._jsc.clearJobGroup()
    assert not list(tmp_path.glob("_runs/*/summaries"))


def test_dry_run_reads_no_facts_and_unknown_job_name_is_rejected(tables, tmp_path):
    specs_df = tables["job_specs"]
    tables_without_facts = tables.bind(metric_facts=Files(f"{tmp_path}/gone"))
    reports = run_weekly(
        specs_df, tables_without_facts, str(tmp_path), dry_run=True
    ).reports
    assert [report.status for report in reports] == [
        *["validated"] * 3,
        "failed",
        "validated",
    ]
    assert not list(tmp_path.iterdir())
    with pytest.raises(InvalidJobError, match="no job is named 'Pace'"):
        run_weekly(specs_df, tables, str(tmp_path), only="Pace")


def test_realistic_job_table_matches_reference_sql(spark, medium_dir, tmp_path):
    cohorts_df = weekly.weekly_cohort_run(spark, medium_dir, str(tmp_path))
    assert assert_matches_sql(cohorts_df, medium_dir, weekly_sql.WEEKLY_COHORT_RUN) > 0
    folder = OutputFolder(spark, str(tmp_path))
    assert_matches_sql(
        folder.read(*folder.names()), medium_dir, weekly_sql.WEEKLY_COHORT_RUN
    )


def test_backfill_writes_separate_output_per_week(spark, small_dir, tmp_path):
    weekly.rolling_cohorts(spark, small_dir, str(tmp_path))
    folder = OutputFolder(spark, str(tmp_path))
    assert len(folder.names()) == 7
    assert set(
        collect_values(folder.read("slowest_quarter_cohort_2_2026-02-19"), "cohort")
    ) == {"2"}
    assert_matches_sql(
        folder.read(*folder.names()), small_dir, weekly_sql.ROLLING_COHORTS
    )


@pytest.mark.parametrize(
    ("options", "status", "printed"),
    [
        (
            ["--job", "Tovrik pace", "--format", "csv"],
            0,
            "Tovrik_pace_cohort_17_2026-03-12",
        ),
        (["--dry-run"], 1, "missing required inputs: date_end"),
        (["--job", "absent"], 2, "no job is named"),
    ],
)
def test_cli_exit_code_and_output(
    spark, small_dir, tmp_path, capsys, options, status, printed
):
    command = [
        "weekly",
        "--tables",
        small_dir,
        "--output",
        str(tmp_path),
        "--run-date=2026-03-12",
    ]
    assert execute(spark, parse_arguments([*command, *options])) == status
    assert printed in "".join(capsys.readouterr())
