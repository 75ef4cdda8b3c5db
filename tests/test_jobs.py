"""Tests for parsing, planning and running individual jobs and job files."""

import warnings
from dataclasses import replace
from datetime import date
from importlib import resources

import pytest
import yaml
from pyspark.sql import functions as F

from cohortsmith import (
    Comparison,
    Eligibility,
    Files,
    InvalidJobError,
    Job,
    JobFile,
    JobPlan,
    JobWarning,
    MissingColumnError,
    OutputFolder,
    Selection,
    Source,
    SourceKinds,
    Warehouse,
    run_job,
    run_job_file,
)
from cohortsmith.cli import execute, parse_arguments
from cohortsmith.functions.numeric import indicator
from cohortsmith.operators.aggregates import ratio_metric
from cohortsmith.plans.job_file import parse_job
from cohortsmith.plans.report import StageCounts
from cohortsmith.plans.roll_forward import roll_job
from cohortsmith.queries.jobs import SLOW_HANDOVER
from cohortsmith.queries.standard import SUPPORT
from tests.support import collect_rows, read_parquet_rows

RUN_DATE = date(2026, 3, 12)

PROMOTING_JOB = """
name: cancels
query: {query_type: primary}
inputs: {cohort_id: 4}
validity: {denominator_limit: 1}
eligibility: {site_exclude_contains: trn}
selection: {outlier_limit: 0.0, outlier_side: best}
comparisons:
  - name: cancel
    query: {query_type: cancels}
    inputs_override: []
    join: {on: [expert_id], how: left}
    flag: {outlier_limit_target: calc, outlier_limit: 0.5, metric_direction: lower_is_good}
output:
  filter_to_comparison_outliers: cancel
  promote_comparison_metrics: cancel
  keep_original_primary_metrics: false
"""


@pytest.fixture(scope="module")
def kinds(spark, frame):
    primary_df = frame(
        "expert_id bigint, site string, num bigint, den bigint, calc double",
        (1, "a", 10, 5, 0.1),
        (2, "b", 20, 5, 0.2),
        (3, "c", 30, 0, 0.3),
        (4, "d", 40, 100, 0.9),
        (5, "TRN", 50, 100, 0.7),
    )
    cancellations_df = frame(
        "expert_id bigint, den bigint, calc double",
        (1, 1, 0.2),
        (2, 1, 0.8),
        (4, 1, 0.6),
    )
    failing_expr = F.when(F.col("id") < 0, 0.0).otherwise(F.raise_error("unreadable"))
    failing_df = spark.range(2).select(
        F.col("id").alias("den"), failing_expr.alias("calc")
    )
    return (
        SourceKinds()
        .register("primary", lambda tables, inputs: primary_df)
        .register("cancels", lambda tables, inputs: cancellations_df)
        .register("broken", lambda tables, inputs: failing_df)
        .register(
            "bare",
            lambda tables, inputs: primary_df.drop(inputs["without"]),
            ["without"],
        )
    )


@pytest.fixture(scope="module")
def tables(warehouse):
    return warehouse()


@pytest.fixture
def promoting_job():
    return parse_job(yaml.safe_load(PROMOTING_JOB))


def test_output_is_ordered_by_primary_metric_after_promotion(
    promoting_job, tables, kinds, tmp_path
):
    result = run_job(promoting_job, tables, str(tmp_path), RUN_DATE, kinds=kinds)
    assert result.output_name == "cancels_cohort_4_2026-03-12"
    assert result.counts == StageCounts(5, 4, 3, 2)
    assert "primary__calc" not in result.cohort.columns
    output_path = tmp_path / result.output_name
    output_rows = read_parquet_rows(
        output_path, "expert_id", "calc", "percentile", "cohort"
    )
    assert output_rows == [(4, 0.6, 1.0, "4"), (2, 0.8, 2 / 3, "4")]


def test_empty_cohort_is_written_with_full_schema(
    promoting_job, tables, kinds, tmp_path
):
    plan = JobPlan(replace(promoting_job, denominator_limit=1000), tables, kinds)
    result = plan.run(str(tmp_path), RUN_DATE)
    assert result.counts == StageCounts(5, 0, 0, 0)
    output_df = tables.spark.read.parquet(str(tmp_path / result.output_name))
    assert (
        output_df.dtypes == result.cohort.dtypes and output_df.columns == plan.columns
    )
    assert "cancel__is_outlier" in output_df.columns


def test_empty_config_sections_use_defaults(tables, kinds):
    empty_sections = dict.fromkeys(
        ["inputs", "validity", "eligibility", "comparisons", "output"]
    )
    select_all = {
        "outlier_limit": 0.0,
        "outlier_side": "best",
        "metric_direction": None,
    }
    job = parse_job(
        {**empty_sections, "query": {"query_type": "primary"}, "selection": select_all}
    )
    cohort_df = JobPlan(job, tables, kinds).compute().cohort
    assert job.name == "unnamed"
    assert collect_rows(cohort_df, "expert_id", "cohort") == [
        (4, ""),
        (5, ""),
        (2, ""),
        (1, ""),
    ]


def test_ranking_supports_custom_tables_and_keys(spark, medium_dir):
    """Select the quartile of suppliers with the highest return rates."""

    def compute_return_rate(tables, inputs):
        line_items_df = tables["lineitem"].filter(
            "l_linestatus = 'F' AND year(l_shipdate) = 1998"
        )
        suppliers_df = tables["supplier"].join(
            tables["nation"], F.expr("s_nationkey = n_nationkey")
        )
        joined_df = line_items_df.join(suppliers_df, F.expr("l_suppkey = s_suppkey"))
        is_returned = indicator(F.col("l_returnflag") == "R")
        return ratio_metric(joined_df, ["s_suppkey", "n_name"], is_returned, F.lit(1))

    table_names = ("lineitem", "supplier", "nation")
    tables = Warehouse(
        spark, {name: Files(f"{medium_dir}/{name}.parquet") for name in table_names}
    )
    job = Job(
        Source("returns"),
        key="s_suppkey",
        denominator_limit=35,
        eligibility=Eligibility(exclude=["n_2"], site_col="n_name"),
        selection=Selection(cut=0.75, direction="lower_is_good"),
    )
    result = JobPlan(
        job, tables, SourceKinds().register("returns", compute_return_rate)
    ).compute()
    assert result.counts == StageCounts(100, 92, 77, 20)
    assert collect_rows(result.cohort, "s_suppkey", "num", "den", "calc")[0] == (
        75,
        20,
        42,
        0.476,
    )


def test_input_override_precedence():
    query = {"query_type": "x", "extra_params": {"d": "extra"}}
    comparison = {"query": query, "inputs_override": dict.fromkeys("cd", "override")}
    config = {
        "query": query,
        "inputs": dict.fromkeys("bcd", "job"),
        "comparisons": [comparison],
    }
    job = parse_job(config, default_inputs=dict.fromkeys("abcd", "default"))
    parameters = job.comparisons[0].source.parameters(job.inputs)
    assert parameters == {"a": "default", "b": "job", "c": "override", "d": "extra"}


def test_join_keys_are_preserved_when_yaml_parses_on_as_boolean():
    config = yaml.safe_load(PROMOTING_JOB.replace("[expert_id]", "[expert_id, site]"))
    assert parse_job(config).comparisons[0].on == ["expert_id", "site"]


def test_unknown_keys_and_self_comparisons_warn(tables, kinds):
    with pytest.warns(JobWarning, match="validity.denominator_limt"):
        parse_job(
            {"query": {"query_type": "primary"}, "validity": {"denominator_limt": 5}}
        )
    self_comparison_job = Job(
        Source("primary"), comparisons=[Comparison("x", Source("primary"))]
    )
    with pytest.warns(JobWarning, match="re-reads the primary"):
        JobPlan(self_comparison_job, tables, kinds)
    with warnings.catch_warnings(action="error", category=JobWarning):
        JobPlan(parse_job(yaml.safe_load(PROMOTING_JOB)), tables, kinds)


@pytest.mark.parametrize(
    ("job", "error", "message"),
    [
        (
            Job(Source("poll")),
            InvalidJobError,
            "unknown kind 'poll'.*adherence.*primary",
        ),
        (Job(Source("bare")), InvalidJobError, "missing required inputs: without"),
        (
            Job(Source("metric"), {"client": "P"}),
            InvalidJobError,
            "metric, date_start, date_end",
        ),
        (Job(Source("bare"), {"without": "den"}), MissingColumnError, "den"),
        (Job(Source("bare"), {"without": "calc"}), MissingColumnError, "calc"),
        (Job(Source("primary"), keep_flagged="x"), MissingColumnError, "x__is_outlier"),
        (Job(Source("primary"), promote="x"), MissingColumnError, "x__den"),
    ],
)
def test_rejects_invalid_jobs_at_planning_time(tables, kinds, job, error, message):
    with pytest.raises(error, match=message):
        JobPlan(job, tables, kinds)


def test_validating_built_in_sources_triggers_no_spark_jobs(spark, tables):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    plan = JobPlan(SLOW_HANDOVER, tables)
    assert scheduler.numTotalJobs() == initial_job_count
    assert {"site", "percentile", "recording_link"} < set(plan.columns)


def test_roll_job_advances_date_windows_and_cohort_id(promoting_job):
    job = roll_job(promoting_job, "2026-03-19", weeks_later=2)
    params = job.comparisons[0].source.parameters(job.inputs)
    assert (params["date_start"], params["date_end"]) == (
        date(2026, 3, 6),
        date(2026, 3, 20),
    )
    assert job.labels.cohort_id == "6"


def test_cli_rolls_job_file_forward(spark, small_dir, tmp_path):
    job_file = resources.files("cohortsmith.queries") / "example_jobs.yml"
    command = ["run", str(job_file), f"--tables={small_dir}", f"--output={tmp_path}"]
    options = ["--job=hotline share", "--run-date=2026-03-19", "--weeks-later=1"]
    assert execute(spark, parse_arguments([*command, *options])) == 0
    assert OutputFolder(spark, str(tmp_path)).names() == [
        "hotline_share_cohort_4_2026-03-19"
    ]


class TestJobFile:
    @pytest.fixture
    def job_file(self, spark, tmp_path):
        names = ["poll", "broken", "primary"]
        selection = {"outlier_limit_target": "calc"}
        jobs = [
            {"name": n, "query": {"query_type": n}, "selection": selection}
            for n in names
        ]
        (tmp_path / "jobs.yml").write_text(
            yaml.safe_dump({"jobs": [*jobs, "text"]}), "utf-8-sig"
        )
        return JobFile.load(spark, str(tmp_path / "jobs.yml"))

    def test_continues_after_job_failure(self, job_file, tables, kinds, tmp_path):
        reports = run_job_file(job_file, tables, run_date=RUN_DATE, kinds=kinds)
        assert [report.status for report in reports] == [
            "failed",
            "failed",
            "success",
            "failed",
        ]
        assert "unknown kind" in reports[0].reason and "unreadable" in reports[1].reason
        assert (tmp_path / "outputs" / "primary_cohort_2026-03-12").is_dir()

    def test_dry_run_does_not_read_or_write_data(
        self, job_file, tables, kinds, tmp_path
    ):
        (report,) = run_job_file(
            job_file, tables, only="broken", dry_run=True, kinds=kinds
        )
        assert report.status == "validated"
        assert not (tmp_path / "outputs").exists()

    def test_rejects_unknown_job_name(self, job_file, tables):
        with pytest.raises(InvalidJobError, match="no job is named 'pace'.*primary"):
            run_job_file(job_file, tables, only="pace")
