"""Tests for the parameters and cohort that jobs pass to SQL templates."""

from dataclasses import replace
from datetime import date

import pytest

from cohortsmith import (
    Comparison,
    Enrichment,
    Job,
    JobPlan,
    Selection,
    Source,
    SourceKinds,
)
from cohortsmith.queries.standard import DATE_PARAMS, MOBILITY, SUPPORT, SUPPORT_CODES
from tests.support import assert_rows_equal, fact, collect_rows

RUN_PARAMS = {"run_date": date(2026, 3, 12), "run_id": "week 11"}
MEDIAN_SELECTION = {"outlier_limit": 0.5, "metric_direction": "lower_is_good"}
LOW_SELECTION = {"outlier_limit_target": "calc", "outlier_limit": 0.6}


def make_step_config(kind, inputs, **options):
    return {"query": {"query_type": kind}, "inputs_override": inputs, **options}


def make_comparison_config(name, kind, inputs, selection, **output_overrides):
    output_defaults = {
        "filter_to_comparison_outliers": name,
        "promote_comparison_metrics": name,
    }
    comparison = make_step_config(
        kind, inputs, name=name, selection=selection, join={"on": ["expert_id"]}
    )
    return {"comparisons": [comparison], "output": output_defaults | output_overrides}


def make_enrichment_config(kind, link_col="recording_link", **inputs):
    return {
        "enrichments": [
            make_step_config(
                kind, SUPPORT | inputs, map_columns={"recording_link": link_col}
            )
        ]
    }


def make_site_filter_config(op):
    return {
        "eligibility": {"filters": [{"column": "site", "op": op, "value": "Larkmere"}]}
    }


@pytest.fixture
def template(tmp_path):
    def write_template(sql):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.sql"
        path.write_text(sql)
        return str(path)

    return write_template


@pytest.mark.parametrize(
    ("kind", "name", "layers", "expected"),
    [
        ("metric", "metric", [{}, {}, {}], "pace"),
        ("metric", "metric", [{}, {"metric": "HOLD"}, {}], "hold"),
        ("metric", "metric", [{}, {"metric": "HOLD"}, {"metric": "As Is"}], "As Is"),
        (None, "metric", [{}, {}, {}], "Pace"),
    ],
)
def test_source_kind_normalizes_template_parameters(
    warehouse, template, kind, name, layers, expected
):
    job_inputs, source_inputs, extra_params = layers
    source = Source(
        kind, source_inputs, template(f"SELECT :{name} AS given"), extra_params
    )
    inputs = {**DATE_PARAMS, **SUPPORT, "metric": "Pace", **job_inputs}
    assert collect_rows(SourceKinds().open(source, inputs, warehouse())) == [
        (expected,)
    ]


def test_comparisons_use_selected_cohort_and_enrichments_use_filtered_cohort(
    warehouse, template
):
    facts = [
        fact("1", 10),
        fact("2", 20),
        fact("3", 30),
        fact("3", 30, site="t"),
        fact(None, 40),
    ]
    select_clause = "SELECT expert_id, (SELECT count(*) FROM {cohort}) AS size"
    comparison_source = Source(
        sql_template=template(
            select_clause + ", 1 AS den, int(expert_id) AS calc FROM {cohort}"
        )
    )
    job = Job(
        Source("metric"),
        {**DATE_PARAMS, "metric": "pace", "client": "P"},
        selection=Selection("calc", 2, "lower_is_good"),
        comparisons=[
            Comparison("id", comparison_source, Selection("calc", 3, "lower_is_good"))
        ],
        keep_flagged="id",
        enrichments=[
            Enrichment(
                "final", Source(sql_template=template(select_clause + " FROM {cohort}"))
            )
        ],
    )
    tables = warehouse(metric_facts=facts)
    cohort_df = JobPlan(job, tables).compute().cohort
    assert_rows_equal(
        cohort_df.select("expert_id", "id__size", "size"), [("3", 2, 1)] * 2
    )
    empty_df = JobPlan(replace(job, denominator_limit=99), tables).compute().cohort
    assert empty_df.isEmpty() and empty_df.dtypes == cohort_df.dtypes
