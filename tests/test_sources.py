from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortsmith import (
    DateWindow,
    InvalidJobError,
    MissingColumnError,
    RemoteTable,
    SchemaError,
    Scope,
    Warehouse,
)
from cohortsmith.metrics import adherence, exemplars, kpi, overrides, transfers
from cohortsmith.sources.sql_template import sql_metric, template_metric
from tests.support import assert_rows_equal, fact, get_physical_plan, collect_rows

WEEK = DateWindow.for_run("2026-03-12")


@pytest.fixture(scope="module")
def tables(warehouse):
    out_of_window_fact = fact("1", 900, metric_date=date(2026, 1, 1))
    return warehouse(
        metric_facts=[fact("1", 5), fact("2", 7, client="O'Neil"), out_of_window_fact]
    )


def test_rejects_unbound_tables_and_schema_mismatches(tables):
    facts_df = tables["metric_facts"]
    with pytest.raises(InvalidJobError, match="no table is bound to 'calendar'"):
        tables["calendar"]
    with pytest.raises(MissingColumnError, match="site"):
        tables.bind(metric_facts=facts_df.drop("site"))["metric_facts"]
    with pytest.raises(SchemaError, match="metric_date is string"):
        tables.bind(metric_facts=facts_df.withColumn("metric_date", F.lit("x")))[
            "metric_facts"
        ]


def test_supports_decimal_measures(tables):
    decimal_facts_df = tables["metric_facts"].withColumn(
        "numerator", F.expr("numerator * 0.5")
    )
    result_df = kpi.kpi_metric(
        tables.bind(metric_facts=decimal_facts_df), Scope(WEEK, "P", metric="PACE")
    )
    assert collect_rows(result_df, "num", "calc") == [(2.5, 0.25)]


@pytest.mark.parametrize(
    "metric",
    [
        kpi.kpi_metric,
        adherence.behaviour_adherence,
        overrides.override_rate,
        transfers.transfer_duration,
        exemplars.longest_call,
        exemplars.longest_transfer,
    ],
)
def test_metrics_reject_incomplete_scope(tables, metric):
    with pytest.raises(InvalidJobError, match="missing required inputs"):
        metric(tables, Scope(WEEK, client="P"))
    with pytest.raises(InvalidJobError, match="not a date"):
        metric(tables, Scope(DateWindow(WEEK.start, None), "P", "Support", "pace"))


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_template_parameters_are_bound_as_literals(tables, tmp_path, encoding):
    path = tmp_path / "metric.sql"
    path.write_text(
        "SELECT expert_id FROM {metric_facts} WHERE client = :client", encoding
    )
    assert collect_rows(template_metric(tables, str(path), {"client": "O'Neil"})) == [
        ("2",)
    ]
    # Simulate a SQL injection attempt.
    assert (
        collect_rows(template_metric(tables, str(path), {"client": "x' OR '1' = '1"}))
        == []
    )


def test_sql_supports_literal_braces_list_parameters_and_untyped_nulls(tables):
    sql = """
        SELECT '{note}' AS note, NULL AS site FROM {metric_facts}
        WHERE expert_id RLIKE '^[0-9]{1,2}$' AND array_contains(:ids, expert_id)"""
    result_df = sql_metric(tables, sql, {"ids": ["2", "3"], "unused": None})
    assert result_df.dtypes == [("note", "string"), ("site", "string")]
    assert collect_rows(result_df) == [("{note}", None)]
    assert collect_rows(sql_metric(tables, "SELECT '{note}'", {})) == [("{note}",)]


@pytest.mark.parametrize("params", [{}, {"other": 1}])
def test_rejects_missing_parameter(tables, params):
    with pytest.raises(InvalidJobError, match="client"):
        sql_metric(
            tables, "SELECT * FROM {metric_facts} WHERE client = :client", params
        )


def test_rejects_missing_template(tables, tmp_path):
    with pytest.raises(InvalidJobError, match="no SQL template"):
        template_metric(tables, str(tmp_path / "absent.sql"), {})


def test_remote_table_uses_partitioned_reads_and_predicate_pushdown(
    spark, tables, tmp_path
):
    """Use Derby embedded in Spark's JVM, so no server or port is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:remote;create=true"
    column_types = ", ".join(f"{name} VARCHAR(20)" for name in kpi.KPI_KEYS)
    tables["metric_facts"].write.option("createTableColumnTypes", column_types).jdbc(
        url, "facts"
    )
    # Dummy password for testing.
    remote_table = RemoteTable(
        url, "facts", "metric_date", WEEK, 3, {"password": "made-up"}
    )
    remote_warehouse = Warehouse(spark, {"metric_facts": remote_table})

    result_df = kpi.kpi_metric(remote_warehouse, Scope(WEEK, "O'Neil", metric="pace"))
    assert_rows_equal(result_df, [("2", "Pace", "O'Neil", "s", 7, 10, 0.7)])
    for plan_fragment in (
        "numPartitions=3",
        "*EqualTo(client,O'Neil)",
        "*LessThanOrEqual(metric_date",
    ):
        assert plan_fragment in get_physical_plan(result_df)
    assert remote_warehouse["metric_facts"].count() == 3
    assert "made-up" not in repr(remote_table)
