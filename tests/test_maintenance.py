from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortsmith import MissingColumnError, Selection
from cohortsmith.maintenance.history import CohortHistory
from cohortsmith.maintenance.totals import WeeklyTotals
from cohortsmith.maintenance.validation import validate_facts
from cohortsmith.plans.rolling import RollingCohort, build_weeks
from cohortsmith.session import use_default_settings
from tests.support import assert_rows_equal, fact, collect_rows

LATE_DATE = date(2026, 3, 20)


def test_totals_apply_reversals_and_ignore_duplicate_and_empty_loads(
    spark, warehouse, tmp_path
):
    def apply_load(load_id, *facts):
        load_df = warehouse(metric_facts=facts)["metric_facts"]
        return WeeklyTotals(spark, str(tmp_path)).apply(load_df, load_id)

    assert apply_load("first", fact("1", 50), fact(None, None), fact("2", 5))
    assert apply_load("second", fact("1", -20, -5, load_date=LATE_DATE), fact(None, 30))
    assert not apply_load("second", fact("1", -20, -5))
    assert apply_load("empty")
    assert_rows_equal(
        WeeklyTotals(spark, str(tmp_path))
        .read()
        .select("expert_id", "num", "den", "last_load"),
        [
            ("1", 30, 5, LATE_DATE),
            ("2", 5, 10, date(2026, 3, 5)),
            (None, 30, 20, date(2026, 3, 5)),
        ],
    )


def test_late_load_reads_only_affected_partitions(spark, warehouse, tmp_path):
    totals = WeeklyTotals(spark, str(tmp_path))
    weekly_facts = [fact("1", 5, metric_date=date(2026, 3, day)) for day in (5, 12, 19)]
    totals.apply(warehouse(metric_facts=weekly_facts)["metric_facts"], "first")
    (middle_week_file,) = tmp_path.glob("*/table_part=2026-03-13/*.parquet")
    original_bytes = middle_week_file.read_bytes()
    # Corrupt the middle week's partition so that any attempt to read it fails.
    middle_week_file.write_bytes(bytes(len(original_bytes)))
    totals.apply(warehouse(metric_facts=weekly_facts[::2])["metric_facts"], "late")
    middle_week_file.write_bytes(original_bytes)
    assert_rows_equal(totals.read().select("num"), [(10,), (5,), (10,)])


def test_history_reflects_each_restatement(spark, warehouse, tmp_path):
    slowest_cohort = RollingCohort(
        "slow", "pace", Selection(cut=1, side="best"), build_weeks(["2026-03-12"])
    )
    history = CohortHistory(spark, str(tmp_path))
    facts = [fact(None, 90), fact("2", 50), fact("2", 500, load_date=LATE_DATE)]

    def restate_and_read(change_id, facts):
        history.restate(slowest_cohort, warehouse(metric_facts=facts), change_id)
        return history.read().select("expert_id", "status", "first_calc", "calc")

    history.publish(slowest_cohort, warehouse(metric_facts=facts), "published")
    expected_rows = [(None, "withdrawn", 9.0, None), ("2", "added", None, 27.5)]
    assert_rows_equal(restate_and_read("late facts", facts), expected_rows)
    assert_rows_equal(restate_and_read("the same facts again", facts), expected_rows)
    assert_rows_equal(
        restate_and_read("late facts reversed", facts[:2]), [(None, "kept", 9.0, 9.0)]
    )


def test_validation_checks_columns_before_writing(warehouse, tmp_path):
    facts_df = warehouse(metric_facts=[fact("1", 5, -1), fact(None, None)])[
        "metric_facts"
    ]
    with pytest.raises(MissingColumnError):
        validate_facts(facts_df.drop("load_date"), str(tmp_path))
    assert not list(tmp_path.iterdir())
    validated = validate_facts(facts_df, str(tmp_path))
    assert collect_rows(validated.accepted, "verdict") == [("reversal",)]
    assert collect_rows(validated.quarantined, "verdict") == [("no_expert",)]


def test_summary_splits_highly_compressed_load_across_tasks(spark, tmp_path):
    default_cols = {
        name: F.lit(value) for name, value in fact("1", 5, load_date=LATE_DATE).items()
    }
    override_cols = {
        "expert_id": F.expr("CASE WHEN id >= 3000 THEN string(id DIV 1000 % 2000) END"),
        "numerator": F.col("id") % 1000,
    }
    facts_df = (
        spark.range(2_503_000).withColumns(default_cols | override_cols).drop("id")
    )
    validated = validate_facts(facts_df, str(tmp_path))
    partition_row_index = F.monotonically_increasing_id() % (1 << 33)
    site_col = F.when(partition_row_index < 1_500_000, F.col("site")).otherwise(
        F.raise_error("task too large")
    )
    guarded = replace(
        validated, accepted=validated.accepted.withColumn("site", site_col)
    )
    with use_default_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
        counts = collect_rows(guarded.summary())
    assert_rows_equal(
        counts,
        [(LATE_DATE, "ok", 2_500_000, 2_000_000), (LATE_DATE, "no_expert", 3000, 1000)],
    )
