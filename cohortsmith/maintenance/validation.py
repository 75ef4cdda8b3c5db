"""Validate a load of metric facts before it is used to evaluate experts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.columns import any_of
from cohortsmith.session import size_tasks_by_rows
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sinks.tables import write_table
from cohortsmith.sources.schemas import check_schema

# Verdicts for missing values, in order of precedence. These rows are quarantined.
_REQUIRED_COLUMNS_BY_VERDICT = {
    "no_expert": ("expert_id",),
    "no_scope": ("metric", "client", "metric_date"),
    "no_value": ("numerator", "denominator"),
}

# Nearly all facts are distinct, so a task that counts duplicates holds all its input rows.
_ROWS_PER_TASK = 800_000


@dataclass(frozen=True)
class ValidatedFacts:
    """The accepted and quarantined rows of a load. Both tables have a `verdict` column."""

    accepted: DataFrame
    quarantined: DataFrame

    def summary(self) -> DataFrame:
        """Return total and distinct row counts per load date and verdict.

        The counts are eagerly materialized to a scratch table. The number of tasks scales with
        the load, so task size stays constant.
        """
        facts = self.accepted.unionByName(self.quarantined)
        occurrences = facts.groupBy(*facts.columns).agg(F.count("*").alias("copies"))
        counts = occurrences.groupBy("load_date", "verdict").agg(
            F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )
        with size_tasks_by_rows(facts, _ROWS_PER_TASK):
            return materialize(counts)


def fact_verdict() -> Column:
    """Return a fact's first matching verdict. Negative and zero denominators are valid."""
    null_checks = [
        F.when(any_of(map(F.isnull, columns)), verdict)
        for verdict, columns in _REQUIRED_COLUMNS_BY_VERDICT.items()
    ]
    denominator = F.col("denominator")
    valid_verdict = (
        F.when(denominator < 0, "reversal")
        .when(denominator == 0, "empty")
        .otherwise("ok")
    )
    return F.coalesce(*null_checks, valid_verdict)


def validate_facts(facts: DataFrame, output_dir: str) -> ValidatedFacts:
    """Split `facts` into the new tables `accepted` and `quarantine`, without a shuffle."""
    classified = check_schema(facts, "metric_facts").withColumn(
        "verdict", fact_verdict()
    )
    required_columns = [
        name for columns in _REQUIRED_COLUMNS_BY_VERDICT.values() for name in columns
    ]
    is_invalid = any_of(map(F.isnull, required_columns))
    write = partial(write_table, group_rows=_ROWS_PER_TASK // 4)
    return ValidatedFacts(
        accepted=write(classified.filter(~is_invalid), f"{output_dir}/accepted"),
        quarantined=write(classified.filter(is_invalid), f"{output_dir}/quarantine"),
    )
