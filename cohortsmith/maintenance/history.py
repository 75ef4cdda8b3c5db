"""History of published cohorts, with restatements for late-arriving facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortsmith.functions.columns import is_true
from cohortsmith.metrics.kpi import KPI_KEYS
from cohortsmith.operators.aggregates import ratio_metric
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.operators.windows import WINDOW, bind_scopes
from cohortsmith.plans.rolling import RollingCohort
from cohortsmith.sinks.keyed_table import KeyedTable
from cohortsmith.sources.warehouse import Warehouse

_KEYS = (*KPI_KEYS, "window_end")
_SCHEMA = """
    window_end date, client string, expert_id string, metric string, site string, status string,
    first_calc double, first_percentile double, calc double, percentile double"""


class CohortHistory:
    """Tracks rolling cohort membership as first published and as restated from the latest facts.

    `status` is "kept" for a row in both versions, "added" for one only in the latest and
    "withdrawn" for one only in the first. Writes are idempotent: reusing a change id is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, StructType.fromDDL(_SCHEMA), _KEYS, "window_end"
        )

    def publish(
        self,
        cohort: RollingCohort,
        warehouse: Warehouse,
        change_id: str,
        grace_days: int = 1,
    ) -> bool:
        """Publish new weeks using only facts loaded by `grace_days` after each week's end."""
        facts = bind_scopes(
            warehouse["metric_facts"], cohort.scopes, "metric_date", ["metric"]
        )
        on_time_facts = facts.filter(
            F.col("load_date") <= F.date_add("window_end", grace_days)
        )
        members = cohort.rank(ratio_metric(on_time_facts, [*KPI_KEYS, *WINDOW])).filter(
            "selected"
        )
        initial_cols = {
            "first_calc": F.col("calc"),
            "first_percentile": F.col("percentile"),
        }
        published = members.withColumns({"status": F.lit("kept"), **initial_cols})
        return self._table.upsert(published, change_id)

    def restate(
        self, cohort: RollingCohort, warehouse: Warehouse, change_id: str
    ) -> bool:
        """Recompute the cohort's weeks from all facts and upsert them. Other weeks are unchanged.

        Only changed rows are written. An "added" row that no longer qualifies is deleted.
        """
        members = cohort.ranked(warehouse).filter("selected")
        latest_df = members.select(
            *_KEYS, F.struct("calc", "percentile").alias("latest")
        )
        existing_df = self._table.read(cohort.window_ends)
        latest = F.col("latest")
        was_published = F.col("first_percentile").isNotNull()
        is_unchanged = is_true(latest == F.struct("calc", "percentile")) | (
            latest.isNull() & F.col("percentile").isNull()
        )
        status = (
            F.when(~was_published, "added")
            .when(latest.isNull(), "withdrawn")
            .otherwise("kept")
        )
        changes = (
            null_safe_join(existing_df, latest_df, _KEYS, "outer")
            .filter(~is_unchanged)
            .withColumns(
                {
                    "status": status,
                    "calc": latest["calc"],
                    "percentile": latest["percentile"],
                }
            )
        )
        return self._table.upsert(
            changes, change_id, keep=was_published | latest.isNotNull()
        )

    def read(self) -> DataFrame:
        return self._table.read()
