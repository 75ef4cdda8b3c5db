"""Weekly totals per expert, updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortsmith.functions.temporal import week_ending
from cohortsmith.metrics.kpi import KPI_KEYS
from cohortsmith.operators.aggregates import ratio_metric, union_feeds
from cohortsmith.sinks.keyed_table import KeyedTable
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.schemas import check_schema

_KEYS = (*KPI_KEYS, "week_end")


class WeeklyTotals:
    """A persisted aggregate table keyed by week, expert, metric, programme and site.

    `measure_type` is the SQL type of the `num` and `den` columns.
    """

    def __init__(self, spark: SparkSession, path: str, measure_type: str = "bigint"):
        schema = f"""
            week_end date, expert_id string, metric string, client string, site string,
            num {measure_type}, den {measure_type}, calc double, last_load date"""
        self._table = KeyedTable(
            spark, path, StructType.fromDDL(schema), _KEYS, "week_end"
        )

    def apply(self, facts: DataFrame, load_id: str) -> bool:
        """Merge one load of metric facts. A replayed `load_id` is a no-op and returns False.

        Earlier loads are not reprocessed. Only the stored totals for the affected weeks are
        read, and only the affected keys are upserted.
        """
        if self._table.has_applied(load_id):
            return False
        increments = materialize(_weekly_sums(check_schema(facts, "metric_facts")))
        existing = self._table.read_around(increments)
        combined = union_feeds(
            [increments.withColumn("touched", F.lit(True)), existing]
        )
        merged = ratio_metric(
            combined,
            _KEYS,
            "num",
            "den",
            also=[
                F.max("last_load").alias("last_load"),
                F.max("touched").alias("touched"),
            ],
        )
        return self._table.upsert(merged.filter("touched"), load_id)

    def read(self) -> DataFrame:
        return self._table.read()


def _weekly_sums(facts: DataFrame) -> DataFrame:
    dated_facts = facts.filter(F.col("metric_date").isNotNull())
    with_week_end = dated_facts.withColumn("week_end", week_ending("metric_date"))
    return ratio_metric(
        with_week_end, _KEYS, also=[F.max("load_date").alias("last_load")]
    ).drop("calc")
