"""Queries that read, enrich, validate and maintain the warehouse tables."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.analytics.baselines import pay_calendar
from cohortsmith.maintenance.history import CohortHistory
from cohortsmith.maintenance.ingest import ingest_events
from cohortsmith.maintenance.totals import WeeklyTotals
from cohortsmith.maintenance.validation import validate_facts
from cohortsmith.metrics import overrides
from cohortsmith.operators import joins
from cohortsmith.operators.aggregates import MEASURES, ratio_metric, union_feeds
from cohortsmith.operators.filters import scope_filter
from cohortsmith.queries.standard import (
    SLOWEST_QUARTILE,
    THIS_WEEK,
    resolve_output_folder,
)
from cohortsmith.scope import DateWindow, Scope
from cohortsmith.sinks.scratch import materialize, allocate_scratch_path
from cohortsmith.sinks.tables import write_catalog_table
from cohortsmith.sources.warehouse import CatalogTable, Warehouse
from cohortsmith.streaming.feeds import follow

PAY_PERIOD = DateWindow(date(2026, 1, 31), date(2026, 3, 20))


def table_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute this week's totals from catalog and file bindings of the same logical table.

    This reconciles a migration of the facts to a date-partitioned catalog table. The table
    is stored in a scratch folder and dropped from the catalog afterwards.
    """
    file_tables = Warehouse.from_folder(spark, data_dir)
    table_name = f"metric_facts_{uuid4().hex}"
    path = allocate_scratch_path(spark, "catalog")
    write_catalog_table(
        file_tables["metric_facts"], table_name, path, partition_by=["metric_date"]
    )
    try:
        bindings = {
            "table": file_tables.bind(metric_facts=CatalogTable(table_name)),
            "path": file_tables,
        }
        return materialize(
            union_feeds(
                _totals(binding, tables) for binding, tables in bindings.items()
            )
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by pay week, client and site. Facts outside the calendar get a null week."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    joined_df = joins.join_calendar(
        facts_df, pay_calendar(spark, PAY_PERIOD), "metric_date"
    )
    group_keys = ["week_end", "client", "metric", "site"]
    weekly_df = ratio_metric(
        joined_df, group_keys, also=[F.count("*").alias("row_count")]
    )
    return weekly_df.select(*group_keys, "row_count", *MEASURES)


def join_effective_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join call segments to the routing dimension as of their date, including open-ended periods."""
    tables = Warehouse.from_folder(spark, data_dir)
    joined_df = joins.join_effective_dated(
        tables["call_segments"],
        tables["routing_dim"],
        "routing_key",
        at="event_date",
        normalize=F.lower,
        open_ended=True,
    )
    return joined_df.select(
        *("reservation_id", "routing_key", "event_date", "segstart"),
        *("client", "business_unit", "subclient", "valid_from"),
    )


def resolve_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staff account action to an expert using staging, falling back to the roster."""
    tables = Warehouse.from_folder(spark, data_dir)
    resolved_df = overrides.resolve_entity(
        tables["override_actions"], tables["action_staging"], tables["roster"]
    )
    return resolved_df.select(
        *("interaction_id", "line_id", "action_date"),
        *("expert_id", "resolved_by", "client", "business_unit"),
    )


def event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the event feeds and return the union of accepted and quarantined events."""
    event_stream = follow(
        spark, "behaviour_events", f"{data_dir}/behaviour_events.parquet"
    )
    result = ingest_events(event_stream, resolve_output_folder(spark, output_dir))
    return union_feeds([result.accepted, result.quarantined.drop("payload")])


def metric_fact_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the facts into accepted and quarantined rows, and count validation results per load."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    return validate_facts(facts_df, resolve_output_folder(spark, output_dir)).summary()


def weekly_totals_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert three loads into the weekly totals, replaying the second to exercise idempotency."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    load_date = F.col("load_date")
    load_filters = {
        "first": load_date <= THIS_WEEK.start,
        "second": (load_date > THIS_WEEK.start) & (load_date <= THIS_WEEK.end),
        "third": load_date > THIS_WEEK.end,
    }
    totals = WeeklyTotals(
        spark, f"{resolve_output_folder(spark, output_dir)}/weekly_totals"
    )
    for load_id in ("first", "second", "second", "third"):
        totals.apply(facts_df.filter(load_filters[load_id]), load_id)
    return totals.read()


def cohort_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the slowest quartile, restate it with late-arriving facts and return its history."""
    tables = Warehouse.from_folder(spark, data_dir)
    history = CohortHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/cohort_history"
    )
    history.publish(SLOWEST_QUARTILE, tables, "first-version")
    history.restate(SLOWEST_QUARTILE, tables, "restatement")
    return history.read()


def _totals(binding: str, tables: Warehouse) -> DataFrame:
    facts_df = scope_filter(tables["metric_facts"], Scope(THIS_WEEK), "metric_date")
    group_keys = ["client", F.lower("metric").alias("metric")]
    totals_df = ratio_metric(
        facts_df, group_keys, also=[F.count("*").alias("row_count")]
    )
    binding_column = F.lit(binding).alias("binding")
    return totals_df.select(
        binding_column, "client", "metric", "row_count", "num", "den"
    )
