"""Compute any metric in the long-format fact table as a ratio of sums per expert and site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.aggregates import ratio_metric
from cohortsmith.operators.filters import (
    Eligibility,
    eligibility_filter,
    scope_filter,
    validity_filter,
)
from cohortsmith.operators.windows import WINDOW, bind_scopes
from cohortsmith.scope import Scope
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.warehouse import Warehouse

# The grain of a metric row. An expert has a row for each site and each spelling of the metric.
KPI_KEYS = ("expert_id", "metric", "client", "site")

# Rows are ranked within the same programme and metric, ignoring the case of the metric name.
PEER_GROUP = ("client", "metric_key")

# Default ranking criteria: at least ten measurements, and no training sites.
DEFAULT_DENOMINATOR_LIMIT = 10
NO_TRAINING_SITES = Eligibility(exclude=["trn"])


def kpi_metric(tables: Warehouse, scope: Scope) -> DataFrame:
    """Return `expert_id, metric, client, site, num, den, calc` for the scope's metric and programme."""
    scope = scope.requiring("metric", "client")
    return ratio_metric(
        scope_filter(tables["metric_facts"], scope, "metric_date"), KPI_KEYS
    )


def kpi_by_window(tables: Warehouse, scopes: Sequence[Scope]) -> DataFrame:
    facts = bind_scopes(
        tables["metric_facts"], scopes, "metric_date", ("client", "metric")
    )
    return ratio_metric(facts, [*KPI_KEYS, *WINDOW])


def prepare_ranking_rows(
    metric_rows: DataFrame,
    denominator_limit: int = DEFAULT_DENOMINATOR_LIMIT,
    eligibility: Eligibility = NO_TRAINING_SITES,
) -> DataFrame:
    """Filter to the metric rows eligible for ranking and add their peer group's `metric_key`.

    The result is materialized so that downstream actions do not rescan the facts.
    """
    non_null_rows = metric_rows.filter(
        F.col("client").isNotNull() & F.col("metric").isNotNull()
    )
    eligible_rows = eligibility_filter(
        validity_filter(non_null_rows, denominator_limit), eligibility
    )
    return materialize(eligible_rows.withColumn("metric_key", F.lower("metric")))
