"""Shared date windows, programmes and selection rules for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.metrics.kpi import (
    KPI_KEYS,
    PEER_GROUP,
    kpi_by_window,
    prepare_ranking_rows,
)
from cohortsmith.operators.aggregates import MEASURES
from cohortsmith.operators.ranking import percentile_rank
from cohortsmith.operators.selection import Selection
from cohortsmith.operators.windows import WINDOW
from cohortsmith.plans.rolling import RollingCohort, weekly_run_dates, build_weeks
from cohortsmith.scope import DateWindow, Scope
from cohortsmith.sinks.scratch import allocate_scratch_path
from cohortsmith.sources.warehouse import Warehouse

RUN_DATE = date(2026, 3, 12)
THIS_WEEK = DateWindow.for_run(RUN_DATE)
NEXT_FORTNIGHT = DateWindow(date(2026, 3, 14), date(2026, 3, 27))
DATE_PARAMS = {"date_start": THIS_WEEK.start, "date_end": THIS_WEEK.end}

# The daily metrics, recording system and routing codes identify the same business differently.
PROGRAMME = "SUP-Quelvo"
SUPPORT = {"client": "Quelvo", "business_unit": "Support"}
MOBILITY = {"client": "Quelvo", "business_unit": "Mobility"}
SUPPORT_CODES = {"client": "Q", "business_unit": "S"}

TOP_QUARTILE = Selection("percentile", 0.75, "lower_is_good", "worst")
SLOWEST_QUARTILE = RollingCohort(
    "slowest quarter",
    "resolution time",
    TOP_QUARTILE,
    build_weeks(weekly_run_dates("2026-02-12", 7)),
)

KPI_COLUMNS = (*KPI_KEYS, *MEASURES)


def build_programme_scope(metric: str) -> Scope:
    """Build this week's scope for `metric` in the standard programme."""
    return Scope(THIS_WEEK, PROGRAMME, metric=metric)


def get_eligible_rows(
    tables: Warehouse, metrics: Sequence[str | None] = (None,)
) -> DataFrame:
    """Return this week's rankable rows across all programmes for `metrics` (default: all)."""
    scopes = [Scope(THIS_WEEK, metric=metric) for metric in metrics]
    return prepare_ranking_rows(kpi_by_window(tables, scopes).drop(*WINDOW))


def get_ranked_rows(
    tables: Warehouse, metrics: Sequence[str | None] = (None,)
) -> DataFrame:
    """Return the rows from `get_eligible_rows` with percentile ranks per programme and metric."""
    return percentile_rank(get_eligible_rows(tables, metrics), by=PEER_GROUP)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch folder if none is given."""
    return output_dir or allocate_scratch_path(spark, "output")
