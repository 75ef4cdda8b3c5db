"""Backfill a weekly cohort over overlapping windows with a single scan of the fact table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError
from cohortsmith.metrics.kpi import (
    KPI_KEYS,
    NO_TRAINING_SITES,
    DEFAULT_DENOMINATOR_LIMIT,
    kpi_by_window,
    prepare_ranking_rows,
)
from cohortsmith.operators.aggregates import MEASURES
from cohortsmith.operators.filters import Eligibility
from cohortsmith.operators.ranking import percentile_rank
from cohortsmith.operators.selection import Selection, cohort_order
from cohortsmith.operators.windows import WINDOW
from cohortsmith.scope import WEEK, DateWindow, Scope, as_date
from cohortsmith.sinks.outputs import OutputFolder, check_format, output_name
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame
from cohortsmith.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Week:
    """The run date, measurement window and cohort id of a weekly run."""

    run_date: date
    cohort_id: int

    @property
    def window(self) -> DateWindow:
        return DateWindow.for_run(self.run_date)


def build_weeks(
    run_dates: Iterable[date | str], first_cohort_id: int = 1
) -> list[Week]:
    """Return one `Week` per run date, sorted by date, with consecutive cohort ids."""
    dates = sorted(map(as_date, run_dates))
    weeks = [
        Week(day, cohort_id)
        for cohort_id, day in enumerate(dates, start=first_cohort_id)
    ]
    if not weeks or len({week.window for week in weeks}) < len(weeks):
        raise InvalidJobError(
            "a backfill needs at least one run date, and at most one per week"
        )
    return weeks


def weekly_run_dates(first_run: date | str, num_runs: int) -> list[date]:
    """Return `num_runs` dates at weekly intervals, starting at `first_run`."""
    return [as_date(first_run) + WEEK * offset for offset in range(num_runs)]


@dataclass(frozen=True)
class RollingCohort:
    """Weekly cohorts for one metric, ranked independently per week and programme."""

    name: str
    metric: str
    selection: Selection
    weeks: Sequence[Week]
    denominator_limit: int = DEFAULT_DENOMINATOR_LIMIT
    eligibility: Eligibility = NO_TRAINING_SITES

    @property
    def window_ends(self) -> list[date]:
        return [week.window.end for week in self.weeks]

    @property
    def scopes(self) -> list[Scope]:
        return [Scope(week.window, metric=self.metric) for week in self.weeks]

    def ranked(self, tables: Warehouse) -> DataFrame:
        """Return the eligible rows of every window, with `percentile` and a `selected` flag."""
        return self.rank(kpi_by_window(tables, self.scopes))

    def rank(self, metric_df: DataFrame) -> DataFrame:
        """Apply the same ranking as `ranked` to precomputed per-window metric rows."""
        eligible_df = prepare_ranking_rows(
            metric_df, self.denominator_limit, self.eligibility
        )
        measured_df = eligible_df.filter(self.selection.is_measured())
        ranked_df = percentile_rank(measured_df, by=["window_end", "client"])
        return ranked_df.withColumn("selected", self.selection.is_selected())

    def members(self, tables: Warehouse) -> DataFrame:
        """Return the selected rows of every window, with each week's `cohort` id."""
        ids = [(week.window.end, str(week.cohort_id)) for week in self.weeks]
        cohort_ids_df = create_parameter_frame(
            tables.spark, ids, "window_end date, cohort string"
        )
        selected_df = (
            self.ranked(tables).filter("selected").join(cohort_ids_df, "window_end")
        )
        return selected_df.select("cohort", *WINDOW, *KPI_KEYS, *MEASURES, "percentile")

    def publish(
        self, tables: Warehouse, output_dir: str, format: str = "parquet"
    ) -> DataFrame:
        """Write each week's cohort to a separate dated output and return all `members`."""
        check_format(format)
        folder = OutputFolder(tables.spark, output_dir)
        members_df = materialize(self.members(tables))
        staged = folder.stage_each(
            members_df,
            F.col("cohort").cast("int"),
            [week.cohort_id for week in self.weeks],
            cohort_order(self.selection.sort_value(), KPI_KEYS),
            members_df.columns,
            format,
        )
        names = (
            output_name(self.name, str(week.cohort_id), week.run_date)
            for week in self.weeks
        )
        for staged_output, version in zip(staged.values(), folder.free_versions(names)):
            folder.place(staged_output, version)
            folder.seal(staged_output, version)
        return members_df
