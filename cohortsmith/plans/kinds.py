"""Registry of the source kinds available to jobs, comparisons and enrichments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError
from cohortsmith.metrics import adherence, exemplars, kpi, overrides, transfers
from cohortsmith.operators.aggregates import MEASURES
from cohortsmith.operators.windows import in_scopes, is_window
from cohortsmith.plans.job import MIN_SECONDS_NAMES, Inputs, Job, Source
from cohortsmith.scope import Scope, require_inputs
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame, create_empty_like
from cohortsmith.sources.sql_template import template_metric
from cohortsmith.sources.warehouse import Warehouse

Kind = TypeVar("Kind")
SourceBuilder = Callable[[Warehouse, Inputs], DataFrame]

DATES = ("date_start", "date_end")


@dataclass(frozen=True)
class BuiltInSource:
    """A built-in source, computed for multiple scopes at once by `measure(warehouse, scopes)`.

    `dimensions` are the inputs that define its scope. `site` is "own" if its rows have a site,
    "blank" if jobs treat the site as unknown, and None if site rules are not supported.
    """

    measure: Callable[..., DataFrame]
    tables: tuple[str, ...]
    columns: tuple[str, ...]
    dimensions: tuple[str, ...] = ("client", "business_unit")
    site: str | None = None

    def scope(self, inputs: Inputs) -> Scope:
        return Scope.from_inputs(inputs, self.dimensions)

    def prepare(self, inputs: Inputs) -> Inputs:
        """Normalize the inputs for a SQL template of this kind by lowercasing the metric name."""
        if "metric" in self.dimensions and isinstance(inputs.get("metric"), str):
            return {**inputs, "metric": inputs["metric"].lower()}
        return inputs

    def rows(self, warehouse: Warehouse, inputs: Inputs) -> DataFrame:
        """Compute the source for a single job's inputs and select its `columns`."""
        return self.rows_for_all(warehouse, [inputs]).select(*self.columns)

    def no_rows(self, warehouse: Warehouse, inputs: Inputs) -> DataFrame:
        """Validate the inputs and table schemas, and return an empty DataFrame with `columns`."""
        self.scope(inputs)
        warehouse.check(self.tables)
        types = {"num": "bigint", "den": "bigint", "calc": "double"}
        schema = ", ".join(
            f"{name} {types.get(name, 'string')}" for name in self.columns
        )
        return create_parameter_frame(warehouse.spark, [], schema)

    def rows_for_all(
        self, warehouse: Warehouse, input_sets: Sequence[Inputs]
    ) -> DataFrame:
        """Compute the source for all `input_sets`. Use `narrow` to filter to one of them."""
        return self.measure(warehouse, [self.scope(inputs) for inputs in input_sets])

    def narrow(self, df: DataFrame, inputs: Inputs) -> DataFrame:
        scope = self.scope(inputs)
        scope_filter = is_window(scope.window) & in_scopes([scope], self.dimensions)
        return df.filter(scope_filter).select(*self.columns)


class BuiltInExemplar(BuiltInSource):
    """Each expert's longest recording, shared by all jobs whose minimum duration it meets."""

    def prepare(self, inputs: Inputs) -> Inputs:
        """Set the minimum duration under both aliases, using the default if it is missing."""
        return {**inputs, **dict.fromkeys(MIN_SECONDS_NAMES, min_seconds(inputs))}

    def rows_for_all(
        self, warehouse: Warehouse, input_sets: Sequence[Inputs]
    ) -> DataFrame:
        return self.measure(
            warehouse,
            list(map(self.scope, input_sets)),
            min(map(min_seconds, input_sets)),
        )

    def narrow(self, df: DataFrame, inputs: Inputs) -> DataFrame:
        return super().narrow(
            df.filter(F.col("length_sec") >= min_seconds(inputs)), inputs
        )


METRIC_KINDS = {
    "metric": BuiltInSource(
        kpi.kpi_by_window,
        tables=("metric_facts",),
        columns=(*kpi.KPI_KEYS, *MEASURES),
        dimensions=("metric", "client"),
        site="own",
    ),
    "adherence": BuiltInSource(
        adherence.adherence_by_window,
        tables=(
            "call_segments",
            "outbound_legs",
            "routing_dim",
            "call_tags",
            "sales_funnel",
            "behaviour_events",
        ),
        columns=(*adherence.ADHERENCE_KEYS, *MEASURES),
        site="blank",
    ),
    "override": BuiltInSource(
        overrides.override_rate_by_window,
        tables=("override_actions", "action_staging", "roster"),
        columns=(*overrides.OVERRIDE_KEYS, *MEASURES),
    ),
    "transfer": BuiltInSource(
        transfers.transfer_duration_by_window,
        tables=("call_transfers", "call_tags"),
        columns=(*transfers.TAG_KEYS, *MEASURES),
        site="blank",
    ),
}

EXEMPLAR_KINDS = {
    "call": BuiltInExemplar(
        exemplars.longest_call_by_window,
        tables=("call_segments", "call_tags"),
        columns=("expert_id", "recording_link"),
    ),
    "transfer": BuiltInExemplar(
        exemplars.longest_transfer_by_window,
        tables=("call_transfers", "call_tags"),
        columns=("expert_id", "recording_link"),
    ),
}


@dataclass(frozen=True)
class SourceKind:
    """A source's builder and required inputs. `stored` means materialized and cheap to re-read."""

    build: SourceBuilder
    required: tuple[str, ...] = ()
    built_in: BuiltInSource | None = None
    stored: bool = False


class SourceKinds:
    """Registry of built-in and user-defined source kinds.

    The metric kinds are `metric`, `adherence`, `override` and `transfer`. The exemplar kinds are
    `longest_call` and `longest_transfer`, which also accept a `min_seconds` input.
    """

    def __init__(self) -> None:
        exemplar_kinds = {
            f"longest_{name}": source for name, source in EXEMPLAR_KINDS.items()
        }
        self._kinds = {
            name: SourceKind(source.rows, (*source.dimensions, *DATES), source)
            for name, source in {**METRIC_KINDS, **exemplar_kinds}.items()
        }

    def register(
        self, name: str, build: SourceBuilder, required: Sequence[str] = ()
    ) -> SourceKinds:
        """Add or replace a kind. `build(warehouse, inputs)` runs only if all `required` are set."""
        self._kinds[name] = SourceKind(build, tuple(required))
        return self

    def __getitem__(self, name: str) -> SourceKind:
        return get_kind(self._kinds, name)

    def open(
        self, source: Source, job_inputs: Inputs, warehouse: Warehouse
    ) -> DataFrame:
        """Build a source's DataFrame. Raises on an unknown kind or a missing required input."""
        parameters = source.parameters(job_inputs)
        if source.kind:
            require_inputs(parameters, self[source.kind].required)
            if source.sql_template and self[source.kind].built_in:
                parameters = source.parameters(
                    job_inputs, self[source.kind].built_in.prepare
                )
        if source.sql_template:
            return template_metric(warehouse, source.sql_template, parameters)
        return self[source.kind].build(warehouse, parameters)

    def rehearse(
        self, source: Source, job_inputs: Inputs, warehouse: Warehouse
    ) -> DataFrame:
        """Validate a source as `open` does, and return an empty DataFrame with its columns."""
        built_in = self.built_in(source)
        if built_in:
            return built_in.no_rows(warehouse, source.parameters(job_inputs))
        return create_empty_like(self.open(source, job_inputs, warehouse))

    def built_in(self, source: Source) -> BuiltInSource | None:
        return None if source.sql_template else self[source.kind].built_in

    def is_stored(self, source: Source) -> bool:
        return not source.sql_template and self[source.kind].stored

    def sharing_scans(self, jobs: Iterable[Job], warehouse: Warehouse) -> SourceKinds:
        """Materialize each built-in kind that is used more than once by the validated `jobs`.

        Returns a registry that reads the materialized results and is valid only for these jobs.
        """
        inputs_by_kind = defaultdict(list)
        for job in jobs:
            for source in job.sources:
                if self.built_in(source) and not self.is_stored(source):
                    inputs_by_kind[source.kind].append(source.parameters(job.inputs))
        shared_kinds = SourceKinds()
        shared_kinds._kinds = dict(self._kinds)
        for name, input_sets in inputs_by_kind.items():
            if len(input_sets) > 1:
                shared_kinds._kinds[name] = _precompute_source(
                    self[name], warehouse, input_sets
                )
        return shared_kinds


def get_kind(kinds: Mapping[str, Kind], name: str | None) -> Kind:
    """Look up a kind by name, or raise `InvalidJobError` listing the known kinds."""
    if name not in kinds:
        raise InvalidJobError(
            f"unknown kind {name!r}; known kinds: {', '.join(sorted(kinds))}"
        )
    return kinds[name]


def min_seconds(inputs: Inputs) -> int:
    """Return the minimum duration of an exemplar recording, or the default if unset."""
    seconds = inputs.get("min_seconds")
    return exemplars.DEFAULT_MIN_SECONDS if seconds is None else seconds


def _precompute_source(
    kind: SourceKind, warehouse: Warehouse, input_sets: Sequence[Inputs]
) -> SourceKind:
    df = materialize(kind.built_in.rows_for_all(warehouse, input_sets))
    return replace(
        kind, build=lambda _, inputs: kind.built_in.narrow(df, inputs), stored=True
    )
