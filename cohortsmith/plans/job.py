"""Configuration for a single cohort job. Execution is handled by `plans.runner`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from cohortsmith.errors import InvalidJobError
from cohortsmith.operators.filters import Eligibility
from cohortsmith.operators.selection import Labels, Selection

UNNAMED = "unnamed"

# Aliases for the same input: the minimum duration of an exemplar recording.
MIN_SECONDS_NAMES = ("min_seconds", "min_outdial_seconds")

Inputs = Mapping[str, Any]


@dataclass(frozen=True)
class Source:
    """A data source, defined by a registered `kind` or a `sql_template` file.

    `inputs` override the job's inputs, and `extra_params` override both. If both a template and
    a kind are set, the kind defines the required inputs and prepares them for the template.
    """

    kind: str | None = None
    inputs: Mapping[str, Any] = field(default_factory=dict)
    sql_template: str | None = None
    extra_params: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.kind and not self.sql_template:
            raise InvalidJobError("a source needs a kind or a SQL template")

    def parameters(
        self, job_inputs: Inputs, prepare: Callable[[Inputs], Inputs] = dict
    ) -> dict[str, Any]:
        """Merge and `prepare` the inputs, then apply `extra_params`, which bypass `prepare`."""
        inputs = {
            **_expand_input_aliases(job_inputs),
            **_expand_input_aliases(self.inputs),
        }
        return {**prepare(inputs), **_expand_input_aliases(self.extra_params)}

    def repeats(self, other: Source, job_inputs: Mapping[str, Any]) -> bool:
        """Return whether both sources resolve to the same query and parameters."""
        same_query = (self.kind, self.sql_template) == (other.kind, other.sql_template)
        return same_query and self.parameters(job_inputs) == other.parameters(
            job_inputs
        )


@dataclass(frozen=True)
class Comparison:
    """A secondary metric joined to the cohort. Also flags members if `selection` is set."""

    name: str
    source: Source
    selection: Selection | None = None
    on: Sequence[str] | None = None
    how: str = "left"


@dataclass(frozen=True)
class Enrichment:
    """A lookup joined to the final cohort, such as an exemplar recording."""

    name: str
    source: Source
    map_columns: Mapping[str, str] = field(default_factory=dict)
    on: Sequence[str] | None = None
    how: str = "left"


@dataclass(frozen=True)
class Job:
    """A cohort job definition. Stages run in field order.

    `keep_flagged` and `promote` each name a comparison: `keep_flagged` filters to the members it
    flags, and `promote` reports its metrics as the primary ones. `key` is the default join key.
    """

    source: Source
    inputs: Mapping[str, Any] = field(default_factory=dict)
    denominator_limit: float | None = None
    eligibility: Eligibility = Eligibility()
    selection: Selection = Selection()
    labels: Labels = Labels()
    comparisons: Sequence[Comparison] = ()
    keep_flagged: str | None = None
    promote: str | None = None
    keep_original: bool = True
    enrichments: Sequence[Enrichment] = ()
    name: str = UNNAMED
    key: str = "expert_id"

    @property
    def sources(self) -> list[Source]:
        return [
            self.source,
            *(step.source for step in (*self.comparisons, *self.enrichments)),
        ]


def _expand_input_aliases(inputs: Inputs) -> Inputs:
    """Populate both minimum-duration aliases so an override applies whichever one it uses."""
    provided = {
        name: inputs[name] for name in MIN_SECONDS_NAMES if inputs.get(name) is not None
    }
    other_inputs = {
        name: value for name, value in inputs.items() if name not in MIN_SECONDS_NAMES
    }
    if not provided:
        return other_inputs
    return (
        other_inputs
        | dict.fromkeys(MIN_SECONDS_NAMES, next(iter(provided.values())))
        | provided
    )
