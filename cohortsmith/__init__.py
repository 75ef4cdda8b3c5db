"""Build contact centre coaching cohorts from raw warehouse tables with Spark."""

from cohortsmith.errors import (
    CohortError,
    InvalidJobError,
    JobWarning,
    MissingColumnError,
    SchemaError,
)
from cohortsmith.operators.filters import Eligibility
from cohortsmith.operators.overlap import Overlap
from cohortsmith.operators.selection import Labels, Selection
from cohortsmith.plans.job import Comparison, Enrichment, Job, Source
from cohortsmith.plans.job_file import JobFile, run_job_file
from cohortsmith.plans.kinds import SourceKinds
from cohortsmith.plans.roll_forward import backfill_job
from cohortsmith.plans.runner import JobPlan, run_job
from cohortsmith.plans.weekly import preview_weekly, run_weekly
from cohortsmith.scope import DateWindow, Scope
from cohortsmith.session import build_session
from cohortsmith.sinks.outputs import OutputFolder
from cohortsmith.sinks.scratch import release_scratch
from cohortsmith.sources.warehouse import CatalogTable, Files, RemoteTable, Warehouse

__all__ = [
    "CatalogTable",
    "CohortError",
    "Comparison",
    "DateWindow",
    "Eligibility",
    "Enrichment",
    "Files",
    "InvalidJobError",
    "Job",
    "JobFile",
    "JobPlan",
    "JobWarning",
    "Labels",
    "MissingColumnError",
    "OutputFolder",
    "Overlap",
    "RemoteTable",
    "SchemaError",
    "Scope",
    "Selection",
    "Source",
    "SourceKinds",
    "Warehouse",
    "backfill_job",
    "build_session",
    "preview_weekly",
    "release_scratch",
    "run_job",
    "run_job_file",
    "run_weekly",
]
