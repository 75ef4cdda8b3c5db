"""Publish staged job outputs and record progress so an interrupted run can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

from cohortsmith.plans.report import JOB_FAILURES, JobReport, StageCounts
from cohortsmith.sinks.ledger import RunLedger
from cohortsmith.sinks.outputs import OutputFolder, StagedOutput, output_name

logger = logging.getLogger(__name__)

OnPublished = Callable[[int, str], None]


@dataclass(frozen=True)
class StagedJob:
    """A job whose cohort has been written to staging but not yet published."""

    job_no: int
    name: str
    cohort_id: str
    staged: StagedOutput
    counts: StageCounts


class Publisher:
    """Publishes outputs for one run attempt. `receipts` records jobs earlier attempts completed."""

    def __init__(
        self,
        folder: OutputFolder,
        run_date: date,
        run_id: str | None,
        on_placed: OnPublished | None,
    ):
        self._ledger = RunLedger(folder, run_id or uuid4().hex)
        self._run_date = run_date
        self._on_placed = on_placed
        self.receipts = self._ledger.finished()
        logger.info("the id for resuming this run is %s", self._ledger.run_id)

    def earlier_report(self, job_no: int, name: str) -> JobReport:
        receipt = self.receipts[job_no]
        return JobReport.success(
            job_no, name, StageCounts(**receipt["counts"]), receipt["name"]
        )

    def publish(self, jobs: Sequence[StagedJob]) -> list[JobReport]:
        """Publish each job under its next available version. Failures are isolated per job."""
        names = {
            job.job_no: output_name(job.name, job.cohort_id, self._run_date)
            for job in jobs
        }
        versions = self._ledger.reserve(names)
        return [self._place(job, versions[job.job_no]) for job in jobs]

    def record(self, reports: Sequence[JobReport]) -> None:
        """Write this attempt's job reports alongside the outputs."""
        self._ledger.record_summary([asdict(report) for report in reports])

    def _place(self, job: StagedJob, version: str) -> JobReport:
        try:
            self._ledger.folder.place(job.staged, version)
            if self._on_placed:
                self._on_placed(job.job_no, version)
            self._ledger.finish(job.job_no, job.staged, version, asdict(job.counts))
        except JOB_FAILURES as error:
            return JobReport.failure(job.job_no, job.name, error)
        return JobReport.success(job.job_no, job.name, job.counts, version)
