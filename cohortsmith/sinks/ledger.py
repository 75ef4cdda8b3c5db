"""Persistent tracking of completed jobs, so that an interrupted run can be resumed."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import quote
from uuid import uuid4

from cohortsmith.sinks.outputs import OutputFolder, StagedOutput, read_json_metadata


class RunLedger:
    """Tracks one run's outputs across its attempts.

    Each attempt first reserves its output names. A job is complete once its output has a receipt
    with this run's ID. A single write therefore commits the output and records job completion,
    so a crash cannot leave the two inconsistent.
    """

    def __init__(self, folder: OutputFolder, run_id: str):
        self.folder = folder
        self.run_id = run_id
        self._notes = folder.root / "_runs" / f"run-{quote(run_id, safe='')}"
        self._attempts = self._notes / "reserved"

    def reserve(self, names: Mapping[int, str]) -> dict[int, str]:
        """Reserve the next available version of each job's output name, in job number order."""
        job_nos = sorted(names)
        versions = dict(
            zip(job_nos, self.folder.free_versions(names[n] for n in job_nos))
        )
        (self._attempts / f"{uuid4().hex}.json").write_text(json.dumps(versions))
        return versions

    def finish(
        self, job_no: int, staged: StagedOutput, name: str, counts: Mapping[str, int]
    ) -> None:
        metadata = {
            "run_id": self.run_id,
            "job_no": job_no,
            "name": name,
            "counts": dict(counts),
        }
        self.folder.seal(staged, name, metadata)

    def record_summary(self, reports: Sequence[Mapping[str, Any]]) -> None:
        """Save an attempt's job reports, including those of failed jobs."""
        summary_dir = self._notes / "summaries"
        attempt_no = len(summary_dir.child_names()) + 1
        (summary_dir / f"attempt-{attempt_no}.json").write_text(
            json.dumps(reports, indent=1)
        )

    def finished(self) -> dict[int, dict[str, Any]]:
        """Return the receipts of jobs completed in earlier attempts, keyed by job number."""
        attempts = (
            read_json_metadata(self._attempts / name)
            for name in self._attempts.child_names()
        )
        reserved_names = {
            name for attempt in attempts if attempt for name in attempt.values()
        }
        receipts = filter(None, map(self.folder.receipt, reserved_names))
        return {r["job_no"]: r for r in receipts if r.get("run_id") == self.run_id}
