"""Run the load, star and report stages in order, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from martwright.plans.ingest.deliveries import load_files
from martwright.plans.publish.job import publish_reports
from martwright.plans.publish.targets import Target
from martwright.plans.star.build import build_star
from martwright.plans.star.stored import Star
from martwright.schema import RAW_TABLE
from martwright.sources.file_system import list_markers, set_marker
from martwright.sources.tables import TableStore
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "star", "reports")


@dataclass(frozen=True)
class Workflow:
    """Load CSVs from `delivery` into `landing`, build the star schema in `star_tables` and publish reports to `target`.

    Each stage reads only the previous stage's output and is safe to rerun. Marker files next to the raw table record
    when a stage starts and finishes.
    """

    delivery: str
    landing: Warehouse
    star_tables: TableStore
    target: Target
    crlf: bool = False

    def run(self, stage: str | None = None) -> list[str]:
        """Run the given stage, or resume from the first unfinished one, and return the names of the stages run.

        After a complete run, the next run restarts from the first stage and ingests any newly delivered files.
        """
        finished_count = self._finished_stages()
        if stage is None:
            stages_to_run = STAGES[finished_count % len(STAGES) :]
        elif stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        elif STAGES.index(stage) > finished_count:
            raise RuntimeError(
                f"stage {stage!r} cannot run before {STAGES[finished_count]!r} has finished"
            )
        else:
            stages_to_run = (stage,)

        stage_fns = {
            "load": lambda: load_files(self.delivery, self.landing, self.crlf),
            "star": lambda: build_star(self.landing.read(RAW_TABLE), self.star_tables),
            "reports": lambda: publish_reports(Star(self.star_tables), self.target),
        }
        for name in stages_to_run:
            self._record(name, "started")
            stage_fns[name]()
            self._record(name, "finished")
        return list(stages_to_run)

    def _finished_stages(self) -> int:
        """Count the leading stages that are up to date. Starting a stage invalidates it and all downstream stages."""
        events = self._events()
        if not events:
            return 0
        _, stage, event = events[-1].rsplit("-", 2)
        return STAGES.index(stage) + (event == "finished")

    def _record(self, stage: str, event: str) -> None:
        log.info("stage %s %s", stage, event)
        set_marker(
            self.landing.spark,
            f"{self.landing.root}/_stages/{len(self._events()):010d}-{stage}-{event}",
        )

    def _events(self) -> list[str]:
        return list_markers(self.landing.spark, f"{self.landing.root}/_stages")
