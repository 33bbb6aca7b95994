"""Batch pipeline from a raw export to a snapshot: quality gates, cleaning, features, warehouse and reports.

Each stage publishes to its own store under `runs/RUN_ID`, whose version pointer serves as the stage's
completion marker. A restarted run skips completed stages. The snapshot is a final pointer in the
parent store that references the tables of all stages, so publishing it copies no data.
"""

import logging
import re
import time
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from marketmill.cleaning.tables import cleaned_tables
from marketmill.errors import RunConflict
from marketmill.features.jobs import store_features
from marketmill.quality import rulebook
from marketmill.quality.gates import enforce_deferred_rules, run_quality_gate
from marketmill.reports.export import ReportData, export_reports
from marketmill.reports.population import ALL_ORDERS
from marketmill.session import run_concurrently
from marketmill.sources.exports import Source, ingest
from marketmill.sources.store import Parts, Store
from marketmill.sources.tables import Tables
from marketmill.warehouse.schemas import RELATIONAL_SOURCES
from marketmill.warehouse.star import refresh_star

log = logging.getLogger(__name__)

# Stages in execution order. Stages in the same group are independent and run concurrently.
STAGE_GROUPS = (
    ("raw",),
    ("raw_gate",),
    ("clean",),
    ("clean_gate",),
    ("analytical", "warehouse"),
    ("reports",),
)
STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)

_STARTED = "started.json"
_PUBLISHED = "published.json"


def new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


class SnapshotRun:
    """A resumable run in a snapshot store, pinned to the sources and settings it was first started with."""

    def __init__(
        self,
        snapshots: Store,
        source: Source | str,
        run_id: str,
        with_warehouse: bool = True,
    ):
        if not re.fullmatch(r"[^\W_][\w.-]*", run_id, re.ASCII):
            raise ValueError(f"A run id must be a plain folder name, not {run_id!r}")
        self.snapshots = snapshots
        self.run_id = run_id
        self.with_warehouse = with_warehouse
        self.source = source if isinstance(source, Source) else Source(source)
        self._folder = snapshots.child(f"runs/{run_id}").folder

    def run(self, stop_after: str | None = None) -> None:
        """Run the remaining stages and publish. On any error, the previous snapshot stays current.

        `stop_after` names the stage after which to pause, so a scheduler can run the stages individually.
        """
        if stop_after not in (None, *STAGES):
            raise ValueError(
                f"There is no stage {stop_after!r}; choose from {', '.join(STAGES)}"
            )
        started_at = self._start()
        for group in STAGE_GROUPS:
            run_concurrently(
                self.snapshots.spark,
                {stage: partial(self._run_stage, stage) for stage in group},
            )
            if stop_after in group:
                return
        self._publish(started_at)

    def store(self, stage: str) -> Store:
        """Return a stage's output store. The findings of a failed gate can be read from it."""
        return self.snapshots.child(f"runs/{self.run_id}/{stage}")

    def finished_stages(self) -> list[str]:
        return [stage for stage in STAGES if self._is_finished(stage)]

    def _is_finished(self, stage: str) -> bool:
        version = self.store(stage).current()
        return version.number > 0 and version.notes.get("passed", True)

    def _start(self) -> int:
        settings = {
            "with_warehouse": self.with_warehouse,
            "source_format": self.source.file_format,
        }
        if not self._folder.exists(_STARTED):
            self._folder.create_record(
                _STARTED, {"settings": settings, "started_at": time.time_ns()}
            )
        record = self._folder.read_record(_STARTED)
        if record["settings"] != settings:
            raise RunConflict(
                f"Run {self.run_id} was started with {record['settings']}. Use a new run id"
            )
        return record["started_at"]

    def _run_stage(self, stage: str) -> None:
        store = self.store(stage)
        if stage == "raw":
            # Never skipped: on restart, ingestion rejects sources that have changed.
            ingest(self.source, store)
        elif self._is_finished(stage) or (
            stage == "warehouse" and not self.with_warehouse
        ):
            return
        elif stage == "raw_gate":
            run_quality_gate(
                self._output("raw"),
                store,
                cleaned=False,
                for_later=rulebook.timestamp_format_rules(),
            ).enforce()
        elif stage == "clean":
            enforce_deferred_rules(self.store("raw_gate"))
            store.replace(cleaned_tables(self._output("raw")))
        elif stage == "clean_gate":
            run_quality_gate(
                self._output("clean"),
                store,
                cleaned=True,
                for_later=rulebook.EXTRA_CONSTRAINTS,
            ).enforce()
        elif stage == "analytical":
            store_features(self._output("clean"), store, gated=True)
        elif stage == "warehouse":
            enforce_deferred_rules(self.store("clean_gate"))
            refresh_star(self._output("clean"), store)
        else:
            export_reports(
                ReportData.of_steps(self._output("clean"), self._output("analytical")),
                ALL_ORDERS,
                store,
            )
        log.info("Run %s has finished stage %s", self.run_id, stage)

    def _output(self, stage: str) -> Tables:
        return self.store(stage).published()

    def _publish(self, started_at: int) -> None:
        if self._folder.exists(_PUBLISHED):
            return
        current = self.snapshots.current()
        if current.notes.get("started_at", 0) > started_at:
            raise RunConflict(
                f"Run {self.run_id} is older than run {current.notes['run_id']}, which is published"
            )
        if current.notes.get("run_id") != self.run_id:
            current = self.snapshots.publish(
                self._tables(),
                current,
                {"run_id": self.run_id, "started_at": started_at},
            )
        self._folder.create_record(_PUBLISHED, {"version": current.number})

    def _tables(self) -> Parts:
        """Return all stage tables, keyed by `stage/table`. Relational tables alias the constraint-checked clean tables."""
        tables = {
            f"{stage}/{name}": [
                replace(part, folder=f"runs/{self.run_id}/{stage}/{part.folder}")
                for part in parts
            ]
            for stage in STAGES
            for name, parts in self.store(stage).current().tables.items()
        }
        if self.with_warehouse:
            tables |= {
                f"relational/{name}": tables[f"clean/{source}"]
                for name, source in RELATIONAL_SOURCES.items()
            }
        return tables
