"""Full rebuild from landed files, run in resumable phases."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from bounceback.ingest.loading import get_declared_table, write_raw_tables
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBERS, MEMBER_ID, READMISSIONS, STAYS
from bounceback.plans import build, dashboard
from bounceback.quality.checks import CHECK_REPORT
from bounceback.quality.feeds import PUBLISHED_ROW_COUNTS, reconcile_counts
from bounceback.sources.landing import open_landing
from bounceback.sources.schemas import RAW_TABLES
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)

RECONCILIATION = "audit.rowcount_reconciliation"


class PhaseFailed(Exception):
    """Raised when a strict rebuild finds a row count mismatch or failed check. See the audit tables for details."""


@dataclass(frozen=True)
class _Outcome:
    tables: Mapping[str, TableFiles]
    problems: int = 0


@dataclass(frozen=True)
class Rebuild:
    """The phases of a rebuild. Each phase reads only the landed files or tables published by earlier phases."""

    warehouse: Warehouse
    source: str
    expected: Mapping[str, int]
    loaded_at: datetime | None = None

    @property
    def snapshot_folder(self) -> str:
        return f"{self.warehouse.root}/snapshots"

    def _models(self) -> Models:
        return Models(self.warehouse.spark, self.warehouse.root)

    def load(self) -> _Outcome:
        landing = open_landing(self.warehouse.spark, self.source, RAW_TABLES)
        tables = [get_declared_table(name, self.loaded_at) for name in RAW_TABLES]
        return _Outcome(write_raw_tables(self.warehouse, landing, tables))

    def reconcile(self) -> _Outcome:
        counts_df = reconcile_counts(
            InputTables(self.warehouse.spark, self.warehouse.root), self.expected
        )
        files = self.warehouse.write(RECONCILIATION, counts_df)
        return _Outcome(
            {RECONCILIATION: files},
            self.warehouse.read(files).where("NOT matches").count(),
        )

    def build_marts(self) -> _Outcome:
        return _Outcome(build.write_marts(self._models(), self.warehouse))

    def check(self) -> _Outcome:
        mart_files = {
            name: self.warehouse.files(name) for name in (MEMBERS, STAYS, READMISSIONS)
        }
        checked_models = build.check_models(self._models(), self.warehouse, mart_files)
        files = self.warehouse.write(
            CHECK_REPORT, build.build_check_report(self.warehouse.spark, checked_models)
        )
        return _Outcome(
            {CHECK_REPORT: files}, sum(model.failed_checks for model in checked_models)
        )

    def export(self) -> _Outcome:
        dashboard.export(self.warehouse, self.snapshot_folder)
        return _Outcome({})

    def run(self, strict: bool, resume: bool) -> None:
        """Run the phases in order, publishing each phase's tables together with a progress checkpoint."""
        phases = (self.load, self.reconcile, self.build_marts, self.check, self.export)
        checkpoint = self.warehouse.note("rebuild", {"source": None})
        should_resume = (
            resume
            and checkpoint["source"] == self.source
            and checkpoint["finished_phases"] < len(phases)
        )
        for index in range(
            checkpoint["finished_phases"] if should_resume else 0, len(phases)
        ):
            phase = phases[index]
            result = phase()
            should_abort = strict and result.problems > 0
            progress = {
                "source": self.source,
                "finished_phases": index if should_abort else index + 1,
            }
            self.warehouse.publish(result.tables, {"rebuild": progress})
            if should_abort:
                raise PhaseFailed(
                    f"phase {phase.__name__} found {result.problems} problems"
                )
            log.info(
                "phase %s finished with %d problems", phase.__name__, result.problems
            )


def rebuild_from_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    resume: bool = True,
    expected: Mapping[str, int] = PUBLISHED_ROW_COUNTS,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Rebuild raw tables, marts, audits and snapshots from the landed files, and return the dashboard metrics.

    Row count mismatches and failed checks are recorded, but abort the run only if ``strict`` is set. An interrupted run
    resumes from its first unfinished phase; pass ``resume=False`` to start over, for example after fixing a file.
    """
    warehouse = Warehouse(spark, target)
    rebuild = Rebuild(warehouse, source, expected, loaded_at)
    rebuild.run(strict, resume)
    if target:
        build.register_models(InputTables(spark, warehouse.root), warehouse)
    return dashboard.headline_tiles(spark, rebuild.snapshot_folder).select(
        warehouse.table(MEMBERS).select(count(MEMBER_ID)).scalar().alias("members"),
        warehouse.table(STAYS).select(count("*")).scalar().alias("stays"),
        "*",
    )
