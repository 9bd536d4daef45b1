"""Progress log for load runs, used to resume an interrupted run."""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql.functions import isnull

from ticketmart.session import create_local_dataframe
from ticketmart.storage.tables import Table

STARTED, STAGED = "started", "staged"
IN_PROGRESS_STATUSES = (STARTED, STAGED)


@dataclass(frozen=True)
class YearLoad:
    """The load state of one year in a run.

    The status moves from ``started`` to ``staged`` once the rows are written to the ``staged_in`` folder,
    and ends as ``ok``, ``skipped`` or ``error``.
    """

    year: int
    status: str = STARTED
    attempt: int = 0
    reason: str | None = None
    rows_read: int = 0
    rows_dropped: int = 0
    rows_loaded: int = 0
    loaded_at: datetime | None = None
    staged_in: str | None = None


@dataclass(frozen=True)
class LoadReport:
    """The load state of each year in a run, in ascending year order."""

    run_id: str
    years: tuple[YearLoad, ...]

    @property
    def unfinished(self) -> list[YearLoad]:
        """The year loads that have not reached a terminal status."""
        return [load for load in self.years if load.status in IN_PROGRESS_STATUSES]

    @property
    def rows_loaded(self) -> int:
        """The total number of rows loaded across all years."""
        return sum(load.rows_loaded for load in self.years)

    @property
    def failures(self) -> dict[int, str]:
        """The error reason for each failed year."""
        return {load.year: load.reason for load in self.years if load.status == "error"}

    @property
    def stamps(self) -> list[datetime]:
        """The distinct ``loaded_at`` timestamps of the rows written by this run."""
        return sorted({load.loaded_at for load in self.years if load.rows_loaded})


class RunLog:
    """The log entries of one run, which handles a single ``request``.

    Once every year has reached a terminal status, the run is closed by an entry with a null year
    and a status of ``succeeded`` or ``failed``.
    """

    def __init__(
        self,
        table: Table,
        request: str,
        years: Iterable[int],
        run_id: str | None = None,
    ):
        self.request = request
        self._table = table
        self._run_id = run_id or uuid.uuid4().hex
        self._loads = {year: YearLoad(year) for year in years}
        # The first write logs every year, so that a resumed run includes those that never started.
        self._unlogged = dict(self._loads)

    @classmethod
    def left_open(cls, table: Table) -> "RunLog | None":
        """Restore the unfinished run from the log, or return ``None`` if there is none."""
        if not table.exists():
            return None
        log_df = table.read()
        entries = (
            log_df.join(log_df.filter(isnull("year")), "run_id", "left_anti")
            .toArrow()
            .to_pylist()
        )
        if not entries:
            return None
        run = cls(table, entries[0]["request"], [], entries[0]["run_id"])
        status_order = {STARTED: 0, STAGED: 1}
        for entry in sorted(
            entries,
            key=lambda entry: (entry["attempt"], status_order.get(entry["status"], 2)),
        ):
            del entry["run_id"], entry["request"]
            run._loads[entry["year"]] = YearLoad(**entry)
        return run

    def __getitem__(self, year: int) -> YearLoad:
        return self._loads[year]

    @property
    def report(self) -> LoadReport:
        """The current state of the run."""
        return self._report(self._loads)

    def record(self, loads: Iterable[YearLoad]) -> None:
        """Append the updated year states to the log, closing the run if all years are finished."""
        updates = {load.year: load for load in loads}
        if not updates:
            return
        updates = self._unlogged | updates
        entries = [asdict(load) for load in updates.values()]
        report = self._report(self._loads | updates)
        if not report.unfinished:
            status = "failed" if report.failures else "succeeded"
            entries.append({"status": status, "rows_loaded": report.rows_loaded})
        rows = [
            {"run_id": self._run_id, "request": self.request, **entry}
            for entry in entries
        ]
        self._table.append(
            create_local_dataframe(
                self._table.spark, rows, self._table.schema
            ).coalesce(1)
        )
        self._loads, self._unlogged = self._loads | updates, {}

    def _report(self, loads: dict[int, YearLoad]) -> LoadReport:
        return LoadReport(self._run_id, tuple(loads[year] for year in sorted(loads)))
