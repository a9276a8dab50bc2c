"""Run reports and audit logging to the LOGS table."""

import logging
import time
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from strata.schemas import ERROR, LOGS, NOT_ARCHIVED, SUCCESS
from strata.session import create_local_dataframe
from strata.sources.deliveries import Delivery
from strata.sources.store import Store
from strata.sources.table import IdempotencyKey

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Status and metrics of the run for one file. Counts stay 0 for stages it did not reach.

    `raw_rows` counts this file's rows. `final_rows` and `row_removed` are table-wide: the latter is
    RAW's row count minus FINAL's, and is negative if INT has more keys than RAW has rows.
    """

    delivery: Delivery
    status: str | None = None
    error: str | None = None
    received: bool = False
    archived: bool = False
    raw_rows: int = 0
    final_rows: int = 0
    row_removed: int = 0
    duration_seconds: float = 0.0
    _started: float = field(default_factory=time.monotonic, init=False, repr=False)

    @property
    def ingestion_id(self) -> str:
        return self.delivery.ingestion_id

    @property
    def logged_at(self) -> datetime:
        """The LOGS timestamp, truncated to seconds: the end time of a live run, otherwise the supplied fetch time."""
        elapsed = timedelta(seconds=self.duration_seconds if self.delivery.live else 0)
        return (self.delivery.fetched_at + elapsed).replace(microsecond=0)

    def summary(self) -> dict[str, object]:
        names = (
            "status",
            "ingestion_id",
            "raw_rows",
            "final_rows",
            "row_removed",
            "duration_seconds",
            "error",
        )
        return {name: getattr(self, name) for name in names}

    def succeed(self, raw_total: int, final_rows: int) -> None:
        self.final_rows, self.row_removed = final_rows, raw_total - final_rows
        self._end(SUCCESS)

    def fail(self, error: object) -> None:
        self.error = str(error)
        self._end(ERROR)
        log.warning("Run %s failed: %s", self.ingestion_id, self.error)

    def _end(self, status: str) -> None:
        self.status, self.duration_seconds = status, round(
            time.monotonic() - self._started, 2
        )


def append_logs(
    store: Store,
    runs: Iterable[RunReport],
    idempotency_keys: Collection[IdempotencyKey] = (),
) -> None:
    """Append one LOGS row per run."""
    rows = [
        (
            run.logged_at,
            run.ingestion_id,
            run.raw_rows,
            run.final_rows,
            run.row_removed,
            f"{store.archive}/{run.delivery.archive_path if run.archived else NOT_ARCHIVED}",
            run.delivery.source_file if run.received else "",
            run.status,
            run.error,
        )
        for run in runs
    ]
    store.require()
    store.logs.append(
        store.logs.write(
            create_local_dataframe(store.spark, rows, LOGS), clustered=True
        ),
        idempotency_keys,
    )
