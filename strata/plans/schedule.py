"""Scheduled runs and backfills of the weekly job against a source location."""

from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import datetime, time, timedelta

from strata.functions.times import utc_now
from strata.plans.audit import RunReport
from strata.plans.weekly import run_backlog, run_weekly
from strata.reports.runs import SCHEDULED_HOUR
from strata.sources.deliveries import Delivery
from strata.sources.store import Store

WEEK = timedelta(weeks=1)


def iter_scheduled_times(start: datetime, end: datetime) -> Iterator[datetime]:
    """Yield the scheduled run times from `start` to `end`, inclusive."""
    due_at = datetime.combine(
        start.date() - timedelta(start.weekday()), time(SCHEDULED_HOUR)
    )
    while due_at <= end:
        if due_at >= start:
            yield due_at
        due_at += WEEK


def run_if_due(store: Store, source: str) -> RunReport | None:
    """Run the job on the file at `source`, unless a run has been logged since the last scheduled time.

    A scheduler can safely call this repeatedly; the next call catches up on a missed run.
    """
    now = utc_now()
    *_, due_at = iter_scheduled_times(now - WEEK, now)
    return (
        run_weekly(store, source)
        if store.logs.read_between(due_at, due_at + WEEK).isEmpty()
        else None
    )


def backfill_missed_runs(
    store: Store,
    get_source_path: Callable[[datetime], str],
    start: datetime,
    end: datetime,
) -> list[RunReport]:
    """Backfill the runs scheduled from `start` to `end`, using a versioned source.

    Each run reads the path that `get_source_path` returns for its scheduled time and uses that as its start time.
    """
    deliveries = (
        Delivery.of(get_source_path(due_at), fetched_at=due_at)
        for due_at in iter_scheduled_times(start, end)
    )
    return run_backlog(store, [replace(delivery, live=True) for delivery in deliveries])
