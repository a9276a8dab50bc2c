"""A best-effort, file-based advisory lock that avoids wasted work between concurrent jobs.

Each job creates a timestamped ticket file in a shared directory and waits for earlier tickets to be released. A heartbeat
refreshes each ticket, so a crashed job's ticket expires without cleanup. The lock is only an optimization: two jobs may
occasionally hold it at once, so correctness still depends on conflict detection when snapshots are committed.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Event, Thread

from pyspark.sql import SparkSession

from strata.sources.files import FileSystem

POLL_SECONDS = 0.2
TOUCH_SECONDS = 3
STALE_SECONDS = 30
MAX_WAIT_SECONDS = 3_600

_held_locks: ContextVar[tuple[str, ...]] = ContextVar("held_turns", default=())


@contextmanager
def turn(spark: SparkSession, folder: str) -> Iterator[None]:
    """Acquire a reentrant, cross-process lock in FIFO order, proceeding anyway after `MAX_WAIT_SECONDS`."""
    if folder in _held_locks.get():
        yield
        return
    files = FileSystem(spark, folder)
    with files.marker(folder, f"{time.time_ns():020d}") as ticket, _heartbeat(
        files, f"{folder}/{ticket}"
    ):
        deadline = time.monotonic() + MAX_WAIT_SECONDS
        while (
            _has_earlier_live_ticket(files, folder, ticket)
            and time.monotonic() < deadline
        ):
            time.sleep(POLL_SECONDS)
        context_token = _held_locks.set((*_held_locks.get(), folder))
        try:
            yield
        finally:
            _held_locks.reset(context_token)


def _has_earlier_live_ticket(files: FileSystem, folder: str, ticket: str) -> bool:
    """Return whether any earlier ticket has a recent heartbeat."""
    mtimes = files.modification_times(folder)
    now = mtimes.get(ticket, time.time())
    return any(
        name < ticket and now - mtime < STALE_SECONDS for name, mtime in mtimes.items()
    )


@contextmanager
def _heartbeat(files: FileSystem, path: str) -> Iterator[None]:
    def send_heartbeats() -> None:
        while not stop_event.wait(TOUCH_SECONDS):
            files.touch(path)

    stop_event = Event()
    thread = Thread(target=send_heartbeats, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
