"""The weekly job: archive, validate, append to RAW, merge into INT, rebuild FINAL and log.

Each table is updated atomically, but there is no cross-table transaction. A run that fails after its
append leaves its rows in RAW, and the next successful run merges them, because a merge covers all of RAW.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.errors import StoreError
from strata.operators.multiset import union_by_name
from strata.operators.validation import require_good_numbers
from strata.plans.audit import RunReport, append_logs
from strata.plans.layers import Lineage, RowCounts, read_known_keys, merge_and_rebuild
from strata.plans.loading import StagedLoad, read_and_validate
from strata.schemas import KEY
from strata.sources.deliveries import Delivery, archive_files, precheck_files
from strata.sources.store import Store

log = logging.getLogger(__name__)


def run_weekly(
    store: Store,
    path: str,
    *,
    ingestion_id: str | None = None,
    run_at: datetime | None = None,
    source_file: str | None = None,
    lenient: bool = False,
    stop: Event | None = None,
) -> RunReport:
    """Run the job on the CSV file at `path`. A failure is reported and logged, not raised.

    `ingestion_id` defaults to a new UUID. The run is logged with `run_at` if provided; otherwise it
    starts now and is logged with its end time. With `lenient`, invalid numbers become null instead of
    failing the merge. Setting `stop` aborts the run between the append and the merge, and any later
    run resumes from there.
    """
    return run_backlog(
        store,
        [Delivery.of(path, ingestion_id, run_at, source_file)],
        lenient=lenient,
        stop=stop,
    )[0]


def run_backlog(
    store: Store,
    deliveries: Iterable[Delivery],
    *,
    lenient: bool = False,
    stop: Event | None = None,
) -> list[RunReport]:
    """Run the job on multiple files in fetch order and return one report per file.

    The resulting tables and logs are identical to those of one run per file, but the files are
    read and validated as a batch, and the history is merged only once.
    """
    runs = create_run_reports(deliveries)
    with _fail_runs_on_error(runs.values()):
        store.require()
        staged = archive_and_validate(store, runs)
        accepted_runs = [runs[delivery] for delivery in staged.accepted]
        if mergeable_runs := list(
            takewhile(
                lambda run: lenient or not staged.verdicts[run.delivery].has_bad_number,
                accepted_runs,
            )
        ):
            with _fail_runs_on_error(mergeable_runs):
                _load_and_merge(store, staged, mergeable_runs, lenient, stop)
        # Once an invalid number is in RAW, every merge fails, so all remaining runs fail with the same error.
        if blocked_runs := accepted_runs[len(mergeable_runs) :]:
            _append_to_raw(store, staged, blocked_runs)
            require_good_numbers(staged.rows([blocked_runs[0].delivery]).read())
    try:
        append_logs(store, runs.values())
    except Exception as error:
        log.warning("Could not write to LOGS: %s", error)
    return list(runs.values())


def create_run_reports(deliveries: Iterable[Delivery]) -> dict[Delivery, RunReport]:
    """Create an empty report per delivery, sorted by fetch time with ties in input order."""
    sorted_deliveries = sorted(deliveries, key=lambda delivery: delivery.fetched_at)
    if len({delivery.archive_path for delivery in sorted_deliveries}) < len(
        sorted_deliveries
    ):
        raise ValueError(
            "Deliveries of one day need different ingestion ids, which name their archived files"
        )
    return {delivery: RunReport(delivery) for delivery in sorted_deliveries}


def archive_and_validate(
    store: Store, runs: Mapping[Delivery, RunReport]
) -> StagedLoad:
    """Archive and then validate the files, marking the runs of rejected files as failed."""
    received, rejected = precheck_files(store.spark, runs)
    for delivery, result in rejected.items():
        runs[delivery].fail(result.error)
    for delivery in received:
        runs[delivery].received = True
    archive_files(store.spark, store.archive, received)
    for delivery in received:
        runs[delivery].archived = True
    staged = read_and_validate(store, received)
    for delivery, result in staged.verdicts.items():
        if result.fault:
            runs[delivery].fail(result.error)
    return staged


def count_new_keys(
    staged: StagedLoad, deliveries: Sequence[Delivery], known_df: DataFrame
) -> dict[Delivery, int]:
    """For each file after the first, count the keys absent from both `known_df` and all earlier files."""
    if len(deliveries) < 2:
        return {}
    known_keys_df = known_df.select(*KEY, F.lit(-1).alias("delivery_id"))
    all_keys_df = union_by_name(
        [staged.rows(deliveries).read().select(*KEY, "delivery_id"), known_keys_df]
    )
    counts = dict(
        all_keys_df.groupBy(*KEY)
        .agg(F.min("delivery_id").alias("first"))
        .groupBy("first")
        .count()
        .collect()
    )
    return {
        delivery: counts.get(delivery_id, 0)
        for delivery_id, delivery in enumerate(staged.verdicts)
    }


def report_success(
    runs: Sequence[RunReport],
    new_key_counts: Mapping[Delivery, int],
    row_counts: RowCounts,
) -> None:
    """Mark each run successful with the row counts as of that run, derived backwards from the final counts."""
    raw_total, final_total = row_counts
    for run in reversed(runs):
        run.succeed(raw_total, final_total)
        raw_total = raw_total - run.raw_rows
        final_total = final_total - new_key_counts.get(run.delivery, 0)


def _append_to_raw(store: Store, staged: StagedLoad, runs: Sequence[RunReport]) -> None:
    store.raw.append(staged.rows([run.delivery for run in runs]))
    for run in runs:
        run.raw_rows = staged.verdicts[run.delivery].row_count


def _load_and_merge(
    store: Store,
    staged: StagedLoad,
    runs: Sequence[RunReport],
    lenient: bool,
    stop: Event | None,
) -> None:
    deliveries = [run.delivery for run in runs]
    new_key_counts = count_new_keys(staged, deliveries, read_known_keys(store))
    _append_to_raw(store, staged, runs)
    if stop is not None and stop.is_set():
        raise StoreError("Stopped after the append to RAW, before the merge")
    lineages = (
        Lineage(delivery.ingestion_id, delivery.source_file) for delivery in deliveries
    )
    report_success(
        runs, new_key_counts, merge_and_rebuild(store, *lineages, lenient=lenient)
    )


@contextmanager
def _fail_runs_on_error(runs: Iterable[RunReport]) -> Iterator[None]:
    """Catch any exception and mark the runs that have no status yet as failed."""
    try:
        yield
    except Exception as error:
        if not isinstance(error, StoreError):
            log.exception("Unexpected failure")
        for run in runs:
            if run.status is None:
                run.fail(error)
