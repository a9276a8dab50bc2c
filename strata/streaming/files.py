"""Exactly-once streaming ingestion of weekly files from a landing directory.

Senders write each file with a temporary extension and rename it to `*.csv` once complete. The run ID is derived from
the path and the timestamp from the modification time, unless the sender provides them via `register_delivery`.

Unlike the weekly job, the stream merges only new files. Rows keep the lineage of their source file,
and invalid numeric values are cast to null so that a bad file cannot block the stream.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from datetime import datetime
from hashlib import sha256
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.functions.numbers import typed
from strata.plans.audit import RunReport, append_logs
from strata.plans.layers import merge_newer
from strata.plans.loading import StagedLoad
from strata.plans.weekly import (
    count_new_keys,
    create_run_reports,
    archive_and_validate,
    report_success,
)
from strata.schemas import LINEAGE
from strata.sources.deliveries import Delivery
from strata.sources.files import FileSystem, literal_path
from strata.sources.store import Store
from strata.sources.table import IdempotencyKey
from strata.streaming import runner


def register_delivery(spark: SparkSession, delivery: Delivery) -> None:
    """Write the run's ID, timestamp and name to a JSON sidecar. Must be called before the stream discovers the file."""
    metadata = {name: getattr(delivery, name) for name in LINEAGE} | {
        "fetched_at": delivery.fetched_at.isoformat()
    }
    FileSystem(spark, delivery.path).write_text(
        f"{delivery.path}.json", json.dumps(metadata)
    )


def _resolve_delivery(
    fs: FileSystem, path: str, started_ids: Collection[str]
) -> Delivery:
    """Build the `Delivery` for a landed file. A sidecar written after the run has started is ignored."""
    default_id = str(uuid.uuid5(uuid.NAMESPACE_URL, fs.uri(path)))
    if default_id in started_ids or not fs.exists(f"{path}.json"):
        return Delivery.of(path, default_id, fs.modified_at(path))
    metadata = json.loads(fs.read_text(f"{path}.json"))
    return Delivery.of(
        path,
        **metadata | {"fetched_at": datetime.fromisoformat(metadata["fetched_at"])},
    )


def start_ingest_stream(
    store: Store,
    landing_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 256,
) -> StreamingQuery:
    """Start ingesting CSV files as they arrive in `landing_dir`. The checkpoint is kept in the store."""
    store.require()
    fs = FileSystem(store.spark, landing_dir)
    processed_files = set()
    reader = store.spark.readStream.options(
        pathGlobFilter="*.{csv,part}", recursiveFileLookup=True
    )
    stream_df = reader.text(literal_path(landing_dir))

    def process_batch(_: DataFrame, __: IdempotencyKey) -> None:
        # List the directory directly because an empty file triggers a batch but contributes no rows.
        for file_names in batched(
            sorted(set(fs.names(landing_dir, "*.csv")) - processed_files),
            files_per_batch,
        ):
            started_ids = store.raw.snapshot().progress | store.logs.snapshot().progress
            ingest(
                store,
                [
                    _resolve_delivery(fs, f"{landing_dir}/{name}", started_ids)
                    for name in file_names
                ],
            )
            processed_files.update(file_names)

    return runner.start(
        stream_df,
        process_batch,
        f"{store.root}/checkpoints/{sha256(landing_dir.encode()).hexdigest()}",
        trigger_interval,
    )


def ingest(store: Store, deliveries: Sequence[Delivery]) -> list[RunReport]:
    """Archive, validate, append, merge and log the files that have not been logged yet.

    Every step is idempotent: RAW and LOGS track committed ingestion IDs, and the merge keeps the
    newer row. Failures therefore propagate, and retrying the call after a restart completes the work.
    """
    store.require()
    logs_snapshot = store.logs.snapshot()
    deliveries_by_key = {
        IdempotencyKey(delivery.ingestion_id): delivery for delivery in deliveries
    }
    pending_keys = sorted(
        key for key in deliveries_by_key if not logs_snapshot.contains(key)
    )
    reports = create_run_reports(deliveries_by_key[key] for key in pending_keys)
    if reports:
        staged_load = archive_and_validate(store, reports)
        if staged_load.accepted:
            _load_and_merge(
                store,
                staged_load,
                [reports[delivery] for delivery in staged_load.accepted],
            )
        append_logs(store, reports.values(), pending_keys)
    return list(reports.values())


def _load_and_merge(
    store: Store, staged_load: StagedLoad, reports: Sequence[RunReport]
) -> None:
    raw_snapshot = store.raw.snapshot()
    if pending_deliveries := [
        delivery
        for delivery in staged_load.accepted
        if not raw_snapshot.contains(IdempotencyKey(delivery.ingestion_id))
    ]:
        store.raw.append(
            staged_load.rows(pending_deliveries),
            [IdempotencyKey(delivery.ingestion_id) for delivery in pending_deliveries],
        )
    for report in reports:
        report.raw_rows = staged_load.verdicts[report.delivery].row_count

    new_key_counts = count_new_keys(
        staged_load, staged_load.accepted, store.final.read()
    )
    report_success(
        reports,
        new_key_counts,
        merge_newer(store, typed(staged_load.rows(staged_load.accepted).read())),
    )
