"""Rebuild RAW from the archive and reconcile RAW against it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.multiset import union_by_name
from strata.operators.skew import broadcast_if_small, repeat_rows
from strata.operators.validation import parse_records, validate_files
from strata.plans.loading import read_and_validate
from strata.reports.runs import with_loading_run
from strata.schemas import DELIVERED, LONG, TEXT, build_schema
from strata.session import checkpoint, create_local_dataframe
from strata.sources.deliveries import (
    ArchivedFile,
    Delivery,
    to_validation_tables,
    precheck_files,
)
from strata.sources.store import Store
from strata.sources.table import IdempotencyKey

MISSING_FILE = "MISSING_FILE"


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying one load. `ingestion_id` and `logged_rows` are None for a file with no logged run."""

    uri: str
    ingestion_id: str | None
    logged_rows: int | None
    replayed_rows: int = 0
    fault: str | None = None


def _plan_replays(
    logs: DataFrame, files: Sequence[ArchivedFile]
) -> Iterator[tuple[ReplayResult, Delivery | None]]:
    runs = logs.drop("error").distinct().collect()
    files_by_uri = {}
    for file in files:
        files_by_uri.setdefault(file.uri, []).append(file)
    for run in sorted(run for run in runs if run.filas_raw > 0):
        replay = ReplayResult(run.ruta_gcs, run.ingestion_id, run.filas_raw)
        if run.ruta_gcs not in files_by_uri:
            yield replay, None
        for file in files_by_uri.get(run.ruta_gcs, []):
            yield replay, Delivery(
                file.path,
                run.ingestion_id,
                file.copied_at or run.fecha_proceso,
                run.archivo,
            )
    for uri in sorted(files_by_uri.keys() - {run.ruta_gcs for run in runs}):
        for file in files_by_uri[uri]:
            yield ReplayResult(uri, None, None), file.as_delivery()


def replay_archive(
    store: Store, logs: DataFrame, files: Sequence[ArchivedFile]
) -> list[ReplayResult]:
    """Restore the weekly loads of a lost RAW table from archived files, and return a result for each.

    A file is loaded once per logged run that appended rows from it, or once if no run references it, since logging
    can fail. Its rows get the file's recorded copy time, falling back to its log timestamp or archive time.
    Missing or invalid files are skipped without failing the job, and completed replays are never repeated.
    """

    def replay_key(delivery: Delivery) -> IdempotencyKey:
        return IdempotencyKey(f"replay of {delivery.path} for {delivery.ingestion_id}")

    store.require()
    snapshot = store.raw.snapshot()
    pending = [
        (replay, file)
        for replay, file in _plan_replays(logs, files)
        if not (file and snapshot.contains(replay_key(file)))
    ]
    readable, rejected = precheck_files(
        store.spark, (file for _, file in pending if file)
    )
    staged = read_and_validate(store, readable)
    store.raw.append(
        staged.rows(staged.accepted), list(map(replay_key, staged.accepted))
    )

    def build_result(replay: ReplayResult, file: Delivery | None) -> ReplayResult:
        fault = (
            (rejected.get(file) or staged.verdicts[file]).fault
            if file
            else MISSING_FILE
        )
        return replace(
            replay,
            replayed_rows=0 if fault else staged.verdicts[file].row_count,
            fault=fault,
        )

    return [build_result(*entry) for entry in pending]


def audit_loads(store: Store, files: Sequence[ArchivedFile]) -> DataFrame:
    """Reconcile RAW against the archived file of each logged run that appended rows.

    Rows are compared as text, including duplicates. `verdict` is `no_file`, `damaged` (no valid file has
    rows), `not_in_raw`, `differs` or `match`. Unmatched rows overwrite `store.unmatched_rows`.
    """
    spark, logs = store.spark, store.logs.read()
    readable, _ = precheck_files(spark, (file.as_delivery() for file in files))
    headers, records = to_validation_tables(spark, readable)
    rows = parse_records(headers.select("delivery_id", "header_line"), records)
    valid_files = (
        validate_files(headers, rows).filter("fault IS NULL").select("delivery_id")
    )
    indexed_uris = enumerate(file.source_file for file in readable)
    uris = create_local_dataframe(
        spark, indexed_uris, build_schema(delivery_id=LONG, ruta_gcs=TEXT)
    )
    runs = logs.filter("filas_raw > 0").select("ingestion_id", "ruta_gcs").distinct()
    run_files = checkpoint(valid_files.join(uris, "delivery_id").join(runs, "ruta_gcs"))

    archived = rows.join(broadcast_if_small(run_files), "delivery_id").selectExpr(
        "*", "true AS archived"
    )
    stored = with_loading_run(store.raw.read(), logs).selectExpr(
        "*", "loaded_by AS ingestion_id", "false AS archived"
    )
    comparison = checkpoint(
        union_by_name(
            side.select("ingestion_id", *DELIVERED, "archived")
            for side in (archived, stored)
        )
        .filter("ingestion_id IS NOT NULL")
        .groupBy("ingestion_id", *DELIVERED)
        .agg(
            F.expr("count_if(archived) AS in_archive"),
            F.expr("count_if(NOT archived) AS in_raw"),
        )
        .withColumn(
            "cells", F.when(F.expr("in_archive != in_raw"), F.struct(*DELIVERED))
        )
        .selectExpr(
            "ingestion_id",
            "cells",
            "least(in_archive, in_raw) AS matched",
            "in_archive - in_raw AS surplus",
        )
    )
    unmatched = comparison.filter("surplus != 0").selectExpr(
        "cells.*",
        "ingestion_id",
        "if(surplus > 0, 'archive', 'raw') AS side",
        "abs(surplus) AS copies",
    )
    store.unmatched_rows.replace(repeat_rows(unmatched, "copies"))

    run_totals = comparison.groupBy("ingestion_id").agg(
        F.expr("sum(matched) AS matched_rows"),
        F.expr("sum(greatest(surplus, 0)) AS archive_only"),
        F.expr("sum(greatest(-surplus, 0)) AS raw_only"),
    )
    verdict_sql = """CASE WHEN uri IS NULL THEN 'no_file' WHEN matched_rows + archive_only = 0 THEN 'damaged'
        WHEN matched_rows + raw_only = 0 THEN 'not_in_raw' WHEN archive_only + raw_only > 0 THEN 'differs'
        ELSE 'match' END AS verdict"""
    existing_uris = create_local_dataframe(
        spark, {(file.uri,) for file in files}, build_schema("uri")
    )
    return (
        runs.join(existing_uris, F.expr("ruta_gcs = uri"), "left")
        .join(run_totals, "ingestion_id", "left")
        .fillna(0)
        .selectExpr(
            "ingestion_id", verdict_sql, "matched_rows", "archive_only", "raw_only"
        )
    )
