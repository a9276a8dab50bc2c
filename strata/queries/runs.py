"""End-to-end runs of the weekly job."""

from datetime import datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from strata.plans.layers import rebuild_final
from strata.plans.loading import load_history
from strata.plans.schedule import WEEK, backfill_missed_runs
from strata.plans.weekly import run_backlog, run_weekly
from strata.queries import inputs, sql
from strata.queries.inputs import NEXT_RUN, NEXT_RUN_AT
from strata.reports.history import differences
from strata.reports.runs import SCHEDULED_HOUR, audit_runs
from strata.schemas import (
    LONG,
    PAYLOAD,
    RAW_WITH_LINEAGE,
    SUCCESS,
    TEXT,
    TIME,
    build_schema,
)
from strata.session import run_in_parallel, create_local_dataframe, new_scratch_path
from strata.sources.store import Store

WEEKLY_RUN_SQL = f"""
WITH raw AS (FROM variant_raw UNION ALL FROM {sql.APPENDED_BATCH}),
    source AS {sql.merge_source("raw", *NEXT_RUN, f"{sql.BATCH_IS_ACCEPTED} AND {sql.all_numbers_valid('raw')}")}
FROM {sql.newest(sql.merged("(FROM source)"), with_lineage=True)}
"""


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job on this week's file and return FINAL."""
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw", "variant_int")
    run_weekly(
        store,
        inputs.weekly_file(spark, data_dir),
        run_at=NEXT_RUN_AT,
        **NEXT_RUN._asdict(),
    )
    if not store.final.snapshot().has_data:
        # A failed run leaves FINAL unchanged. The export does not include FINAL, so rebuild it from INT.
        rebuild_final(store)
    return store.final.read()


WEEKLY_RUN_CHANGES_SQL = f"FROM {sql.diff_tables(sql.FINAL, f'({WEEKLY_RUN_SQL})')}"


def weekly_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's inserts and updates to FINAL, for downstream consumers that maintain a replica."""
    return differences(
        inputs.final(spark, data_dir, keep=PAYLOAD), weekly_run(spark, data_dir)
    )


FIRST_DEPLOYMENT_SQL = f"""
WITH {sql.HISTORY_FILE}, raw AS (FROM history UNION ALL FROM {sql.APPENDED_BATCH})
FROM {sql.merge_source("raw", *NEXT_RUN, f"{sql.BATCH_IS_ACCEPTED} AND {sql.all_numbers_valid('raw')}")}
"""


def first_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store, run the weekly job once, and return FINAL."""
    store = inputs.create_sandbox_store(spark, data_dir)
    history_path, weekly_path = run_in_parallel(
        spark,
        partial(inputs.history_file, spark, data_dir),
        partial(inputs.weekly_file, spark, data_dir),
    )
    with inputs.refusal_logged():
        load_history(store, history_path)
    run_weekly(store, weekly_path, run_at=NEXT_RUN_AT, **NEXT_RUN._asdict())
    return store.final.read()


BACKLOG_RUNS_SQL = f"""
WITH {sql.PENDING_FILES},
runs AS (
    SELECT *, row_number() OVER queue AS turn, CASE WHEN fault IS NULL THEN row_count ELSE 0 END AS filas_raw,
        fault IS NULL AND {sql.all_numbers_valid("variant_raw")}
            AND NOT bool_or(fault IS NULL AND has_bad_number) OVER queue AS succeeds
    FROM verdicts WINDOW queue AS (ORDER BY fetched_at, delivery_id)
),
first_seen AS (
    SELECT min(turn) AS turn FROM (
        SELECT {sql.KEYS}, turn FROM accepted_rows JOIN runs USING (delivery_id)
        UNION ALL SELECT {sql.KEYS}, 0 FROM variant_raw UNION ALL SELECT {sql.KEYS}, 0 FROM variant_int
    ) GROUP BY {sql.KEYS}
),
sized AS (
    SELECT *, (SELECT count(*) FROM first_seen WHERE first_seen.turn <= runs.turn) AS final_rows,
        (SELECT count(*) FROM variant_raw) + (sum(filas_raw) OVER (ORDER BY turn))::BIGINT AS raw_rows
    FROM runs
)
SELECT date_trunc('second', fetched_at) AS fecha_proceso, ingestion_id, filas_raw,
    if(succeeds, final_rows, 0) AS total_filas_tabla_unificado,
    if(succeeds, raw_rows - final_rows, 0) AS filas_duplicadas_removidas,
    if(header_line IS NULL, '', source_file) AS archivo, if(succeeds, 'SUCCESS', 'ERROR') AS status
FROM sized
"""


def backlog_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job on every pending file and return the LOGS rows.

    The equivalent SQL omits the archive path and the error message.
    """
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw", "variant_int")
    run_backlog(store, inputs.write_pending_files(spark, data_dir))
    return store.logs.read()


WEEKLY_RUN_RETRY_SQL = f"""
WITH batch AS {sql.APPENDED_BATCH},
    raw AS (FROM variant_raw UNION ALL FROM batch),
    raw_keys AS (SELECT DISTINCT {sql.KEYS} FROM raw),
    int_keys AS (SELECT DISTINCT {sql.KEYS} FROM variant_int),
    runs AS (
        SELECT run, run > 1 AND {sql.BATCH_IS_ACCEPTED} AND {sql.all_numbers_valid("raw")} AS succeeds
        FROM range(1, 4) AS numbers(run)
    )
SELECT 'run-' || run AS ingestion_id, if(succeeds, 'SUCCESS', 'ERROR') AS status,
    (SELECT count(*) FROM variant_raw) + run * (SELECT count(*) FROM batch) AS raw_rows,
    (SELECT count(*) FROM variant_int) + if(succeeds,
        (SELECT count(*) FROM (FROM raw_keys WHERE {sql.HAS_COMPLETE_KEY} EXCEPT FROM int_keys))
        + (run - 1) * (SELECT count(*) FROM raw_keys WHERE NOT ({sql.HAS_COMPLETE_KEY})), 0) AS int_rows,
    if(succeeds, (SELECT count(*) FROM (FROM raw_keys UNION FROM int_keys)), (SELECT count(*) FROM int_keys))
        AS final_rows
FROM runs
"""


def weekly_run_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery with three hourly runs of this week's file, returning row counts after each.

    The first run is interrupted between the append and the merge. Each run reopens the store.
    """
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw", "variant_int")
    path, _ = run_in_parallel(
        spark,
        partial(inputs.weekly_file, spark, data_dir),
        partial(rebuild_final, store),
    )
    stop_requested, results = Event(), []
    stop_requested.set()
    for attempt, stop_event in enumerate([stop_requested, None, None]):
        store = Store(spark, store.root)
        run = run_weekly(
            store,
            path,
            ingestion_id=f"run-{attempt + 1}",
            run_at=NEXT_RUN_AT + timedelta(hours=attempt),
            source_file=NEXT_RUN.source_file,
            stop=stop_event,
        )
        counts = run_in_parallel(
            spark, store.raw.count, store.intermediate.count, store.final.count
        )
        results.append((run.ingestion_id, run.status, *counts))
    schema = build_schema(
        "ingestion_id", "status", raw_rows=LONG, int_rows=LONG, final_rows=LONG
    )
    return create_local_dataframe(spark, results, schema)


OVERLAPPING_RUNS_SQL = f"""
WITH {sql.PENDING_FILES}
SELECT ingestion_id, if(isodow(fetched_at) = 1 AND hour(fetched_at) = {SCHEDULED_HOUR}, 'scheduled', 'manual') AS runner,
    1::BIGINT AS log_rows, if(fault IS NULL, row_count, 0) AS logged_rows,
    logged_rows AS stored_rows, 0::BIGINT AS lost_keys
FROM verdicts
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process scheduled and manually fetched files concurrently against one store and audit the result.

    Returns one row per file: `runner`, `status`, `log_rows` (must be 1), the logged row count and the number
    of rows actually appended to RAW (must match), and the number of its keys missing or stale in FINAL:
    `lost_keys` for a successful run (must be 0) or `unmerged_keys` for a failed one. Which runs follow the load
    of an invalid number is nondeterministic, so the equivalent SQL omits `status` and `unmerged_keys`.
    """
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw", "variant_int")
    initial_snapshot = store.raw.snapshot()
    queues = {"scheduled": [], "manual": []}
    for file in inputs.write_pending_files(spark, data_dir):
        is_scheduled = (file.fetched_at.isoweekday(), file.fetched_at.hour) == (
            1,
            SCHEDULED_HOUR,
        )
        queues["scheduled" if is_scheduled else "manual"].append(file)
    run_in_parallel(
        spark,
        *(
            partial(run_backlog, Store(spark, store.root), queue)
            for queue in queues.values()
        ),
    )

    run_rows = [
        (file.ingestion_id, runner)
        for runner, queue in queues.items()
        for file in queue
    ]
    runs_df = create_local_dataframe(
        spark, run_rows, build_schema("ingestion_id", "runner")
    )
    return audit_runs(
        runs_df,
        store.raw.read_added(initial_snapshot, RAW_WITH_LINEAGE),
        store.final.read(),
        store.logs.read(),
    )


SCHEDULED_PICKUP_SQL = f"""
WITH {sql.PENDING_FILES},
span AS (SELECT min(fetched_at) - INTERVAL 7 DAY AS opens, max(fetched_at) + INTERVAL 14 DAY AS closes FROM deliveries),
taken AS (
    SELECT due_at, delivery_id, if(delivery_id IS NOT NULL AND fault IS NULL, row_count, 0) AS filas_raw, has_bad_number
    FROM (SELECT *, unnest(generate_series(monday + INTERVAL {SCHEDULED_HOUR} HOUR, closes, INTERVAL 7 DAY)) AS due_at
        FROM (SELECT *, date_trunc('week', opens) AS monday FROM span)) LEFT JOIN verdicts ON fetched_at <= due_at
    WHERE due_at >= opens QUALIFY row_number() OVER (PARTITION BY due_at ORDER BY fetched_at DESC, delivery_id DESC) = 1
), runs AS (
    SELECT *, filas_raw > 0 AND NOT bool_or(filas_raw > 0 AND has_bad_number) OVER (ORDER BY due_at) AS succeeds
    FROM taken
), first_seen AS (
    SELECT min(due_at) AS seen_at FROM accepted_rows JOIN runs USING (delivery_id) WHERE succeeds GROUP BY {sql.KEYS}
)
SELECT due_at, delivery_id, if(succeeds, 'SUCCESS', 'ERROR') AS status, filas_raw,
    (sum(filas_raw) OVER (ORDER BY due_at))::BIGINT AS raw_rows,
    (SELECT count(*) FROM first_seen WHERE seen_at <= due_at) AS final_rows
FROM runs
"""


def scheduled_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the Monday runs on a new store, with each pending file overwriting the source on arrival.

    The schedule spans one week before the first file to two weeks after the last. Returns one row per run,
    with the file it picked up and the resulting RAW and FINAL row counts.
    """
    landing_dir = new_scratch_path(spark, "landing")
    results = []
    raw_count = 0
    final_count = 0
    delivery_ids = sorted(
        row.delivery_id for row in inputs.table(spark, data_dir, "deliveries").collect()
    )
    files_by_id = dict(
        zip(
            delivery_ids,
            inputs.write_pending_files(spark, data_dir, landing_dir),
            strict=True,
        )
    )
    arrivals = sorted(
        (file.fetched_at, delivery_id) for delivery_id, file in files_by_id.items()
    )

    def get_latest_id(due_at: datetime) -> int | None:
        return next(
            (
                delivery_id
                for fetched_at, delivery_id in reversed(arrivals)
                if fetched_at <= due_at
            ),
            None,
        )

    def get_source_path(due_at: datetime) -> str:
        return (
            f"{landing_dir}/nothing-yet.csv"
            if get_latest_id(due_at) is None
            else files_by_id[get_latest_id(due_at)].path
        )

    store = inputs.create_sandbox_store(spark, data_dir)
    for run in (
        backfill_missed_runs(
            store, get_source_path, arrivals[0][0] - WEEK, arrivals[-1][0] + 2 * WEEK
        )
        if arrivals
        else []
    ):
        due_at, raw_count = run.delivery.fetched_at, raw_count + run.raw_rows
        final_count = run.final_rows if run.status == SUCCESS else final_count
        results.append(
            (
                due_at,
                get_latest_id(due_at),
                run.status,
                run.raw_rows,
                raw_count,
                final_count,
            )
        )
    count_fields = dict.fromkeys(["filas_raw", "raw_rows", "final_rows"], LONG)
    return create_local_dataframe(
        spark,
        results,
        build_schema(due_at=TIME, delivery_id=LONG, status=TEXT, **count_fields),
    )
