"""Queries that audit the run log and reconcile it with the stored rows."""

from pyspark.sql import DataFrame, SparkSession

from strata.queries import inputs, sql
from strata.reports import runs
from strata.schemas import COPY_TIME, KEY

LINEAGE_REPAIR_SQL = f"""
SELECT {sql.KEYS}, fecha_copia, ingestion_id, loaded_by, loaded_file, archive_path
FROM variant_int LEFT JOIN {sql.loading_runs("variant_int")} USING (fecha_copia)
"""


def lineage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the run and file that originally loaded each INT row, since every merge overwrites its lineage."""
    calls_df = inputs.table(spark, data_dir, "variant_int").select(
        *KEY, COPY_TIME, "ingestion_id"
    )
    return runs.with_loading_run(calls_df, inputs.table(spark, data_dir, "run_logs"))


LOG_RAW_RECONCILIATION_SQL = f"""
WITH stored AS (
    SELECT loaded_by, count(*) AS n FROM variant_raw LEFT JOIN {sql.loading_runs("variant_raw")} USING (fecha_copia)
    GROUP BY ALL
)
SELECT ingestion_id, filas_raw, coalesce(n, 0) AS stored_rows,
    coalesce(['fewer', 'match', 'more'][sign(stored_rows - filas_raw) + 2], 'unlogged') AS verdict
FROM (SELECT DISTINCT * FROM run_logs WHERE filas_raw > 0) FULL JOIN stored ON ingestion_id = loaded_by
"""


def log_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged row count with its actual row count in RAW."""
    raw_df = inputs.table(spark, data_dir, "variant_raw")
    logs_df = inputs.table(spark, data_dir, "run_logs")
    return runs.reconcile_row_counts(raw_df, logs_df)


LINEAGE_TRACE_SQL = f"""
SELECT ingestion_id, count(*) AS final_rows, min(fecha_copia) AS oldest_copy, max(fecha_copia) AS newest_copy,
    status IS NOT NULL AS logged, fecha_proceso, status, ruta_gcs
FROM {sql.FINAL} LEFT JOIN (SELECT DISTINCT * FROM run_logs) USING (ingestion_id) GROUP BY ALL
"""


def lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace FINAL rows to the logged runs and archived files referenced by their lineage."""
    final_df = inputs.final(spark, data_dir, keep=["ingestion_id"])
    return runs.trace_lineage(final_df, inputs.table(spark, data_dir, "run_logs"))


FAILURE_STREAKS_SQL = """
WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (ORDER BY fecha_proceso, ingestion_id) AS successes
    FROM (SELECT DISTINCT * FROM run_logs)
)
SELECT first(f.ingestion_id ORDER BY f.fecha_proceso, f.ingestion_id) AS first_ingestion_id,
    min(f.fecha_proceso) AS started_at, first(f.error ORDER BY f.fecha_proceso, f.ingestion_id) AS first_error,
    count(*) AS failed_runs, sum(f.filas_raw)::BIGINT AS appended_rows, min(s.fecha_proceso) AS recovered_at,
    date_diff('second', started_at, recovered_at) AS outage_seconds
FROM numbered f LEFT JOIN numbered s ON s.status = 'SUCCESS' AND s.successes = f.successes + 1
WHERE f.status <> 'SUCCESS' GROUP BY f.successes
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into outages and report the time to recovery."""
    return runs.find_outages(inputs.table(spark, data_dir, "run_logs"))


SCHEDULE_COMPLIANCE_SQL = """
WITH runs AS (
    SELECT DISTINCT *, date_trunc('week', fecha_proceso - INTERVAL 5 HOUR) + INTERVAL 5 HOUR AS due_at FROM run_logs
), weeks AS (SELECT unnest(generate_series(min(due_at), max(due_at), INTERVAL 7 DAY)) AS due_at FROM runs)
SELECT due_at, count(status) AS run_count, count(*) FILTER (status = 'SUCCESS') AS success_count,
    CASE WHEN run_count = 0 THEN 'missed' WHEN success_count = 0 THEN 'failed' ELSE 'ok' END AS verdict,
    date_diff('second', due_at, min(fecha_proceso) FILTER (status = 'SUCCESS')) AS delay_seconds
FROM weeks LEFT JOIN runs USING (due_at) GROUP BY due_at
"""


def schedule_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the job ran in each scheduled week and the delay until its first success."""
    return runs.check_weekly_schedule(inputs.table(spark, data_dir, "run_logs"))
