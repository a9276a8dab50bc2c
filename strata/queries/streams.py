"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from strata.queries import inputs, sql
from strata.session import new_scratch_path
from strata.streaming.files import register_delivery, start_ingest_stream
from strata.streaming.rows import (
    CastRoutingSink,
    ErrorAlerts,
    LatestCallsSink,
    WeeklyQualitySink,
)

STREAM_FILE_INGEST_SQL = f"""
WITH {sql.PENDING_FILES}
SELECT {sql.CALLS}, ingestion_id, source_file FROM {sql.newest(sql.typed("accepted_rows"), with_lineage=True)}
"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending files from a landing directory into a new store and return FINAL."""
    store = inputs.create_sandbox_store(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    if deliveries := inputs.write_pending_files(spark, data_dir, landing_dir):
        for delivery in deliveries:
            register_delivery(spark, delivery)
        start_ingest_stream(store, landing_dir).awaitTermination()
    return store.final.read()


STREAM_FINAL_UPSERT_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {sql.KEYS}) AS rows_seen FROM {sql.TYPED_RAW})
FROM {sql.newest("counted")}
"""


def stream_final_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream RAW and upsert the latest row for each key."""
    sink = LatestCallsSink(spark, new_scratch_path(spark, "stream"))
    sink.start(inputs.stream(spark, data_dir, "variant_raw")).awaitTermination()
    return sink.read()


STREAM_CAST_ROUTING_SQL = f"""
SELECT DISTINCT *, if({sql.HAS_INVALID_NUMBER}, 'quarantine', 'typed') AS route,
    CASE WHEN {sql.BAD_POS} AND {sql.BAD_QUAL} THEN 'pos,qual' WHEN {sql.BAD_POS} THEN 'pos'
        WHEN {sql.BAD_QUAL} THEN 'qual' END AS bad_columns
FROM stalled_raw
"""


def stream_cast_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stalled history, deduplicate it, and route each row to the typed or quarantine table."""
    sink = CastRoutingSink(spark, new_scratch_path(spark, "stream"))
    sink.start(inputs.stream(spark, data_dir, "stalled_raw")).awaitTermination()
    return sink.routed_rows()


STREAM_WEEKLY_QUALITY_SQL = f"""
SELECT date_trunc('week', fecha_copia)::TIMESTAMP AS week_start, origen, count(*) AS row_count,
    count(*) FILTER ({sql.HAS_MISSING_KEY}) AS keyless_rows, count(*) FILTER (qual IS NULL) AS null_qual_rows,
    count(*) FILTER ("filter" = 'PASS') AS pass_rows
FROM variant_raw WHERE fecha_copia IS NOT NULL GROUP BY ALL
"""


def stream_weekly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream RAW and aggregate volume and completeness metrics by week and site."""
    sink = WeeklyQualitySink(spark, new_scratch_path(spark, "stream"))
    sink.start(inputs.stream(spark, data_dir, "variant_raw")).awaitTermination()
    return sink.table.read()


STREAM_ERROR_ALERTS_SQL = """
SELECT DISTINCT ingestion_id, fecha_proceso, filas_raw, error,
    CASE WHEN filas_raw > 0 THEN 'after_load' WHEN ruta_gcs LIKE '%/N/A' THEN 'before_archive' ELSE 'load' END AS stage
FROM run_logs WHERE status = 'ERROR'
"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream LOGS and emit one alert for each failed run."""
    sink = ErrorAlerts(spark, new_scratch_path(spark, "stream"))
    sink.start(inputs.stream(spark, data_dir, "run_logs")).awaitTermination()
    return sink.table.read()
