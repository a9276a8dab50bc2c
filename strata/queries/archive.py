"""Replay, audit and erasure jobs on the archived files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from strata.plans.archive import audit_loads, replay_archive
from strata.plans.erasure import erase_samples
from strata.plans.layers import rebuild_final
from strata.queries import inputs, sql
from strata.schemas import DELIVERED

log = logging.getLogger(__name__)

_LOADS_SQL = "(SELECT DISTINCT * FROM run_logs WHERE filas_raw > 0)"
_CELLS_SQL = sql.listed(DELIVERED)

ARCHIVE_REPLAY_SQL = f"""
WITH {sql.ARCHIVED_FILES}
SELECT {sql.CALLS} FROM (
    SELECT * REPLACE (coalesce(fecha_proceso, fecha_copia) AS fecha_copia)
    FROM accepted_rows LEFT JOIN {_LOADS_SQL} ON ruta_gcs = archive_uri
    WHERE fecha_proceso IS NOT NULL OR archive_uri NOT IN (SELECT ruta_gcs FROM run_logs)
)
"""


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weekly loads from LOGS and the archive into a new store and return its RAW table."""
    store = inputs.create_sandbox_store(spark, data_dir)
    files = inputs.write_archived_files(spark, data_dir, store.archive)
    for replay in replay_archive(
        store, inputs.table(spark, data_dir, "run_logs"), files
    ):
        log.info("%s", replay)
    return store.raw.read()


ARCHIVE_AUDIT_SQL = f"""
WITH {sql.ARCHIVED_FILES},
sides AS (
    SELECT ingestion_id, {_CELLS_SQL}, 1 AS a, 0 AS r FROM accepted_rows JOIN {_LOADS_SQL} ON ruta_gcs = archive_uri
    UNION ALL SELECT loaded_by, {_CELLS_SQL}, 0, 1
    FROM variant_raw JOIN {sql.loading_runs("variant_raw")} USING (fecha_copia)
), sums AS (
    SELECT ingestion_id, sum(least(a, r))::BIGINT AS matched, sum(a)::BIGINT AS in_archive, sum(r)::BIGINT AS in_raw
    FROM (SELECT ingestion_id, {_CELLS_SQL}, sum(a) AS a, sum(r) AS r FROM sides GROUP BY ALL) GROUP BY ingestion_id
)
SELECT ingestion_id,
    CASE WHEN ruta_gcs NOT IN (SELECT archive_uri FROM archive_files) THEN 'no_file'
        WHEN coalesce(in_archive, 0) = 0 THEN 'damaged' WHEN in_raw = 0 THEN 'not_in_raw'
        WHEN in_archive + in_raw > 2 * matched THEN 'differs' ELSE 'match' END AS verdict,
    coalesce(matched, 0) AS matched_rows, coalesce(in_archive - matched, 0) AS archive_only,
    coalesce(in_raw - matched, 0) AS raw_only
FROM {_LOADS_SQL} LEFT JOIN sums USING (ingestion_id)
"""


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged load's rows in RAW exactly match its archived file."""
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw", logs="run_logs")
    return audit_loads(
        store, inputs.write_archived_files(spark, data_dir, store.archive)
    )


_FOLDED_SQL = "nfc_normalize(lower(trim(muestra, ' ')))"
_PLACES_SQL = {
    "raw": "variant_raw",
    "int": "variant_int",
    "final": sql.FINAL,
    "archive": "file_rows",
}
_REMOVED_SQL = ", ".join(
    f"(SELECT count(*) FROM {relation} WHERE {_FOLDED_SQL} = folded) AS {target}_removed"
    for target, relation in _PLACES_SQL.items()
)

SAMPLE_ERASURE_SQL = f"""
WITH {sql.ARCHIVED_FILES}
SELECT folded AS muestra, requested_at, {_REMOVED_SQL}
FROM (SELECT {_FOLDED_SQL} AS folded, min(requested_at) AS requested_at FROM withdrawn_samples GROUP BY ALL)
WHERE folded <> ''
"""


def sample_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the withdrawn samples from all layers and the archive, and count the rows removed from each."""
    store = inputs.create_sandbox_store(
        spark, data_dir, "variant_raw", "variant_int", logs="run_logs"
    )
    rebuild_final(store)
    inputs.write_archived_files(spark, data_dir, store.archive)
    return erase_samples(
        store,
        inputs.table(spark, data_dir, "withdrawn_samples"),
        inputs.create_sandbox_store(spark, data_dir),
    )
