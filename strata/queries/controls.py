"""Control totals and data quality checks for the layers."""

from pyspark.sql import DataFrame, SparkSession

from strata.queries import inputs, sql
from strata.reports import controls
from strata.schemas import COPY_TIME, KEY, PAYLOAD

_LAYERS_SQL = f"""(
    SELECT 'raw' AS layer, {sql.KEYS}, fecha_copia FROM variant_raw
    UNION ALL SELECT 'int', {sql.KEYS}, fecha_copia FROM variant_int
    UNION ALL SELECT 'final', {sql.KEYS}, fecha_copia FROM {sql.FINAL}
)"""


def _load_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "raw": inputs.table(spark, data_dir, "variant_raw"),
        "int": inputs.table(spark, data_dir, "variant_int"),
        "final": inputs.final(spark, data_dir, keep=[]),
    }


CONTROL_TOTALS_SQL = f"""
SELECT names.layer, count(calls.layer) AS total_records, count(DISTINCT id || muestra || resultado) AS unique_keys,
    max(fecha_copia) AS latest_update
FROM (VALUES ('raw'), ('int'), ('final')) names(layer) LEFT JOIN {_LAYERS_SQL} calls ON names.layer = calls.layer
GROUP BY names.layer
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct concatenated key count and latest update time of RAW, INT and FINAL."""
    return controls.report_per_layer(controls.totals, _load_layers(spark, data_dir))


DUPLICATE_KEYS_SQL = f"SELECT layer, {sql.KEYS}, count(*) AS cant FROM {_LAYERS_SQL} GROUP BY ALL HAVING cant > 1"


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys in each layer; FINAL must have none."""
    return controls.report_per_layer(
        controls.repeated_keys, _load_layers(spark, data_dir)
    )


STORED_FINAL_CHECK_SQL = f"""
SELECT {sql.KEYS}, count(*) AS cant, string_agg(DISTINCT ingestion_id, ',' ORDER BY ingestion_id) AS ingestion_ids,
    max(fecha_copia) AS latest_update
FROM variant_int GROUP BY ALL HAVING cant > 1
"""


def stored_final_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that `strata check` reports when FINAL was rebuilt as a plain copy of INT."""
    return controls.repeated_keys_with_runs(
        inputs.create_sandbox_store(spark, data_dir, final="variant_int").final.read()
    )


LATEST_RUNS_SQL = """
SELECT * EXCLUDE (ruta_gcs, archivo) FROM run_logs ORDER BY fecha_proceso DESC, ingestion_id LIMIT 10
"""


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs with their counts and errors."""
    return controls.get_recent_runs(inputs.table(spark, data_dir, "run_logs"))


RUN_METRICS_SQL = f"""
SELECT *, raw_total - final_count AS row_removed
FROM (SELECT (SELECT count(*) FROM variant_raw) AS raw_total, (SELECT count(*) FROM {sql.FINAL}) AS final_count)
"""


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table-level metrics that a run reports: RAW and FINAL row counts, and duplicates removed."""
    return controls.count_removed_rows(
        inputs.table(spark, data_dir, "variant_raw"),
        inputs.final(spark, data_dir, keep=[]),
    )


CONTROL_GAP_KEYS_SQL = f"""
SELECT {sql.KEYS}, if(key_text IS NULL, 'null_field', 'collision') AS reason, key_text,
    CASE WHEN key_text IS NOT NULL THEN count(*) OVER (PARTITION BY key_text) END AS sharing_keys
FROM (SELECT DISTINCT {sql.KEYS}, id || muestra || resultado AS key_text FROM variant_int)
QUALIFY key_text IS NULL OR sharing_keys > 1
"""


def control_gap_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose concatenation is null or collides, making `unique_keys` lower than FINAL's row count."""
    return controls.find_uncounted_keys(inputs.table(spark, data_dir, "variant_int"))


STORE_INTEGRITY_SQL = f"""
WITH r AS (SELECT {sql.KEYS}, max(fecha_copia) AS latest, bool_or({sql.HAS_INVALID_NUMBER}) AS bad FROM variant_raw GROUP BY ALL),
    i AS (SELECT {sql.KEYS}, max(fecha_copia) AS latest, count(*) AS copies FROM variant_int GROUP BY ALL),
    shared AS (SELECT r.latest AS in_raw, i.latest AS in_int FROM r JOIN i ON {sql.same(KEY, "r", "i")})
FROM (VALUES
    ('bad_number_in_raw', 'error', (SELECT count(*) FROM r WHERE bad)),
    ('int_payload_differs', 'error', (
        SELECT count(*) FROM {sql.newest(sql.TYPED_RAW)} a JOIN {sql.FINAL} b ON {sql.same((*KEY, COPY_TIME), "a", "b")}
        WHERE NOT {sql.same(PAYLOAD, "a", "b")})),
    ('never_merged', 'error', (SELECT count(*) FROM r) - (SELECT count(*) FROM shared)),
    ('int_behind_raw', 'error', (SELECT count(*) FROM shared WHERE in_raw > coalesce(in_int, '-infinity'))),
    ('int_ahead_of_raw', 'notice', (SELECT count(*) FROM shared WHERE in_int > coalesce(in_raw, '-infinity'))),
    ('absent_from_raw', 'notice', (SELECT count(*) FROM i) - (SELECT count(*) FROM shared)),
    ('repeated_in_int', 'notice', (SELECT count(*) FROM i WHERE copies > 1 AND {sql.HAS_COMPLETE_KEY})),
    ('inserted_by_every_merge', 'notice', (SELECT count(*) FROM r WHERE NOT ({sql.HAS_COMPLETE_KEY})))
) checks(check_name, severity, found)
"""


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run consistency checks between RAW and INT and return the number of keys flagged by each.

    An export has no FINAL table; on a store, `strata check` validates FINAL as well.
    """
    raw_df = inputs.table(spark, data_dir, "variant_raw")
    intermediate_df = inputs.table(spark, data_dir, "variant_int")
    return controls.check_integrity(raw_df, intermediate_df)
