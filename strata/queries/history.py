"""Historical and point-in-time queries, reconstructed from RAW."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.queries import inputs, sql
from strata.reports import history
from strata.schemas import KEY, PAYLOAD

MIDYEAR = datetime(2025, 7, 1)
YEAR_END = datetime(2026, 1, 1)

KEY_VERSION_HISTORY_SQL = f"""
WITH loads AS (
    FROM {sql.TYPED_RAW} WHERE fecha_copia IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {sql.KEYS}, fecha_copia ORDER BY {sql.NEWEST_FIRST}) = 1
), marked AS (
    SELECT *, row_number() OVER timeline = 1
        OR {sql.listed(PAYLOAD, '"{0}" IS DISTINCT FROM lag("{0}") OVER timeline', " OR ")} AS starts
    FROM loads WINDOW timeline AS (PARTITION BY {sql.KEYS} ORDER BY fecha_copia)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {sql.KEYS} ORDER BY fecha_copia) AS version_no FROM marked
)
SELECT {sql.KEYS}, version_no, {sql.PAYLOADS}, min(fecha_copia) AS valid_from,
    lead(min(fecha_copia)) OVER (PARTITION BY {sql.KEYS} ORDER BY version_no) AS valid_to, count(*) AS load_count
FROM numbered GROUP BY {sql.KEYS}, version_no, {sql.PAYLOADS}
"""


def key_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each key with their validity intervals (SCD Type 2)."""
    return history.build_key_versions(inputs.table(spark, data_dir, "variant_raw"))


def _as_of_sql(as_of: datetime) -> str:
    return sql.newest(f"(FROM {sql.TYPED_RAW} WHERE fecha_copia <= '{as_of}')")


FINAL_AS_OF_SQL = f"FROM {_as_of_sql(MIDYEAR)}"


def final_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of FINAL as of mid-2025."""
    return history.get_snapshot_as_of(
        inputs.table(spark, data_dir, "variant_raw"), MIDYEAR
    )


FINAL_SNAPSHOT_DIFF_SQL = f"""
SELECT {sql.listed(KEY, "b.{0}")}, if(a.fecha_copia IS NULL, 'added', 'changed') AS change_type,
    CASE WHEN a.fecha_copia IS NOT NULL THEN {sql.changed_columns("a", "b")} END AS changed_columns,
    a.fecha_copia AS old_time, b.fecha_copia AS new_time
FROM {_as_of_sql(YEAR_END)} b LEFT JOIN {_as_of_sql(MIDYEAR)} a ON {sql.same(KEY, "a", "b")}
WHERE a.fecha_copia IS NULL OR NOT {sql.same(PAYLOAD, "a", "b")}
"""


def final_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys added or changed in the second half of 2025, with their changed columns."""
    return history.get_changes_between(
        inputs.table(spark, data_dir, "variant_raw"), MIDYEAR, YEAR_END
    )


LOAD_GROWTH_HISTORY_SQL = f"""
WITH dated AS (
    SELECT fecha_copia::DATE AS copy_date, ({sql.KEYS}) AS business_key,
        row_number() OVER (PARTITION BY {sql.KEYS} ORDER BY fecha_copia NULLS FIRST) = 1 AS is_first
    FROM variant_raw
), dates AS (
    SELECT copy_date, count(*) AS loaded_rows, count(DISTINCT business_key) AS loaded_keys,
        count(*) FILTER (is_first) AS new_keys
    FROM dated GROUP BY ALL
)
SELECT *, (sum(loaded_rows) OVER so_far)::BIGINT AS raw_total, (sum(new_keys) OVER so_far)::BIGINT AS final_count,
    raw_total - final_count AS row_removed
FROM dates WINDOW so_far AS (ORDER BY copy_date NULLS FIRST)
"""


def load_growth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative counts of rows, keys and removed duplicates for each load date."""
    return history.compute_daily_growth(inputs.table(spark, data_dir, "variant_raw"))


SITE_SILENCES_SQL = """
WITH sent AS (
    SELECT DISTINCT origen, date_trunc('week', fecha_copia)::DATE AS week FROM variant_raw
    WHERE EXISTS (FROM run_logs WHERE filas_raw > 0
        AND date_trunc('second', fecha_copia) BETWEEN fecha_proceso - INTERVAL 1 HOUR AND fecha_proceso)
), steps AS (
    SELECT origen, week AS last_week, lead(week) OVER (PARTITION BY origen ORDER BY week) AS resumed_week FROM sent
    WHERE origen IS NOT NULL
)
SELECT steps.*, count(DISTINCT week) AS missed_weeks
FROM steps JOIN sent ON week > last_week AND week < coalesce(resumed_week, 'infinity') GROUP BY ALL
"""


def site_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery gaps: periods in which a source site was missing from the loads."""
    return history.find_delivery_gaps(
        inputs.table(spark, data_dir, "variant_raw"),
        inputs.table(spark, data_dir, "run_logs"),
    )
