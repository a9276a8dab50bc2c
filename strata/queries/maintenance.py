"""Repair, rollback, retention, compaction, backup and consolidation of raw histories."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strata.plans import maintenance
from strata.plans.layers import Lineage
from strata.queries import inputs, sql
from strata.schemas import DELIVERED, KEY
from strata.session import new_scratch_path
from strata.sources.history import read_backup

REPAIR = Lineage("repair-1", "repair")
ROLLBACK = Lineage("rollback-1", "rollback")
CONSOLIDATION = Lineage("consolidation-1", "consolidation")
ROLLBACK_DAY = date(2025, 7, 14)
RETAIN_FROM = datetime(2025, 7, 1)

RAW_REPAIR_RESUME_SQL = f"FROM {sql.merge_source(f'(FROM stalled_raw WHERE NOT {sql.HAS_INVALID_NUMBER})', *REPAIR)}"


def raw_repair_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid numbers in the stalled store, rerun the merge, and return FINAL."""
    store = inputs.create_sandbox_store(spark, data_dir, "stalled_raw")
    maintenance.repair_and_resume(store, REPAIR)
    return store.final.read()


LOAD_ROLLBACK_SQL = f"""
WITH withdrawn AS (
    SELECT {sql.KEYS}, count(*) AS withdrawn_rows
    FROM variant_raw WHERE fecha_copia::DATE = '{ROLLBACK_DAY}' GROUP BY ALL
), rest AS (SELECT *, true AS remains FROM {sql.TYPED_RAW} WHERE fecha_copia::DATE IS DISTINCT FROM '{ROLLBACK_DAY}')
SELECT r.* EXCLUDE (remains) REPLACE ({sql.listed(KEY, "w.{0} AS {0}")}),
    CASE WHEN remains IS NULL THEN 'deleted' WHEN fecha_copia::DATE > '{ROLLBACK_DAY}' THEN 'unaffected'
        ELSE 'restored' END AS outcome,
    withdrawn_rows
FROM withdrawn w LEFT JOIN {sql.newest("rest")} r ON {sql.same(KEY, "w", "r")}
"""


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the loads of 14 July 2025 and return the outcome for each key they contained."""
    return maintenance.roll_back_day(
        inputs.create_sandbox_store(spark, data_dir, "variant_raw"),
        ROLLBACK_DAY,
        ROLLBACK,
    )


RAW_RETENTION_SQL = f"""
SELECT fecha_copia::DATE AS copy_date, count(*) FILTER (expired IS NOT TRUE) AS kept_rows,
    count(*) FILTER (expired) AS expired_rows
FROM (
    SELECT fecha_copia,
        fecha_copia < '{RETAIN_FROM}' AND fecha_copia < max(fecha_copia) OVER (PARTITION BY {sql.KEYS}) AS expired
    FROM variant_raw
) GROUP BY ALL
"""


def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move superseded rows from before July 2025 to the cold table, and count kept and expired rows per date."""
    return maintenance.expire_superseded(
        inputs.create_sandbox_store(spark, data_dir, "variant_raw"), RETAIN_FROM
    )


RAW_COMPACTION_SQL = f"""
SELECT {sql.listed(DELIVERED)}, count(*) AS copies, min(fecha_copia) AS first_copy, max(fecha_copia) AS last_copy
FROM variant_raw GROUP BY ALL
"""


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw history by deduplicating rows from resent files and retries."""
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw")
    maintenance.compact_raw(store)
    return store.compacted.read()


RAW_BACKUP_EXPORT_SQL = f"""
SELECT * REPLACE ({sql.listed(DELIVERED, '''nullif("{0}", '') AS "{0}" ''')}) FROM variant_raw
"""


def raw_backup_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the raw history as CSV and return the rows read back from the backup."""
    backup_path = new_scratch_path(spark, "backup")
    maintenance.export_raw(
        inputs.create_sandbox_store(spark, data_dir, "variant_raw"), backup_path
    )
    return read_backup(spark, backup_path)


STORE_CONSOLIDATION_SQL = f"""
WITH combined AS (FROM variant_raw UNION ALL (FROM stalled_raw EXCEPT ALL FROM variant_raw)),
    counted AS (SELECT *, count(*) OVER (PARTITION BY {sql.KEYS}) AS raw_rows FROM {sql.typed("combined")})
SELECT {sql.CALLS}, CASE
    WHEN NOT EXISTS (FROM stalled_raw r WHERE {sql.same(KEY, "r", "n")}) THEN 'main'
    WHEN NOT EXISTS (FROM variant_raw r WHERE {sql.same(KEY, "r", "n")}) THEN 'second'
    ELSE 'both' END AS found_in, raw_rows
FROM {sql.newest("counted")} n
"""


def store_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the two raw histories into a new store and return each key's latest row and source."""
    main_df = inputs.table(spark, data_dir, "variant_raw")
    second_df = inputs.table(spark, data_dir, "stalled_raw")
    return maintenance.consolidate(
        inputs.create_sandbox_store(spark, data_dir), main_df, second_df, CONSOLIDATION
    )
