"""Queries that validate, archive and load files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from strata.operators.validation import FAULT_MESSAGES, parse_records, validate_files
from strata.plans.loading import (
    load_files,
    load_valid_records,
    load_history,
    resume_history,
)
from strata.queries import inputs, sql
from strata.reports.deliveries import find_file_overlaps
from strata.schemas import DELIVERED
from strata.session import new_scratch_path
from strata.sources.deliveries import archive_records

log = logging.getLogger(__name__)

HISTORY_BACKFILL_SQL = f"WITH {sql.HISTORY_FILE} FROM history"


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store from the historical file and return RAW."""
    store = inputs.create_sandbox_store(spark, data_dir)
    with inputs.refusal_logged():
        log.info(
            "Loaded %d rows", load_history(store, inputs.history_file(spark, data_dir))
        )
    return store.raw.read()


BACKFILL_RESUME_SQL = (
    f"WITH {sql.HISTORY_FILE} FROM history EXCEPT ALL FROM variant_raw"
)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a partially applied backfill and return the rows appended to RAW."""
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw")
    initial_snapshot = store.raw.snapshot()
    with inputs.refusal_logged():
        log.info("%s", resume_history(store, inputs.history_file(spark, data_dir)))
    return store.raw.read_added(initial_snapshot)


RAW_LOAD_SQL = f"WITH {sql.PENDING_FILES} SELECT {sql.CALLS} FROM accepted_rows"


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending files and return the rows appended to RAW."""
    store = inputs.create_sandbox_store(spark, data_dir)
    for delivery, result in load_files(
        store, inputs.write_pending_files(spark, data_dir)
    ).items():
        log.info(
            "%s: %s", delivery.source_file, result.error or f"{result.row_count} rows"
        )
    return store.raw.read()


DELIVERY_VALIDATION_SQL = f"""
WITH {sql.PENDING_FILES}
SELECT delivery_id, fault, missing_columns, row_count,
    CASE fault {" ".join(f"WHEN '{error_code}' THEN $${message}$$" for error_code, message in FAULT_MESSAGES.items())} END
        || if(fault = 'MISSING_COLUMNS', ': ' || missing_columns, '') AS error
FROM verdicts
"""


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending file and report the first check it fails, if any."""
    headers_df, records_df = inputs.read_pending_tables(spark, data_dir)
    return validate_files(headers_df, parse_records(headers_df, records_df)).drop(
        "has_bad_number"
    )


DELIVERY_ARCHIVE_SQL = """
SELECT delivery_id, 'raw/' || strftime(fetched_at, '%Y/%m/%d/') || ingestion_id || '.csv' AS archive_path,
    (strlen(header_line) + 1 + count(record_id) + coalesce(sum(strlen(record_text)), 0))::BIGINT AS size_bytes,
    count(record_id) AS record_count
FROM deliveries LEFT JOIN delivery_records USING (delivery_id)
WHERE header_line IS NOT NULL
GROUP BY delivery_id, fetched_at, ingestion_id, header_line
"""


def delivery_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every non-empty pending file, valid or not, and list the archived files."""
    return archive_records(
        new_scratch_path(spark, "archive"), *inputs.read_pending_tables(spark, data_dir)
    )


RECORD_QUARANTINE_LOAD_SQL = f"""
WITH {sql.PENDING_FILES}
SELECT record_id, delivery_id, CASE
    WHEN repeats_name OR missing_columns <> '' THEN 'BAD_HEADER'
    WHEN too_long THEN 'TOO_MANY_FIELDS'
    WHEN id IS NULL THEN 'EMPTY_ID'
    WHEN muestra IS NULL THEN 'EMPTY_MUESTRA'
    WHEN resultado IS NULL THEN 'EMPTY_RESULTADO'
    WHEN {sql.BAD_POS} THEN 'BAD_POS'
    WHEN {sql.BAD_QUAL} THEN 'BAD_QUAL'
    ELSE 'LOADED' END AS outcome
FROM file_rows
"""


def record_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from all pending files, quarantine the rest, and return each record's outcome."""
    return load_valid_records(
        inputs.create_sandbox_store(spark, data_dir),
        *inputs.read_pending_tables(spark, data_dir),
    )


DELIVERY_OVERLAP_SQL = f"""
WITH {sql.PENDING_FILES},
contents AS (
    SELECT delivery_id, fetched_at, list(DISTINCT to_json([{sql.KEYS}])::TEXT) AS key_set,
        list(DISTINCT to_json([{sql.listed(DELIVERED)}])::TEXT) AS row_set
    FROM accepted_rows GROUP BY ALL
)
SELECT a.delivery_id AS earlier_id, b.delivery_id AS later_id,
    len(list_intersect(a.key_set, b.key_set)) AS shared_keys, len(list_intersect(a.row_set, b.row_set)) AS shared_rows,
    list_sort(a.row_set) = list_sort(b.row_set) AS same_content
FROM contents a JOIN contents b ON (a.fetched_at, a.delivery_id) < (b.fetched_at, b.delivery_id)
WHERE shared_keys > 0
"""


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key and row overlap between accepted files and flag duplicate deliveries."""
    return find_file_overlaps(*inputs.read_pending_tables(spark, data_dir))
