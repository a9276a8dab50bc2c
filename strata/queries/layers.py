"""Queries that merge into INT and build and read FINAL."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.plans.layers import (
    Lineage,
    merge_batch,
    merge_history,
    rebuild_final,
    refresh_from_raw,
)
from strata.queries import inputs, sql
from strata.queries.inputs import NEXT_RUN, NEXT_RUN_AT
from strata.reports.controls import report_per_layer, rows_per_day
from strata.session import run_in_parallel

log = logging.getLogger(__name__)

REFRESH = Lineage("refresh-1", "refresh")
THIRD_QUARTER = (datetime(2025, 7, 1), datetime(2025, 10, 1))

INT_MERGE_SQL = f"FROM {sql.merged(sql.merge_source('variant_raw', *NEXT_RUN, sql.all_numbers_valid('variant_raw')))}"


def int_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full raw history into INT and return INT, unchanged if RAW contains an invalid number."""
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw", "variant_int")
    with inputs.refusal_logged():
        merge_history(store, NEXT_RUN)
    return store.intermediate.read()


INT_MERGE_LENIENT_SQL = f"FROM {sql.merged(sql.merge_source('stalled_raw', *NEXT_RUN))}"


def int_merge_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return INT after merging the stalled history into it, casting invalid numbers to null."""
    store = inputs.create_sandbox_store(spark, data_dir, "stalled_raw", "variant_int")
    merge_history(store, NEXT_RUN, lenient=True)
    return store.intermediate.read()


INT_MERGE_INCREMENTAL_SQL = f"""
WITH batch AS {sql.APPENDED_BATCH}, source AS {sql.merge_source("batch", *NEXT_RUN, sql.all_numbers_valid("batch"))}
FROM {sql.merged("(FROM source)", "(t.fecha_copia IS NULL OR t.fecha_copia <= s.fecha_copia)")}
"""


def int_merge_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the weekly batch into INT and return INT, unchanged if the batch is invalid."""
    store = inputs.create_sandbox_store(spark, data_dir, intermediate="variant_int")
    with inputs.refusal_logged():
        merge_batch(
            store, inputs.table(spark, data_dir, "weekly_batch"), NEXT_RUN_AT, NEXT_RUN
        )
    return store.intermediate.read()


FINAL_REBUILD_SQL = f"FROM {sql.FINAL}"


def final_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild FINAL from INT and return it."""
    store = inputs.create_sandbox_store(spark, data_dir, intermediate="variant_int")
    log.info("FINAL has %d rows", rebuild_final(store))
    return store.final.read()


FINAL_DATE_RANGE_READ_SQL = f"""
FROM {sql.FINAL} WHERE fecha_copia >= '{THIRD_QUARTER[0]}' AND fecha_copia < '{THIRD_QUARTER[1]}'
"""


def final_date_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FINAL rows last updated in Q3 2025, reading only the matching date partitions."""
    store = inputs.create_sandbox_store(spark, data_dir, intermediate="variant_int")
    rebuild_final(store)
    return store.final.read_between(*THIRD_QUARTER)


FULL_REFRESH_SQL = f"FROM {sql.merge_source('variant_raw', *REFRESH, sql.all_numbers_valid('variant_raw'))}"


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild FINAL from the raw history alone. The result is empty if RAW contains an invalid number."""
    store = inputs.create_sandbox_store(spark, data_dir, "variant_raw")
    with inputs.refusal_logged():
        refresh_from_raw(store, REFRESH)
    return store.final.read()


DATE_PARTITION_COUNTS_SQL = f"""
SELECT layer, moment::DATE AS partition_date, count(*) AS row_count FROM (
    SELECT 'raw' AS layer, fecha_copia AS moment FROM variant_raw
    UNION ALL SELECT 'int', fecha_copia FROM variant_int
    UNION ALL SELECT 'final', fecha_copia FROM {sql.FINAL}
    UNION ALL SELECT 'logs', fecha_proceso FROM run_logs
) GROUP BY ALL
"""


def date_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four layers partitioned by date and count the rows in each partition."""
    layers = inputs.create_sandbox_store(spark, data_dir).layers
    layer_dfs = {
        "raw": inputs.table(spark, data_dir, "variant_raw"),
        "int": inputs.table(spark, data_dir, "variant_int"),
        "final": inputs.final(spark, data_dir),
        "logs": inputs.table(spark, data_dir, "run_logs"),
    }
    run_in_parallel(
        spark, *(partial(layers[name].append, df) for name, df in layer_dfs.items())
    )
    return report_per_layer(rows_per_day, layers)
