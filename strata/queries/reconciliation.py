"""Queries that audit deduplication and preview the next merge."""

from pyspark.sql import DataFrame, SparkSession

from strata.queries import inputs, sql
from strata.queries.inputs import NEXT_RUN_AT
from strata.reports import reconciliation
from strata.schemas import COPY_TIME, KEY, PAYLOAD

MERGE_CHANGE_FEED_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {sql.KEYS}) AS copies FROM {sql.TYPED_RAW}),
compared AS (
    SELECT {sql.listed(KEY, "coalesce(w.{0}, t.{0}) AS {0}")},
        coalesce(max(copies), 0) AS raw_rows, count(ingestion_id) AS int_rows,
        bool_or(t.fecha_copia > coalesce(w.fecha_copia, '-infinity')) AS is_later,
        bool_and({sql.same((*PAYLOAD, COPY_TIME), "w", "t")}) AS is_same
    FROM {sql.newest("counted")} w FULL JOIN variant_int t ON {sql.same(KEY, "w", "t")}
    GROUP BY ALL
)
SELECT {sql.KEYS}, CASE WHEN raw_rows = 0 THEN 'keep' WHEN int_rows = 0 OR NOT ({sql.HAS_COMPLETE_KEY}) THEN 'insert'
    WHEN is_later THEN 'regress' WHEN is_same THEN 'restamp' ELSE 'update' END AS effect, raw_rows, int_rows
FROM compared
"""


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action that the next merge would apply to each key."""
    raw_df = inputs.table(spark, data_dir, "variant_raw")
    intermediate_df = inputs.table(spark, data_dir, "variant_int")
    return reconciliation.preview_merge_actions(raw_df, intermediate_df)


MERGE_COLUMN_IMPACT_SQL = f"WITH w AS {sql.newest(sql.TYPED_RAW)}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (t."{name}" IS NOT DISTINCT FROM w."{name}") AS unchanged,
        count(t."{name}") FILTER (w."{name}" IS NULL) AS wiped, count(w."{name}") FILTER (t."{name}" IS NULL) AS filled,
        count(*) - unchanged - wiped - filled AS changed
    FROM variant_int t JOIN w USING ({sql.KEYS})""" for name in PAYLOAD
)


def merge_column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that the next merge would change, fill or set to null."""
    raw_df = inputs.table(spark, data_dir, "variant_raw")
    intermediate_df = inputs.table(spark, data_dir, "variant_int")
    return reconciliation.compute_column_impact(raw_df, intermediate_df)


REMOVED_DUPLICATES_SQL = f"""
WITH w AS {sql.newest(sql.TYPED_RAW)}, r AS (FROM {sql.TYPED_RAW} EXCEPT ALL FROM w)
SELECT r.*, CASE
    WHEN {sql.same((*PAYLOAD, COPY_TIME), "r", "w")} THEN 'copy'
    WHEN {sql.same((COPY_TIME,), "r", "w")} THEN 'tie'
    WHEN {sql.same(PAYLOAD, "r", "w")} THEN 'resent'
    ELSE 'superseded' END AS reason, w.fecha_copia AS winner_time
FROM r JOIN w ON {sql.same(KEY, "r", "w")}
"""


def removed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows dropped by deduplication, with the reason for each."""
    return reconciliation.find_dropped_rows(
        inputs.table(spark, data_dir, "variant_raw")
    )


TIE_CONFLICTS_SQL = f"""
SELECT {sql.KEYS}, fecha_copia, count(*) AS tied_rows, count(DISTINCT ({sql.PAYLOADS})) AS payloads,
    concat_ws(',', {sql.listed(PAYLOAD, '''CASE WHEN count(DISTINCT ["{0}"]) > 1 THEN '{0}' END''')})
        AS differing_columns
FROM (FROM {sql.TYPED_RAW} QUALIFY rank() OVER (PARTITION BY {sql.KEYS} ORDER BY fecha_copia DESC NULLS LAST) = 1)
GROUP BY {sql.KEYS}, fecha_copia HAVING payloads > 1
"""


def tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys with conflicting rows in their latest load."""
    return reconciliation.find_conflicting_ties(
        inputs.table(spark, data_dir, "variant_raw")
    )


BATCH_PREVIEW_SQL = f"""
WITH batch AS (SELECT *, TIMESTAMP '{NEXT_RUN_AT}' AS fecha_copia FROM {sql.BATCH} WHERE {sql.HAS_COMPLETE_KEY})
SELECT {sql.KEYS},
    CASE WHEN ingestion_id IS NULL THEN 'added' WHEN a.fecha_copia > b.fecha_copia THEN 'stored_is_later'
        WHEN NOT {sql.same(PAYLOAD, "a", "b")} THEN 'changed' WHEN a.fecha_copia = b.fecha_copia THEN 'unchanged'
        ELSE 'resent' END AS change_type,
    CASE WHEN change_type <> 'added' THEN nullif({sql.changed_columns("a", "b")}, '') END AS changed_columns,
    a.fecha_copia AS old_time, b.fecha_copia AS new_time
FROM {sql.newest(sql.typed("batch"))} b LEFT JOIN {sql.FINAL} a USING ({sql.KEYS})
"""


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complete key in the weekly batch with FINAL before the batch is loaded."""
    batch_df = inputs.table(spark, data_dir, "weekly_batch")
    return reconciliation.compare_batch_to_final(
        batch_df, NEXT_RUN_AT, inputs.table(spark, data_dir, "variant_int")
    )
