"""Data quality checks for the weekly batch and the stored layers."""

from pyspark.sql import DataFrame, SparkSession

from strata.functions.text import NULL_MARKERS, replace_null_markers
from strata.queries import inputs, sql
from strata.reports import quality
from strata.reports.controls import report_per_layer
from strata.schemas import DELIVERED, KEY

NULL_MARKER_COUNTS_SQL = f"""
SELECT column_name, marker, count(*) AS cell_count
FROM weekly_batch UNPIVOT INCLUDE NULLS (marker FOR column_name IN ({sql.listed(DELIVERED)}))
WHERE marker IS NULL OR marker IN {NULL_MARKERS} GROUP BY ALL
"""


def null_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the weekly batch that the loader converts to null, by column and marker."""
    return quality.count_null_markers(inputs.table(spark, data_dir, "weekly_batch"))


KEY_QUALITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS key_field, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
        count(*) FILTER (regexp_full_match({name}, ' +')) AS space_count, count(*) FILTER ({name} = '.') AS dot_count,
        null_count + empty_count = 0 AS passes
    FROM {table}"""
    for layer, table in {
        "batch": sql.BATCH,
        "raw": "variant_raw",
        "int": "variant_int",
    }.items()
    for name in KEY
)


def key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, space-only and "." key values in the weekly batch, RAW and INT."""
    layer_dfs = {
        "batch": replace_null_markers(
            inputs.table(spark, data_dir, "weekly_batch"), KEY
        ),
        "raw": inputs.table(spark, data_dir, "variant_raw"),
        "int": inputs.table(spark, data_dir, "variant_int"),
    }
    return report_per_layer(quality.key_field_checks, layer_dfs)


CAST_FAILURES_SQL = f"""
SELECT column_name, bad_value, count(*) AS row_count, min(fecha_copia) AS first_seen, max(fecha_copia) AS last_seen
FROM (
    SELECT 'pos' AS column_name, pos AS bad_value, fecha_copia FROM stalled_raw WHERE {sql.BAD_POS}
    UNION ALL SELECT 'qual', qual, fecha_copia FROM stalled_raw WHERE {sql.BAD_QUAL}
) GROUP BY ALL
"""


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that fail numeric casting and block every merge in the stalled store."""
    return quality.find_invalid_numbers(inputs.table(spark, data_dir, "stalled_raw"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
        count(v) AS distinct_count, min(length(v)) AS min_length, max(length(v)) AS max_length,
        first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT "{name}" AS v, count(*) AS n FROM variant_raw GROUP BY ALL)"""
    for name in DELIVERED
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of RAW: null and distinct counts, length range and most frequent value."""
    return quality.profile_columns(inputs.table(spark, data_dir, "variant_raw"))


BATCH_DRIFT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, sum(abs(batch_share - raw_share)) / 2 AS distance,
        count(*) FILTER (raw_rows = 0) AS new_values,
        coalesce(sum(batch_rows) FILTER (raw_rows = 0), 0)::BIGINT AS new_value_rows,
        count(*) FILTER (batch_rows = 0) AS absent_values
    FROM (
        SELECT sum(b) AS batch_rows, sum(1 - b) AS raw_rows, sum(b) / nullif(sum(sum(b)) OVER (), 0) AS batch_share,
            sum(1 - b) / nullif(sum(sum(1 - b)) OVER (), 0) AS raw_share
        FROM (SELECT "{name}" AS v, 1 AS b FROM {sql.BATCH} UNION ALL SELECT "{name}", 0 FROM variant_raw) GROUP BY v
    )""" for name in quality.CATEGORY_COLUMNS)


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in categorical columns between the weekly batch and the raw history."""
    batch_df = replace_null_markers(
        inputs.table(spark, data_dir, "weekly_batch"), quality.CATEGORY_COLUMNS
    )
    return quality.compute_drift(batch_df, inputs.table(spark, data_dir, "variant_raw"))


ORIGIN_SCORECARD_SQL = f"""
SELECT origen, count(*) AS raw_rows, count(*) - count(DISTINCT ({sql.CALLS})) AS repeated_rows,
    count(*) FILTER ({sql.HAS_MISSING_KEY}) AS keyless_rows, coalesce(any_value(survivors), 0) AS surviving_rows,
    1 - surviving_rows / raw_rows AS removed_share, max(fecha_copia) AS last_copy
FROM variant_raw LEFT JOIN (SELECT origen AS site, count(*) AS survivors FROM {sql.newest(sql.TYPED_RAW)} GROUP BY ALL)
    ON origen IS NOT DISTINCT FROM site
GROUP BY origen
"""


def origin_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, rows with missing keys and rows retained after deduplication for each source site."""
    return quality.build_site_scorecard(inputs.table(spark, data_dir, "variant_raw"))


KEY_SPELLING_VARIANTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {sql.listed(KEY, "folded_{0}")}) AS spellings
FROM (
    SELECT {sql.KEYS}, {sql.listed(KEY, "nfc_normalize(lower(trim({0}, ' '))) AS folded_{0}")}, count(*) AS row_count
    FROM variant_raw WHERE {sql.HAS_COMPLETE_KEY} GROUP BY ALL
) QUALIFY spellings > 1
"""


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that deduplication misses because they differ only in case, padding or Unicode form."""
    return quality.find_spelling_variants(inputs.table(spark, data_dir, "variant_raw"))
