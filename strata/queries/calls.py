"""Reports on the variant calls in FINAL."""

from pyspark.sql import DataFrame, SparkSession

from strata.queries import inputs, sql
from strata.reports import calls

SAMPLE_SUMMARY_SQL = f"""
SELECT muestra, count(*) AS call_count, count(DISTINCT id) FILTER ({sql.HAS_VARIANT_ID}) AS variant_count,
    count(*) FILTER ("filter" = 'PASS') AS pass_count, avg(qual) FILTER (isfinite(qual)) AS mean_qual,
    max(fecha_copia) AS last_copy
FROM {sql.FINAL} GROUP BY muestra
"""


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call, variant and PASS counts and the mean quality for each sample."""
    return calls.samples(inputs.final(spark, data_dir, keep=["qual", "filter"]))


RESULT_ROLLUP_SQL = f"""
SELECT ['origen_resultado', 'origen', 'resultado', 'total'][grouping(origen, resultado) + 1] AS grain,
    origen, resultado, count(*) AS call_count, count(DISTINCT muestra) AS sample_count
FROM {sql.FINAL} GROUP BY CUBE (origen, resultado)
"""


def result_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and samples by site and classification, with subtotals."""
    return calls.summarize_classifications(
        inputs.final(spark, data_dir, keep=["origen"])
    )


RESULT_CONFLICTS_SQL = f"""
SELECT id, muestra, len(results) AS result_count,
    results[1].resultado AS current_result, results[1].copied_at AS current_copy,
    results[2].resultado AS previous_result, results[2].copied_at AS previous_copy
FROM (
    SELECT id, muestra, list(struct_pack(resultado, copied_at) ORDER BY copied_at DESC NULLS LAST, resultado) AS results
    FROM (SELECT {sql.KEYS}, max(fecha_copia) AS copied_at FROM variant_int GROUP BY ALL)
    WHERE {sql.HAS_VARIANT_ID} AND {sql.HAS_COMPLETE_KEY} GROUP BY ALL
) WHERE result_count > 1
"""


def result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with more than one classification in FINAL."""
    return calls.find_classification_conflicts(
        inputs.table(spark, data_dir, "variant_int")
    )


CALL_ATTRIBUTES_SQL = f"""
WITH final AS {sql.FINAL}
SELECT {sql.KEYS}, 'info' AS source_column, ordinal, split_part(piece, '=', 1) AS attr_name,
    CASE WHEN contains(piece, '=') THEN regexp_replace(piece, '^[^=]*=', '') END AS attr_value
FROM (SELECT *, unnest(split(info, ';')) AS piece, generate_subscripts(split(info, ';'), 1) AS ordinal FROM final)
WHERE piece <> ''
UNION ALL
SELECT {sql.KEYS}, 'valor', ordinal, piece, split(valor, ':')[ordinal]
FROM (SELECT *, unnest(split(format, ':')) AS piece, generate_subscripts(split(format, ':'), 1) AS ordinal FROM final)
WHERE piece <> ''
"""


def call_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode FINAL's `info` entries and sample fields into one row per attribute."""
    return calls.explode_attributes(
        inputs.final(spark, data_dir, keep=["info", "format", "valor"])
    )


def _with_alleles_sql(relation: str) -> str:
    return f"""(
        SELECT *, coalesce(len([a FOR a IN alleles IF regexp_full_match(a, '[0-9]+')]), 0) AS called,
            coalesce(len([a FOR a IN alleles IF regexp_full_match(trim(a, '0'), '[0-9]+')]), 0) AS alternative
        FROM (SELECT *, regexp_split_to_array(split(valor, ':')[1], '[/|]') AS alleles FROM {relation}))"""


_LATEST_SQL = f"""(
    FROM {sql.FINAL} WHERE {sql.HAS_VARIANT_ID} AND muestra IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, muestra ORDER BY fecha_copia DESC NULLS LAST, resultado NULLS LAST) = 1
)"""

ALLELE_FREQUENCIES_SQL = f"""
SELECT id, count(*) AS sample_count, count(*) FILTER (alternative > 0) AS carrier_count,
    sum(called)::BIGINT AS called_alleles, sum(alternative)::BIGINT AS alt_alleles,
    alt_alleles / nullif(called_alleles, 0) AS alt_frequency
FROM {_with_alleles_sql(_LATEST_SQL)} GROUP BY id
"""


def allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carrier count and allele frequency of each variant with an ID, counting each sample once."""
    return calls.compute_variant_frequencies(
        inputs.table(spark, data_dir, "variant_int")
    )


RECLASSIFICATION_FLOWS_SQL = f"""
WITH dated AS (
    SELECT {sql.KEYS}, max(fecha_copia) AS copied FROM variant_int WHERE {sql.HAS_VARIANT_ID} AND {sql.HAS_COMPLETE_KEY}
    GROUP BY ALL HAVING copied IS NOT NULL
), steps AS (
    SELECT *, dense_rank() OVER (PARTITION BY id, muestra ORDER BY copied) AS step,
        count(*) OVER (PARTITION BY id, muestra, copied) AS rivals FROM dated
), events AS (
    SELECT 'move' AS kind, a.resultado AS previous_result, b.resultado AS current_result, id, muestra, b.copied
    FROM steps a JOIN steps b USING (id, muestra) WHERE b.step = a.step + 1 AND a.rivals = 1 AND b.rivals = 1
    UNION ALL
    SELECT 'conflict', min(resultado), max(resultado), id, muestra, copied FROM steps WHERE rivals > 1 GROUP BY ALL
)
SELECT kind, previous_result, current_result, count(*) AS call_count, count(DISTINCT muestra) AS sample_count,
    count(DISTINCT id) AS variant_count, max(copied) AS last_copy
FROM events GROUP BY ALL
"""


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per classification transition, and calls with conflicting classifications at the same time."""
    return calls.count_reclassifications(inputs.table(spark, data_dir, "variant_int"))


SAMPLE_GENOTYPE_CHECKS_SQL = f"""
WITH split AS (
    SELECT *, coalesce(split(valor, ':')[1], '') AS genotype,
        [TRY_CAST(a AS INT) FOR a IN regexp_split_to_array(genotype, '[/|]') IF regexp_full_match(a, '[0-9]+')]
            AS numbers,
        regexp_full_match(genotype, '[0-9]+([/|][0-9]+)*') AS whole,
        ["ref" || '>' || split(alt, ',')[n] FOR n IN list_distinct(numbers) IF n > 0] AS changes
    FROM {_LATEST_SQL}
)
SELECT muestra, count(*) AS call_count, avg(whole::INT) AS call_rate,
    count(*) FILTER (whole AND list_min(numbers) < list_max(numbers)) AS heterozygous,
    count(*) FILTER (whole AND numbers[2] > 0 AND list_min(numbers) = list_max(numbers)) AS homozygous,
    count(*) FILTER (NOT whole AND len(numbers) > 0) AS half_calls,
    count(*) FILTER (whole AND len(numbers) = 1) AS haploid,
    sum(len([c FOR c IN changes IF regexp_full_match(c, 'A>G|G>A|C>T|T>C')]))::BIGINT AS transitions,
    sum(len([c FOR c IN changes IF regexp_full_match(c, '[AG]>[CT]|[CT]>[AG]')]))::BIGINT AS transversions,
    heterozygous / nullif(homozygous, 0) AS het_hom_ratio, transitions / nullif(transversions, 0) AS ti_tv_ratio
FROM split GROUP BY muestra
"""


def sample_genotype_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, zygosity and Ti/Tv ratio per sample to help detect low-quality or contaminated samples."""
    return calls.compute_genotype_metrics(inputs.table(spark, data_dir, "variant_int"))
