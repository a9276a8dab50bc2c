"""Reports for consumers of FINAL, aggregated by sample, site, classification and variant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calls import (
    alleles,
    count_alt_alleles,
    called_alleles,
    passes_filter,
)
from strata.functions.keys import has_variant_id, all_not_null
from strata.functions.numbers import is_finite
from strata.operators.dedup import latest_per_key
from strata.operators.multiset import union_by_name
from strata.schemas import COPY_TIME, KEY, PAYLOAD

# Identifies a call independently of its classification.
VARIANT_SAMPLE_KEY = ("id", "muestra")
BASES = ("A", "C", "G", "T")
# Purine-to-purine and pyrimidine-to-pyrimidine substitutions; all other single-base substitutions are transversions.
TRANSITIONS = ("AG", "GA", "CT", "TC")


def samples(final: DataFrame) -> DataFrame:
    """Summarize each sample: call count, distinct variant IDs, passing calls and mean finite quality."""
    qual = F.col("qual")
    return final.groupBy("muestra").agg(
        F.count("*").alias("call_count"),
        F.count_distinct(F.when(has_variant_id(), F.col("id"))).alias("variant_count"),
        F.count_if(passes_filter()).alias("pass_count"),
        F.avg(F.when(is_finite(qual), qual)).alias("mean_qual"),
        F.max(COPY_TIME).alias("last_copy"),
    )


def summarize_classifications(final: DataFrame) -> DataFrame:
    """Count calls and samples over a cube of site and classification. `grain` labels the aggregation level."""
    grain = "elt(int(grouping_id()) + 1, 'origen_resultado', 'origen', 'resultado', 'total')"
    cube = (
        final.groupBy("origen", "resultado", "muestra")
        .count()
        .cube("origen", "resultado")
        .agg(
            F.expr(grain).alias("grain"),
            F.sum("count").alias("calls"),
            F.count_distinct("muestra").alias("samples"),
        )
    )
    # A cube over empty input has no grand total row, so add a default one.
    zero_total = final.sparkSession.sql(
        "SELECT 'total' AS grain, 0L AS calls, 0L AS samples"
    )
    return (
        union_by_name([cube, zero_total])
        .groupBy("grain", "origen", "resultado")
        .agg(F.sum("calls").alias("call_count"), F.sum("samples").alias("sample_count"))
    )


def _get_classification_times(calls: DataFrame) -> DataFrame:
    """Return the latest copy time, as `time`, for each classification of each call with a variant ID."""
    return (
        calls.filter(has_variant_id() & all_not_null())
        .groupBy(*KEY)
        .agg(F.max(COPY_TIME).alias("time"))
    )


def find_classification_conflicts(calls: DataFrame) -> DataFrame:
    """Find calls with a variant ID and multiple classifications, and report the latest two.

    The classification is part of the key, so reclassifying a call does not replace its old row.
    """
    classifications = _get_classification_times(calls)
    counts = (
        classifications.groupBy(*VARIANT_SAMPLE_KEY)
        .agg(F.count("*").alias("result_count"))
        .filter("result_count > 1")
    )
    latest_first = Window.partitionBy(*VARIANT_SAMPLE_KEY).orderBy(
        F.desc_nulls_last("time"), "resultado"
    )
    latest_two = (
        classifications.withColumn("position", F.row_number().over(latest_first))
        .filter("position <= 2")
        .groupBy(*VARIANT_SAMPLE_KEY)
        .agg(
            F.min_by("resultado", "position").alias("current_result"),
            F.min_by("time", "position").alias("current_copy"),
            F.max_by("resultado", "position").alias("previous_result"),
            F.max_by("time", "position").alias("previous_copy"),
        )
    )
    return counts.join(latest_two, list(VARIANT_SAMPLE_KEY))


def explode_attributes(final: DataFrame) -> DataFrame:
    """Return one row per `info` entry and per sample field, with its position. Values remain strings."""
    sources = """inline(array(
        struct('info' AS source_column, split(info, ';') AS pieces, cast(NULL AS array<string>) AS fields),
        struct('valor' AS source_column, split(format, ':') AS pieces, split(valor, ':') AS fields)))"""
    entry_value = (
        "if(contains(piece, '='), substring(piece, instr(piece, '=') + 1), NULL)"
    )
    return (
        final.select(*KEY, F.expr(sources))
        .selectExpr(
            *KEY, "source_column", "fields", "posexplode(pieces) AS (position, piece)"
        )
        .filter("piece != ''")
        .selectExpr(
            *KEY,
            "source_column",
            "position + 1L AS ordinal",
            "if(source_column = 'info', substring_index(piece, '=', 1), piece) AS attr_name",
            f"if(source_column = 'info', {entry_value}, get(fields, position)) AS attr_value",
        )
    )


def _get_latest_calls(calls: DataFrame, *keep_columns: str) -> DataFrame:
    """Deduplicate to one row per variant ID and sample, keeping the latest classification."""
    identified_calls = calls.filter(has_variant_id() & F.isnotnull("muestra")).select(
        *KEY, COPY_TIME, *PAYLOAD
    )
    return latest_per_key(identified_calls, VARIANT_SAMPLE_KEY, keep=keep_columns)


def get_current_genotypes(calls: DataFrame) -> DataFrame:
    """Return the `called` and `alternative` allele counts per variant ID and sample.

    Each sample is counted once per variant, using its latest classification. `calls` may be INT or FINAL.
    """
    return _get_latest_calls(calls, "valor").select(
        *VARIANT_SAMPLE_KEY,
        called_alleles().alias("called"),
        count_alt_alleles().alias("alternative"),
    )


def compute_variant_frequencies(calls: DataFrame) -> DataFrame:
    """Compute the carrier count and alternate allele frequency (among called alleles) per variant ID."""
    return (
        get_current_genotypes(calls)
        .groupBy("id")
        .agg(
            F.count("*").alias("sample_count"),
            F.expr("count_if(alternative > 0) AS carrier_count"),
            F.sum("called").alias("called_alleles"),
            F.sum("alternative").alias("alt_alleles"),
        )
        .withColumn("alt_frequency", F.try_divide("alt_alleles", "called_alleles"))
    )


def count_reclassifications(calls: DataFrame) -> DataFrame:
    """Count the calls, samples and variants for each change (`move`) from one classification to the next.

    Classifications with the same copy time cannot be ordered. They are reported as a `conflict` between the
    alphabetically first and last, and no move is counted to or from them. Those without a copy time are ignored.
    """
    classification_events = (
        _get_classification_times(calls)
        .filter("time IS NOT NULL")
        .groupBy(*VARIANT_SAMPLE_KEY, "time")
        .agg(F.min("resultado").alias("first"), F.max("resultado").alias("last"))
    )
    previous_result = F.lag(F.expr("if(first = last, last, NULL)")).over(
        Window.partitionBy(*VARIANT_SAMPLE_KEY).orderBy("time")
    )
    return (
        classification_events.withColumn("before", previous_result)
        .filter("first != last OR before IS NOT NULL")
        .groupBy(
            F.expr("if(first = last, 'move', 'conflict') AS kind"),
            F.expr("if(first = last, before, first) AS previous_result"),
            F.expr("last AS current_result"),
        )
        .agg(
            F.count("*").alias("call_count"),
            F.count_distinct("muestra").alias("sample_count"),
            F.count_distinct("id").alias("variant_count"),
            F.max("time").alias("last_copy"),
        )
    )


def compute_genotype_metrics(calls: DataFrame) -> DataFrame:
    """Compute standard QC metrics for detecting low-quality or contaminated samples, counting each variant ID once.

    `call_rate` is the fraction of fully called genotypes. `het_hom_ratio` is the ratio of heterozygous to
    homozygous-alternate genotypes, excluding `half_calls` and `haploid` ones; contamination raises it.
    `ti_tv_ratio` is the ratio of transitions to transversions among the single-base substitutions that the
    sample carries; false-positive calls lower it.
    """
    zygosity = """CASE WHEN size(array_compact(alleles)) = 0 THEN 'uncalled'
        WHEN size(array_compact(alleles)) < size(alleles) THEN 'half_calls' WHEN size(alleles) = 1 THEN 'haploid'
        WHEN size(array_distinct(alleles)) > 1 THEN 'heterozygous' WHEN alleles[0] > 0 THEN 'homozygous'
        ELSE 'reference' END AS zygosity"""
    alt_alleles = (
        "transform(array_distinct(alleles), allele -> get(split(alt, ','), allele - 1))"
    )
    snv_alleles = f"filter({alt_alleles}, base -> ref IN {BASES} AND base IN {BASES} AND base != ref)"
    reported_zygosities = ("heterozygous", "homozygous", "half_calls", "haploid")
    return (
        _get_latest_calls(calls, "ref", "alt", "valor")
        .withColumn("alleles", alleles())
        .selectExpr(
            "muestra",
            zygosity,
            f"transform({snv_alleles}, base -> ref || base IN {TRANSITIONS}) AS changes",
        )
        .groupBy("muestra")
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr(
                "count_if(zygosity NOT IN ('uncalled', 'half_calls')) / count(*) AS call_rate"
            ),
            *(
                F.count_if(F.col("zygosity") == kind).alias(kind)
                for kind in reported_zygosities
            ),
            F.expr("sum(size(array_remove(changes, false))) AS transitions"),
            F.expr("sum(size(array_remove(changes, true))) AS transversions"),
        )
        .withColumn("het_hom_ratio", F.try_divide("heterozygous", "homozygous"))
        .withColumn("ti_tv_ratio", F.try_divide("transitions", "transversions"))
    )
