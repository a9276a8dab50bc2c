"""Entity resolution for duplicates that key-based deduplication misses."""

from pyspark.sql import DataFrame, SparkSession

from strata.matching.aliases import find_alias_groups
from strata.matching.linkage import link_invalid_keys
from strata.matching.samples import find_near_duplicate_samples
from strata.queries import inputs, sql

SIMILAR_SAMPLES_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY muestra) AS ids
    FROM (SELECT DISTINCT muestra, id FROM variant_raw WHERE muestra IS NOT NULL AND {sql.HAS_VARIANT_ID}) QUALIFY ids >= 10
)
SELECT a.muestra AS muestra_a, b.muestra AS muestra_b, count(*) AS shared_ids,
    count(*) / (a.ids + b.ids - count(*)) AS similarity
FROM members a JOIN members b ON a.id = b.id AND a.muestra < b.muestra
GROUP BY a.muestra, b.muestra, a.ids, b.ids HAVING 10 * count(*) >= 7 * (a.ids + b.ids - count(*))
"""


def similar_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample pairs whose variant sets have a Jaccard similarity of at least 0.7."""
    return find_near_duplicate_samples(inputs.table(spark, data_dir, "variant_raw"))


VARIANT_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE sightings AS (
    SELECT DISTINCT id, regexp_replace(chrom, '^chr', '') AS chrom, pos, "ref", alt
    FROM {sql.TYPED_RAW} WHERE {sql.HAS_VARIANT_ID}
), links AS (
    SELECT DISTINCT a.id AS near, b.id AS far FROM sightings a JOIN sightings b USING (chrom, pos, "ref", alt)
), reached(id, other) AS (
    SELECT DISTINCT id, id FROM sightings UNION SELECT id, far FROM reached JOIN links ON other = near
)
SELECT id, min(other) AS canonical_id, count(*) AS group_size FROM reached GROUP BY id
"""


def variant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical id to each connected component of variant ids linked by a shared locus and alleles."""
    return find_alias_groups(inputs.table(spark, data_dir, "variant_raw"))


def broken_key_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each raw call with a missing or mistyped key field to its most likely complete key."""
    return link_invalid_keys(inputs.table(spark, data_dir, "variant_raw"))
