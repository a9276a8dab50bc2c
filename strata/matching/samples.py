"""Detect samples with nearly identical variants, which were probably submitted twice under different names.

Common variants are shared by most samples, so a self-join on variant id would approach a cross
join. Instead, candidates are pruned in stages and then verified exactly:

1. Samples with identical id sets are collapsed to one representative (the `leader` column).
2. MinHash LSH generates candidate pairs of representatives. This is the only stage that can produce false
   negatives, and the number of bands is chosen to keep their probability below a given rate.
3. Each id flips one bit of its sample's bitmap *signature*. The Hamming distance of two signatures is a lower bound
   on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, Information Systems 88, 2020).
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import has_variant_id
from strata.operators.skew import lookup_join, salted_join, with_group_total
from strata.session import checkpoint, checkpoint_and_count

# MinHash false negative rate for a pair exactly at the similarity threshold.
MISS_RATE = 0.002
SIGNATURE_WORDS = 2
# Target number of samples per side of a tile in the bucket self-join.
TILE_SIZE = 64


def _with_representatives(sample_variants: DataFrame, min_ids: int) -> DataFrame:
    """Return samples with at least `min_ids` ids, with their representative (`leader`) and `summary` (size, signature).

    Sets are considered identical if their sizes, signatures and 64-bit fingerprints match.
    """
    signature_words = (
        f"bit_xor(if(pmod(hash(id), {SIGNATURE_WORDS}) = {word}, shiftleft(1L, hash(id, 1)), 0))"
        for word in range(SIGNATURE_WORDS)
    )
    summaries = sample_variants.groupBy("muestra").agg(
        F.expr(
            f"struct(count(*) AS size, array({', '.join(signature_words)}) AS signature) AS summary"
        ),
        F.expr("bit_xor(xxhash64(id)) AS fingerprint"),
    )
    eligible = checkpoint(summaries.filter(F.col("summary.size") >= min_ids))
    return with_group_total(
        eligible, ["summary", "fingerprint"], "leader", F.min("muestra")
    ).drop("fingerprint")


def _assign_lsh_buckets(
    sample_variants: DataFrame, num_samples: int, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Assign each sample a `bucket` in every MinHash band.

    Rows per band increase with the sample count, so that random collisions grow roughly linearly with it.
    """
    rows_per_band = max(4, math.ceil(math.log10(num_samples + 1)))
    collision_prob = float(threshold) ** rows_per_band
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )
    min_hashes = ", ".join(
        f"min(xxhash64(seed, {row}))" for row in range(rows_per_band)
    )
    return (
        sample_variants.withColumn("band", F.expr(f"explode(sequence(1, {num_bands}))"))
        .withColumn("seed", F.xxhash64("id", "band"))
        .groupBy("muestra", "summary", "band")
        .agg(F.expr(f"xxhash64({min_hashes}) AS bucket"))
        .drop("band")
    )


def _with_shared_bucket_size(entries: DataFrame) -> DataFrame:
    """Add the size of each entry's `bucket` and drop single-entry buckets."""
    return with_group_total(entries, ["bucket"], "crowd", F.count("*")).filter(
        "crowd > 1"
    )


def _pair_within_buckets(entries: DataFrame) -> DataFrame:
    """Return all sample pairs within each bucket. Large buckets are tiled to distribute the join across tasks."""
    tiles_per_side = f"int(ceil(crowd / {TILE_SIZE}))"
    join_keys = ["bucket", "x", "y"]
    tile_index = f"pmod(hash(muestra), {tiles_per_side})"
    all_indices = f"explode(sequence(0, {tiles_per_side} - 1))"
    left = entries.selectExpr(
        "bucket",
        f"{tile_index} AS x",
        f"{all_indices} AS y",
        "muestra AS muestra_a",
        "summary AS a",
    )
    right = entries.selectExpr(
        "bucket",
        f"{all_indices} AS x",
        f"{tile_index} AS y",
        "muestra AS muestra_b",
        "summary AS b",
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("muestra_a < muestra_b")
        .drop(*join_keys)
    )


def _find_candidate_pairs(buckets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of representatives that pass the size and signature filters, with the sum of their `sizes`."""
    hamming_distance = " + ".join(
        f"bit_count(a.signature[{word}] ^ b.signature[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        _pair_within_buckets(_with_shared_bucket_size(buckets))
        .withColumn("sizes", F.expr("a.size + b.size"))
        .filter(
            f"greatest({hamming_distance}, abs(a.size - b.size)) * {max_diff_ratio.denominator} <= sizes * {max_diff_ratio.numerator}"
        )
        .select("muestra_a", "muestra_b", "sizes")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sample_variants: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidates whose exact Jaccard similarity meets `threshold`, with their intersection and union sizes."""
    pairs = checkpoint(candidates.withColumnRenamed("muestra_a", "muestra"))
    return (
        salted_join(sample_variants, pairs, ["muestra"])
        .join(
            sample_variants.selectExpr("muestra AS muestra_b", "id").hint("merge"),
            ["muestra_b", "id"],
        )
        .groupBy(
            F.col("muestra").alias("leader_a"),
            F.col("muestra_b").alias("leader_b"),
            "sizes",
        )
        .agg(F.count("*").alias("shared_ids"))
        .withColumn("all_ids", F.expr("sizes - shared_ids"))
        .filter(
            f"shared_ids * {threshold.denominator} >= all_ids * {threshold.numerator}"
        )
    )


def find_near_duplicate_samples(
    raw: DataFrame,
    min_ids: int = 10,
    min_similarity: float = 0.7,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return sample pairs whose variant id sets have a Jaccard similarity of at least `min_similarity`.

    Samples with fewer than `min_ids` ids are excluded. `shared_ids` and `similarity` are exact. The false
    negative rate is `miss_rate` at the threshold, lower for more similar pairs, and zero for identical sets.
    """
    threshold = Fraction(str(min_similarity))
    sample_variants = checkpoint(
        raw.filter(has_variant_id() & F.isnotnull("muestra"))
        .select("muestra", "id")
        .distinct()
    )
    samples = checkpoint(_with_representatives(sample_variants, min_ids))
    representatives, num_representatives = checkpoint_and_count(
        samples.filter("muestra = leader").select("muestra", "summary")
    )
    buckets = checkpoint(
        _assign_lsh_buckets(
            lookup_join(sample_variants, representatives, ["muestra"]),
            num_representatives,
            threshold,
            miss_rate,
        )
    )

    similar_pairs = (
        _verify_candidates(
            _find_candidate_pairs(buckets, threshold), sample_variants, threshold
        )
        .join(samples.selectExpr("leader AS leader_a", "muestra AS a"), "leader_a")
        .join(samples.selectExpr("leader AS leader_b", "muestra AS b"), "leader_b")
        .selectExpr(
            "least(a, b) AS muestra_a",
            "greatest(a, b) AS muestra_b",
            "shared_ids",
            "all_ids",
        )
    )
    identical_pairs = _pair_within_buckets(
        _with_shared_bucket_size(samples.withColumnRenamed("leader", "bucket"))
    ).selectExpr("muestra_a", "muestra_b", "a.size AS shared_ids", "a.size AS all_ids")
    return similar_pairs.unionByName(identical_pairs).selectExpr(
        "* EXCEPT (all_ids)", "shared_ids / all_ids AS similarity"
    )
