"""Record linkage: suggest the correct key for rows with an invalid key. The store is not modified.

A key is *mistyped* if it equals another key after normalising case, padding, Unicode form and
field boundaries, and the other key has more frequent values. It is also mistyped if one field is
a single edit away from a much more frequent value, and a call with that value and the same
remaining fields exists at the same locus. Digit differences are never treated as typos, since
digits distinguish neighbouring samples and variants.

A field is *missing* if it is null, blank or a null marker. It is then imputed by a vote among the
valid keys whose rows match on other columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calls import genotype, place
from strata.functions.keys import (
    has_variant_id,
    all_not_null,
    key_hash,
    concat_matching_names,
)
from strata.functions.numbers import typed
from strata.functions.text import normalize_text, has_text, is_null_marker
from strata.operators.dedup import first_per_group
from strata.operators.skew import lookup_join, salted_join, with_group_total
from strata.schemas import KEY, PAYLOAD
from strata.session import checkpoint, run_in_parallel

# Rules for imputing a missing field, in priority order: (rule name, field, columns that must match).
MATCH_RULES = (
    ("same_sample_and_place", "id", ("muestra", "place")),
    ("same_place", "id", ("place",)),
    ("same_measurement", "muestra", ("id", "qual", "info", "valor")),
    (
        "same_genotype_and_site",
        "muestra",
        ("variant", "resultado", "genotype", "origen"),
    ),
    ("same_variant_and_sample", "resultado", ("id", "muestra")),
    ("same_variant", "resultado", ("variant",)),
)

# A value counts as a typo only if its correction is at least this many times as frequent.
MIN_ODDS = 3


def _missing_fields() -> Column:
    return concat_matching_names(
        {name: ~has_text(name) | is_null_marker(name) for name in KEY}
    )


def _count_distinct_calls(calls: DataFrame, *extra_cols: str) -> DataFrame:
    return (
        typed(calls)
        .groupBy(*KEY, *PAYLOAD, *extra_cols)
        .agg(F.count("*").alias("row_count"))
    )


def _build_blocking_keys(calls: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per call and match `rule`, with the blocking key (`block`) and the target field's `value`."""
    rule_structs = (
        F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(field).alias("field"),
            F.when(
                all_not_null(columns), F.xxhash64(F.lit(rule_index), *columns)
            ).alias("block"),
            F.col(field).alias("value"),
        )
        for rule_index, (_, field, columns) in enumerate(MATCH_RULES)
    )
    derived_cols = {
        "place": place(),
        "variant": F.when(has_variant_id(), F.col("id")),
        "genotype": genotype(),
    }
    return calls.withColumns(derived_cols).select(
        *extra_cols, F.inline(F.array(*rule_structs))
    )


def _match_incomplete_keys(
    incomplete_calls: DataFrame, complete_calls: DataFrame, min_confidence: float
) -> DataFrame:
    """Impute missing key fields. Blocks are reduced to their top value first, which avoids a pairwise join."""
    queries = _build_blocking_keys(incomplete_calls, "*").withColumn(
        "block", F.expr("if(field = missing, block, NULL)")
    )
    blocks = checkpoint(queries.select("block").dropna().distinct())
    top_values = (
        lookup_join(
            _build_blocking_keys(
                typed(complete_calls), key_hash().alias("voter")
            ).dropna(),
            blocks,
            ["block"],
            often_small=True,
        )
        .groupBy("block", "value")
        .agg(F.count_distinct("voter").alias("votes"))
        .groupBy("block")
        .agg(
            F.expr("min(struct(-votes, value)).value AS winner"),
            F.expr("max(votes) / (sum(votes) + 1) AS confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )
    candidates = lookup_join(
        queries, checkpoint(top_values), ["block"], "left", often_small=True
    )
    has_match = F.isnotnull("winner")
    return first_per_group(
        candidates, incomplete_calls.columns, F.isnull("winner"), "rule"
    ).select(
        *KEY,
        *PAYLOAD,
        "row_count",
        F.concat(F.lit("missing:"), "missing").alias("defect"),
        *(
            F.when(has_match, F.expr(f"if(missing = '{name}', winner, {name})")).alias(
                f"matched_{name}"
            )
            for name in KEY
        ),
        F.when(
            has_match, F.get(F.lit([name for name, _, _ in MATCH_RULES]), "rule")
        ).alias("evidence"),
        "confidence",
    )


def _find_mistyped_keys(complete_calls: DataFrame) -> DataFrame:
    """Return keys that normalise to the same text as a more likely key, with that key and its relative likelihood.

    Ties are broken by shortest spelling, then by preferring lower case.
    """
    keys = checkpoint(
        complete_calls.groupBy(*KEY)
        .agg(F.count("*").alias("key_rows"))
        .withColumn("reading", F.concat(*map(F.trim, KEY)))
        .withColumn("reading", normalize_text("reading"))
    )
    fields = F.posexplode(F.array(*KEY)).alias("field", "value")
    conflicting_keys = checkpoint(
        with_group_total(keys, ["reading"], "spellings", F.count("*"))
        .filter("spellings > 1")
        .select("reading", "key_rows", F.struct(*KEY).alias("key"), fields)
    )
    conflicting_values = conflicting_keys.select("field", "value").distinct()
    occurrences = lookup_join(
        keys.select(fields),
        conflicting_values,
        conflicting_values.columns,
        often_small=True,
    )
    key_window = Window.partitionBy("reading")
    key_length = F.length(F.concat(*(f"key.{name}" for name in KEY)))
    return (
        lookup_join(
            conflicting_keys,
            occurrences.groupBy(*conflicting_values.columns).count(),
            conflicting_values.columns,
        )
        .groupBy("reading", "key", "key_rows")
        .agg((F.product("count") * F.col("key_rows")).alias("likelihood"))
        .withColumn(
            "best",
            F.first("key").over(
                key_window.orderBy(F.desc("likelihood"), key_length, F.desc("key"))
            ),
        )
        .withColumn(
            "confidence",
            F.max("likelihood").over(key_window) / F.sum("likelihood").over(key_window),
        )
        .filter("key != best")
        .select(
            "key.*",
            *(F.col(f"best.{name}").alias(f"matched_{name}") for name in KEY),
            "confidence",
        )
        .withColumn("evidence", F.lit("same_reading"))
    )


def _find_single_edit_typos(complete_calls: DataFrame) -> DataFrame:
    """Find key values that are one transposition, deletion, insertion or substitution from a more frequent value.

    Uses symmetric deletion: two such values are equal after deleting at most one letter from each. Only the most
    frequent value per deletion variant is considered as a correction, which avoids a pairwise comparison.
    """
    value_counts = (
        complete_calls.select(F.posexplode(F.array(*KEY)).alias("field", "value"))
        .groupBy("field", "value")
        .count()
    )
    non_digit_positions = "filter(sequence(1, length(value) + 1), at -> substr(value, at, 1) NOT RLIKE '[0-9]')"
    deletion_hashes = f"explode(transform({non_digit_positions}, at -> xxhash64(overlay(value, '', at, 1))))"
    deletion_variants = value_counts.withColumn("form", F.expr(deletion_hashes))
    is_anagram = "sort_array(split(value, '')) = sort_array(split(best.value, ''))"
    return (
        with_group_total(
            checkpoint(deletion_variants),
            ["field", "form"],
            "best",
            F.max(F.struct("count", "value")),
        )
        .filter(
            f"best.count >= {MIN_ODDS} * count AND levenshtein(value, best.value) <= if({is_anagram}, 2, 1)"
        )
        .selectExpr(
            "field",
            "value",
            "best.value AS meant",
            "best.count / (best.count + count) AS confidence",
        )
        .distinct()
    )


def _find_keys_with_typos(complete_calls: DataFrame) -> DataFrame:
    """Return keys with a single-edit typo, each with the most likely correction that has a call at the same locus."""
    key_loci = checkpoint(
        typed(complete_calls).select(*KEY, place().alias("place")).dropna().distinct()
    )
    fields = key_loci.select("*", F.posexplode(F.array(*KEY)).alias("field", "value"))
    matched_cols = {
        f"matched_{name}": F.expr(f"if(field = {index}, meant, {name})")
        for index, name in enumerate(KEY)
    }
    candidates = salted_join(
        fields, checkpoint(_find_single_edit_typos(complete_calls)), ["field", "value"]
    ).withColumns(matched_cols)
    confirmed = candidates.join(
        key_loci.toDF(*matched_cols, "place"), [*matched_cols, "place"], "left_semi"
    )
    best_matches = first_per_group(confirmed, KEY, F.desc("confidence"), *matched_cols)
    return best_matches.select(
        *KEY, *matched_cols, "confidence", F.lit("one_letter_apart").alias("evidence")
    )


def _match_mistyped_keys(complete_calls: DataFrame) -> DataFrame:
    normalized_matches, typo_matches = run_in_parallel(
        complete_calls.sparkSession,
        lambda: _find_mistyped_keys(complete_calls),
        lambda: _find_keys_with_typos(complete_calls),
    )
    mistyped = checkpoint(
        first_per_group(
            normalized_matches.unionByName(typo_matches),
            KEY,
            F.col("evidence") != "same_reading",
        )
    )
    calls = _count_distinct_calls(
        lookup_join(complete_calls, mistyped, KEY, often_small=True),
        *mistyped.drop(*KEY).columns,
    )
    return calls.withColumn("defect", F.lit("mistyped"))


def link_invalid_keys(raw: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Return each distinct typed call that has an invalid key, with its most likely correct key.

    The `matched_` columns, `evidence` and `confidence` are null if several fields are missing or
    no candidate reaches `min_confidence`. Confidence is the top value's votes / (total votes + 1).
    `key_exists` indicates whether the matched key is present in RAW or only inferred.
    """
    calls = raw.withColumn("missing", _missing_fields())
    complete_calls = calls.filter("missing = ''")
    incomplete_calls = _count_distinct_calls(calls.filter("missing != ''"), "missing")
    imputed, corrected = run_in_parallel(
        raw.sparkSession,
        lambda: _match_incomplete_keys(
            checkpoint(incomplete_calls), complete_calls, min_confidence
        ),
        lambda: _match_mistyped_keys(complete_calls),
    )
    matched_cols = [f"matched_{name}" for name in KEY]
    existing_keys = (
        complete_calls.select(*KEY)
        .distinct()
        .toDF(*matched_cols)
        .withColumn("key_exists", F.lit(True))
    )
    linked = lookup_join(
        checkpoint(imputed.unionByName(corrected)), existing_keys, matched_cols, "left"
    )
    return linked.selectExpr(
        *imputed.columns, "if(evidence IS NULL, NULL, key_exists IS TRUE) AS key_exists"
    )
