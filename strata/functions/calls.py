"""Column expressions for a variant call's variant key, genotype, and `info` and sample fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null

# Values of `filter`: all filters passed, and no filters applied.
PASSED, UNTESTED = "PASS", "."

VARIANT_COLUMNS = ("chrom", "pos", "ref", "alt")


def passes_filter() -> Column:
    return F.col("filter") == PASSED


def place() -> Column:
    """Return a typed call's variant key as a (chrom, pos, ref, alt) struct, or null if any field is null.

    Some sites write `7` for `chr7`, so one leading `chr` is stripped.
    """
    chrom = F.expr("if(startswith(chrom, 'chr'), substring(chrom, 4), chrom)")
    return F.when(
        all_not_null(VARIANT_COLUMNS),
        F.struct(chrom.alias("chrom"), "pos", "ref", "alt"),
    )


def genotype() -> Column:
    """Extract the genotype from the first sample field, such as `0/1` or `1|.`."""
    return F.substring_index("valor", ":", 1)


def alleles() -> Column:
    """Parse the genotype into allele indices, with null for uncalled alleles. 0 is the reference allele."""
    parts = F.split(F.coalesce(genotype(), F.lit("")), "[/|]")
    return F.transform(
        parts, lambda part: F.when(part.rlike(r"\A[0-9]+\z"), part.try_cast("int"))
    )


def _count_alleles(pattern: str) -> Column:
    allele_regex = rf"(?<![^/|]){pattern}(?![^/|])"
    return F.coalesce(F.regexp_count(genotype(), F.lit(allele_regex)), F.lit(0))


def called_alleles() -> Column:
    """Count the called (numeric) alleles in the genotype."""
    return _count_alleles("[0-9]++")


def count_alt_alleles() -> Column:
    """Count the alternate (nonzero numeric) alleles in the genotype."""
    return _count_alleles("0*+[1-9][0-9]*+")


def get_info_value(key: str) -> Column:
    """Return the value of the first `info` entry for `key`. The result is null or empty if the key is missing."""
    return F.regexp_extract("info", rf"{key}=(?<![^;]{key}=)([^;]*)", 1)


def get_sample_value(key: str) -> Column:
    """Return the `valor` field at the position of `key` in `format`, or null if it is missing."""
    position = F.array_position(F.split("format", ":"), key).cast("int")
    return F.get(F.split("valor", ":"), position - 1)
