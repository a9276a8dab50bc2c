"""Multiset operations on DataFrames that may contain duplicate rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.skew import repeat_rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def surplus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference `left` minus `right`, using null-safe equality.

    Equivalent to `exceptAll`, but a heavily duplicated row is not expanded in a single task.
    """
    signed_counts = left.withColumn("_copies", F.lit(1)).unionByName(
        right.withColumn("_copies", F.lit(-1))
    )
    return repeat_rows(
        signed_counts.groupBy(*left.columns).agg(F.sum("_copies").alias("_copies")),
        "_copies",
    )


def subtract_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of `left` that are not in `right`, using null-safe equality.

    Equivalent to `subtract`, but deduplicates before the shuffle rather than after it.
    """
    flagged = right.withColumn("_seen", F.lit(True)).unionByName(
        left.withColumn("_seen", F.lit(False))
    )
    return (
        flagged.groupBy(*left.columns)
        .agg(F.bool_or("_seen").alias("_seen"))
        .filter("NOT _seen")
        .drop("_seen")
    )
