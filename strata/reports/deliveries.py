"""Key and row overlap between weekly files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.multiset import union_by_name
from strata.operators.skew import broadcast_if_small
from strata.operators.validation import (
    RECORD_ERROR_FLAGS,
    parse_records,
    validate_files,
)
from strata.schemas import DELIVERED, KEY, LONG, build_schema
from strata.session import checkpoint, create_local_dataframe

_WORD_BITS = 64


def _count_by_file_set(
    df: DataFrame, columns: Sequence[str], file_count: int, count_column: str
) -> DataFrame:
    """Count distinct values of `columns` by the exact set of files containing them, encoded as a bitmask."""
    word_exprs = (
        f"bit_or(if(turn DIV {_WORD_BITS} = {word_index}, shiftleft(1L, int(turn % {_WORD_BITS})), 0))"
        for word_index in range(file_count // _WORD_BITS + 1)
    )
    masks = df.groupBy(*columns).agg(F.array(*map(F.expr, word_exprs)).alias("mask"))
    return masks.groupBy("mask").agg(F.count("*").alias(count_column))


def find_file_overlaps(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Count the shared keys and rows for each pair of accepted files with at least one key in common.

    To avoid a row-level self-join, rows are counted by the set of files containing them, and only
    those counts are exploded into file pairs.
    """
    parsed = checkpoint(
        parse_records(headers, records).select(
            "delivery_id", *RECORD_ERROR_FLAGS, *DELIVERED
        )
    )
    accepted = (
        validate_files(headers, parsed)
        .filter("fault IS NULL")
        .join(headers, "delivery_id")
    )
    ordered_ids = [
        file.delivery_id
        for file in sorted(accepted.select("fetched_at", "delivery_id").collect())
    ]
    file_indices = create_local_dataframe(
        headers.sparkSession,
        enumerate(ordered_ids),
        build_schema(turn=LONG, delivery_id=LONG),
    )
    rows = parsed.join(broadcast_if_small(file_indices), "delivery_id")
    file_count = len(ordered_ids)

    set_bits = f"filter(sequence(0, {file_count}), turn -> bit_get(mask[int(turn / {_WORD_BITS})], turn % {_WORD_BITS}) = 1)"
    # Each file is also paired with itself, which gives its distinct row count.
    overlaps = checkpoint(
        union_by_name(
            [
                _count_by_file_set(rows, KEY, file_count, "keys"),
                _count_by_file_set(rows, DELIVERED, file_count, "rows"),
            ]
        )
        .withColumn("holders", F.expr(set_bits))
        .selectExpr("*", "posexplode(holders) AS (position, earlier)")
        .withColumn(
            "later", F.expr("explode(slice(holders, position + 1, size(holders)))")
        )
        .groupBy("earlier", "later")
        .agg(
            F.sum("keys").alias("shared_keys"),
            F.expr("coalesce(sum(rows), 0) AS shared_rows"),
        )
    )
    file_stats = (
        overlaps.filter("earlier = later")
        .selectExpr("earlier AS turn", "shared_rows AS size")
        .join(file_indices, "turn")
    )
    return (
        overlaps.filter("earlier != later")
        .join(file_stats.toDF("earlier", "earlier_rows", "earlier_id"), "earlier")
        .join(file_stats.toDF("later", "later_rows", "later_id"), "later")
        .selectExpr(
            "earlier_id",
            "later_id",
            "shared_keys",
            "shared_rows",
            "shared_rows = earlier_rows AND shared_rows = later_rows AS same_content",
        )
    )
