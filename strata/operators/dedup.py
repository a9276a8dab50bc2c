"""Deduplicate to the latest row per key.

The latest row has the greatest copy time. All rows of a file share one copy time, so ties are common;
they are broken by the remaining columns, ascending, in schema order. Nulls always sort last. The result
is therefore deterministic regardless of row order or partitioning.

Both the window and the aggregate implementation reduce each partition to one row per key before the
shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.schemas import COPY_TIME, KEY, PAYLOAD


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group in the given order. Null keys are grouped like any other value."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_first_order(
    tie_breakers: Sequence[str] = PAYLOAD, time_col: str = COPY_TIME
) -> list[Column]:
    return [F.desc_nulls_last(time_col), *map(F.asc_nulls_last, tie_breakers)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    time_col: str = COPY_TIME,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row for each key.

    If `keep` is given, the result has only the keys, `time_col` and those columns. Tie-breakers after
    the last kept column cannot affect the result, so they are neither read nor shuffled.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, time_col)]
    while keep is not None and tie_breakers and tie_breakers[-1] not in keep:
        tie_breakers.pop()
    if not tie_breakers:
        return df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    latest_df = first_per_group(df, keys, *latest_first_order(tie_breakers, time_col))
    return latest_df if keep is None else latest_df.select(*keys, time_col, *keep)


def to_rank_struct(
    columns: Sequence[str] = PAYLOAD,
    time_col: str = COPY_TIME,
    alias: str | None = None,
) -> Column:
    """Pack `time_col` and `columns` into a struct that sorts latest first.

    Taking its `min` selects the latest row alongside other aggregates in a single aggregation.
    `alias` names the side of a join that the columns come from.
    """
    prefix = f"{alias}." if alias else ""
    fields = [
        f"{prefix}{time_col} IS NULL AS undated",
        f"TIMESTAMP_NTZ '1970-01-01' - {prefix}{time_col} AS age",
    ]
    for name in columns:
        fields += [f"{prefix}`{name}` IS NULL AS `no_{name}`", f"{prefix}`{name}`"]
    return F.expr(f"struct({', '.join(fields)}, {prefix}{time_col})")


def unpack_rank_struct(
    struct_col: str, columns: Sequence[str], keys: Sequence[str] = KEY
) -> list[str]:
    """Return the select expressions that restore `columns` from the keys and a `to_rank_struct` struct."""
    return [name if name in keys else f"{struct_col}.{name}" for name in columns]
