"""SQL MERGE (upsert) for plain DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null
from strata.operators.skew import MAX_BROADCAST_KEYS, find_hot_keys
from strata.schemas import KEY
from strata.session import checkpoint

# Flag columns that `upsert` appends to the target's columns. FROM_SOURCE marks rows whose values came from the
# source. If IS_UNIQUE is true, no other row in the result has the same key.
FROM_SOURCE, IS_UNIQUE = MERGE_FLAGS = ("from_source", "is_unique")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = KEY,
    only_if: Column | None = None,
) -> DataFrame:
    """Return the full target after merging in a source that has at most one row per complete key.

    - Matched target rows are updated with all source values, including nulls. Duplicate target
      keys are preserved. `only_if` is an update condition on the aliases `old` and `new`.
    - Unmatched source rows are inserted and unmatched target rows are unchanged.
    - A key containing a null never matches, so its source row is inserted on every merge.

    Each side is shuffled once. For hot keys, target rows stay distributed and the source row is replicated to them.
    """

    def merge(
        old: DataFrame,
        new: DataFrame,
        salt_cols: list[str],
        how: str,
        is_duplicate: Column,
    ) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"old.`{name}` = new.`{name}`" for name in [*keys, *salt_cols])
        )
        use_source = F.isnotnull("_in_source")
        if only_if is not None:
            use_source &= F.isnull("_repeated") | only_if
        merged_cols = (
            f"if(_take_new, new.`{name}`, old.`{name}`) AS `{name}`"
            for name in target.columns
        )
        return (
            old.withColumn("_repeated", is_duplicate)
            .alias("old")
            .join(
                new.withColumn("_in_source", F.lit(True)).alias("new"),
                join_condition,
                how,
            )
            .withColumn("_take_new", use_source)
            .selectExpr(
                *merged_cols,
                f"_take_new AS {FROM_SOURCE}",
                f"_repeated IS NOT TRUE AS {IS_UNIQUE}",
            )
            .withColumn(IS_UNIQUE, F.col(IS_UNIQUE) & all_not_null(keys))
        )

    is_duplicate = F.count("*").over(Window.partitionBy(*keys)) > 1
    hot_keys = find_hot_keys(target, keys)
    if hot_keys is None:
        return merge(target, source, [], "full", is_duplicate)
    (regular_target, hot_target), (regular_source, hot_source) = hot_keys.split(
        target
    ), hot_keys.split(source)
    hot_source = checkpoint(hot_source.select(*target.columns))
    hot_inserts = hot_source.join(
        hot_target.select(*keys).distinct(), list(keys), "left_anti"
    )
    return (
        merge(regular_target, regular_source, [], "full", is_duplicate)
        .unionByName(
            merge(
                *hot_keys.spread(hot_target, hot_source, MAX_BROADCAST_KEYS),
                "left",
                F.lit(True),
            )
        )
        .unionByName(
            hot_inserts.withColumns({FROM_SOURCE: F.lit(True), IS_UNIQUE: F.lit(False)})
        )
    )
