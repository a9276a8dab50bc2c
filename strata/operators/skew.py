"""Skew-aware joins and row expansion.

Aggregations tolerate skew because Spark partially aggregates before the shuffle. Joins and windows do not,
so hot keys are detected first and processed separately, without shuffling all their rows to one partition.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import key_hash
from strata.session import checkpoint_and_count

# A key with at least this many rows is hot, regardless of the table's size.
HOT_ROWS_SETTING = "spark.strata.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000
# Broadcast limits: the row count of a narrow lookup table, and the number of hot keys for full-width rows.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000
MAX_SALTS = 1_024
# Target row count for a task that must hold its rows in memory to sort or group them.
TASK_ROWS_SETTING = "spark.strata.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def is_large(rows: DataFrame) -> bool:
    """Return whether a table exceeds the per-task row target, so that avoiding a shuffle is worth a few small jobs."""
    return rows.count() > get_rows_per_task(rows.sparkSession)


def estimate_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and keeps each task within the per-task row target."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_rows_per_task(spark)),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join with null-safe equality. The join keys appear once in the result."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, keys, how)
        if null_safe
        else left.join(right, list(keys), how)
    )


def _add_salt(
    rows: DataFrame, other: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt `rows` by partition id and replicate `other` per salt. The salt count is capped at the hot key threshold."""
    num_salts = min(MAX_SALTS, hot_rows(rows.sparkSession))
    all_salts = F.expr(f"explode(sequence(0, {num_salts - 1}))")
    return (
        rows.withColumn("_salt", F.spark_partition_id() % num_salts),
        other.withColumn("_salt", all_salts),
        ["_salt"],
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of `count` hot keys, held in a DataFrame so that their number is unbounded."""

    keys: Sequence[str]
    hashes: DataFrame
    count: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with regular keys and those with hot keys."""
        hashed = rows.withColumn("_hash", key_hash(self.keys))
        hashed, hashes, salt_cols = self.spread(hashed, self.hashes, MAX_BROADCAST_ROWS)
        regular_df, hot_df = (
            hashed.join(hashes, ["_hash", *salt_cols], how)
            for how in ("left_anti", "left_semi")
        )
        return regular_df.drop("_hash", *salt_cols), hot_df.drop("_hash", *salt_cols)

    def spread(
        self, rows: DataFrame, lookup: DataFrame, broadcast_limit: int
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides and any salt columns for a balanced join to a lookup with one row per hot key.

        The lookup is broadcast for up to `broadcast_limit` hot keys; above that, both sides are salted.
        """
        return (
            (rows, F.broadcast(lookup), [])
            if self.count <= broadcast_limit
            else _add_salt(rows, lookup)
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        null_safe: bool = True,
    ) -> DataFrame:
        """Join hot-key rows to a lookup table with one row per key."""
        rows, lookup, salt_cols = self.spread(rows, lookup, MAX_BROADCAST_KEYS)
        return _join(rows, lookup, [*on, *salt_cols], how, null_safe).drop(*salt_cols)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling. Return None if there are none.

    A safety margin keeps the false negative rate below one in ten million, but also includes some keys at
    half the threshold. Misclassification affects only how a row is processed, never the result.
    """
    threshold = hot_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        rows.sample(fraction, seed=0).groupBy(key_hash(keys).alias("_hash")).count()
    )
    is_hot = F.col("count") >= min(threshold, _SAMPLED_ROWS_PER_HOT_KEY // 2)
    hashes, count = checkpoint_and_count(counts.filter(is_hot).select("_hash"))
    return HotKeys(keys, hashes, count) if count else None


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    usual: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame, HotKeys], DataFrame],
) -> DataFrame:
    """Apply `usual` to regular keys and the equivalent `hot` to hot keys, then union the results.

    `usual` may shuffle all rows of a key to one task; `hot` must not.
    """
    if (hot_keys := find_hot_keys(rows, keys)) is None:
        return usual(rows)
    regular_df, hot_df = hot_keys.split(rows)
    return usual(regular_df).unionByName(hot(hot_df, hot_keys))


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality keys, scaling the task count with the table to bound memory per task.

    Hot keys are few, so their rows are partially aggregated before the shuffle.
    """
    num_tasks = estimate_num_tasks(rows.sparkSession, rows.count())
    return apply_with_skew_handling(
        rows,
        keys,
        usual=lambda df: df.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .agg(*aggregates),
        hot=lambda df, _: df.groupBy(*keys).agg(*aggregates),
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    often_small: bool = False,
) -> DataFrame:
    """Perform a skew-aware inner or left join to a lookup table of any size with one row per key.

    If `often_small` is set, check the lookup's size first and broadcast all of it if it is small.
    """
    if often_small and is_small(lookup):
        return _join(rows, F.broadcast(lookup), keys, how, null_safe)
    if (hot_keys := find_hot_keys(rows, keys)) is None:
        return _join(rows, lookup, keys, how, null_safe)
    regular_sides, hot_sides = zip(
        hot_keys.split(rows), hot_keys.split(lookup), strict=True
    )
    return _join(*regular_sides, keys, how, null_safe).unionByName(
        hot_keys.join(*hot_sides, keys, how, null_safe)
    )


def salted_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a table that may have several rows per key, salting the hot keys of `rows`."""
    if (hot_keys := find_hot_keys(rows, keys)) is None:
        return rows.join(other, list(keys))
    (regular_df, regular_other), hot_sides = zip(
        hot_keys.split(rows), hot_keys.split(other), strict=True
    )
    salted_df, replicated_other, salt_cols = _add_salt(*hot_sides)
    return regular_df.join(regular_other, list(keys)).unionByName(
        salted_df.join(replicated_other, [*keys, *salt_cols]).drop(*salt_cols)
    )


def with_group_total(
    rows: DataFrame, keys: Sequence[str], name: str, aggregate: Column
) -> DataFrame:
    """Add a per-group aggregate to every row. Hot keys use a join instead of a window to avoid skew."""
    return apply_with_skew_handling(
        rows,
        keys,
        usual=lambda df: df.withColumn(name, aggregate.over(Window.partitionBy(*keys))),
        hot=lambda df, hot: hot.join(
            df, df.groupBy(*keys).agg(aggregate.alias(name)), keys
        ),
    )


def is_small(lookup: DataFrame) -> bool:
    """Return whether a table has at most `MAX_BROADCAST_ROWS` rows, without fully scanning a large one."""
    return len(lookup.select().take(MAX_BROADCAST_ROWS + 1)) <= MAX_BROADCAST_ROWS


def broadcast_if_small(
    lookup: DataFrame, counted_as: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough.

    `counted_as` is a proxy table of similar size that is cheaper to count. A larger table falls
    back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(lookup)
        if is_small(lookup if counted_as is None else counted_as)
        else lookup
    )


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times given by its `count` column, then drop that column.

    Large counts are split into chunks and repartitioned before they are exploded.
    """
    chunk_size = hot_rows(df.sparkSession)
    chunks = (
        df.filter(f"{count} > {chunk_size}")
        .withColumn("_done", F.expr(f"explode(sequence(0, {count} - 1, {chunk_size}))"))
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "_done",
            count,
        )
        .withColumn(count, F.expr(f"least({count} - _done, {chunk_size})"))
        .drop("_done")
    )
    return (
        df.filter(f"{count} BETWEEN 1 AND {chunk_size}")
        .unionByName(chunks)
        .withColumn("_copy", F.expr(f"explode(sequence(1, {count}))"))
        .drop("_copy", count)
    )
