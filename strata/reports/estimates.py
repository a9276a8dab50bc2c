"""Approximate statistics over the full raw history, each from one scan that shuffles sketches instead of rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null, key_hash
from strata.functions.numbers import parse_number, is_finite
from strata.functions.times import date_of
from strata.schemas import COPY_TIME, KEY

# 2^14 registers give a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# With this many counters, a frequency is overestimated by less than 0.03% of all rows.
FREQUENCY_COUNTERS = 10_000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HOT_VALUE_GRAINS = {"key": KEY, "id": ("id",), "muestra": ("muestra",)}
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    """Return a group ID for merging sketches in two stages, so no task receives a sketch from every partition."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_monthly_key_counts(raw: DataFrame) -> DataFrame:
    """Return monthly row counts with HyperLogLog estimates of monthly and cumulative distinct keys."""
    return (
        raw.filter(F.isnotnull(COPY_TIME))
        .select(
            F.trunc(date_of(), "month").alias("month_start"),
            key_hash().alias("key"),
            _merge_group_id(),
        )
        .groupBy("month_start", "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("key", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "month_start",
            "row_count",
            F.hll_sketch_estimate("sketch").alias("month_keys"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(Window.orderBy("month_start"))
            ).alias("keys_so_far"),
        )
    )


def estimate_hot_values(raw: DataFrame, share: float = 0.0015) -> DataFrame:
    """Find the keys, variant IDs and samples whose estimated fraction of all rows is at least `share`.

    Frequent-items sketches never underestimate, so there are no false negatives.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    items = {
        grain: F.when(all_not_null(columns), F.to_json(F.struct(*columns)))
        for grain, columns in HOT_VALUE_GRAINS.items()
    }
    sketches = (
        F.expr(f"approx_top_k_accumulate({grain}, {FREQUENCY_COUNTERS}) AS {grain}")
        for grain in items
    )
    # Large enough for every value that can reach the threshold, plus the null item representing incomplete values.
    top_k = int(2 / share) + 1
    return (
        raw.select(
            _merge_group_id(), *(item.alias(grain) for grain, item in items.items())
        )
        .groupBy("merge_group")
        .agg(F.count("*").alias("total"), *sketches)
        .unpivot("total", list(items), "grain", "sketch")
        .groupBy("grain")
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {FREQUENCY_COUNTERS}) AS sketch"),
        )
        .selectExpr("total", "grain", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.isnotnull("item") & (F.col("count") >= F.col("total") * share))
        .withColumn(
            "value", F.from_json("item", ", ".join(f"{name} string" for name in KEY))
        )
        .select("grain", "value.*", F.col("count").alias("estimated_rows"))
    )


def estimate_quality_quantiles(raw: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of finite `qual` values per site."""
    quantiles = F.percentile_approx("qual", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        raw.select("origen", parse_number("qual").alias("qual"))
        .withColumn("qual", F.when(is_finite(F.col("qual")), F.col("qual")))
        .groupBy("origen")
        .agg(
            F.count("qual").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
        .filter("value_count > 0")
    )
