"""Operational checks to run after a load."""

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null, key_hash
from strata.functions.numbers import has_bad_number, typed
from strata.functions.times import date_of
from strata.operators.dedup import to_rank_struct
from strata.operators.multiset import union_by_name
from strata.operators.skew import aggregate_per_key
from strata.schemas import COPY_TIME, KEY
from strata.sources.table import Table

T = TypeVar("T")

# Per-key checks as (severity, condition), based on the row count, latest row and latest copy time in each layer.
# A successful run leaves no errors. Notices result from manual edits, trimming and backfills.
INTEGRITY_CHECKS = {
    "bad_number_in_raw": ("error", "has_bad_number"),
    "repeated_in_final": ("error", "final_rows > 1"),
    "final_differs_from_int": (
        "error",
        "(final_rows > 0) != (int_rows > 0) OR NOT final_time <=> int_time",
    ),
    "final_payload_differs": (
        "error",
        "final_time <=> int_time AND final_row != int_row",
    ),
    "int_payload_differs": ("error", "int_time <=> raw_time AND int_row != raw_row"),
    "never_merged": ("error", "raw_rows > 0 AND int_rows = 0"),
    "int_behind_raw": (
        "error",
        "int_rows > 0 AND NOT int_time <=> greatest(raw_time, int_time)",
    ),
    "int_ahead_of_raw": (
        "notice",
        "raw_rows > 0 AND NOT raw_time <=> greatest(raw_time, int_time)",
    ),
    "absent_from_raw": ("notice", "int_rows > 0 AND raw_rows = 0"),
    "repeated_in_int": ("notice", "complete AND int_rows > 1"),
    "inserted_by_every_merge": ("notice", "raw_rows > 0 AND NOT complete"),
}


def report_per_layer(
    report_fn: Callable[[T], DataFrame], layers: Mapping[str, T]
) -> DataFrame:
    """Run a report on each layer and union the results, with the layer name as the first column."""
    return union_by_name(
        report_fn(layer).select(F.lit(name).alias("layer"), "*")
        for name, layer in layers.items()
    )


def totals(calls: DataFrame) -> DataFrame:
    """Return the row count, distinct key count and latest copy time.

    Key columns are concatenated without a separator, so keys containing a null are excluded and
    distinct keys can collide. `find_uncounted_keys` lists both cases.
    """
    return calls.agg(
        F.count("*").alias("total_records"),
        F.count_distinct(F.concat(*KEY)).alias("unique_keys"),
        F.max(COPY_TIME).alias("latest_update"),
    )


def find_uncounted_keys(calls: DataFrame) -> DataFrame:
    """Find keys that `totals` excludes (`null_field`) or cannot distinguish after concatenation (`collision`)."""
    # Window partitions stay small: few three-column keys share a concatenation, and keys with nulls are spread by hash.
    collision_window = Window.partitionBy(
        "key_text", F.when(~all_not_null(), key_hash())
    )
    return (
        calls.select(*KEY)
        .distinct()
        .withColumn(
            "reason", F.when(all_not_null(), "collision").otherwise("null_field")
        )
        .withColumn("key_text", F.concat(*KEY))
        .withColumn(
            "sharing_keys", F.when(all_not_null(), F.count("*").over(collision_window))
        )
        .filter("key_text IS NULL OR sharing_keys > 1")
    )


def repeated_keys(calls: DataFrame) -> DataFrame:
    """Return duplicate keys with their row count as `cant`. FINAL must have none."""
    return aggregate_per_key(calls, KEY, F.count("*").alias("cant")).filter("cant > 1")


def repeated_keys_with_runs(final: DataFrame) -> DataFrame:
    """Return `repeated_keys` plus each key's sorted, comma-separated ingestion IDs and latest copy time."""
    ingestion_ids = F.array_join(
        F.sort_array(F.collect_set("ingestion_id")), ","
    ).alias("ingestion_ids")
    key_stats = aggregate_per_key(
        final,
        KEY,
        F.count("*").alias("cant"),
        ingestion_ids,
        F.max(COPY_TIME).alias("latest_update"),
    )
    return key_stats.filter("cant > 1")


def get_recent_runs(logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent log rows, newest first, without the path columns."""
    return (
        logs.orderBy(F.desc("fecha_proceso"), "ingestion_id")
        .limit(limit)
        .drop("ruta_gcs", "archivo")
    )


def count_removed_rows(raw: DataFrame, final: DataFrame) -> DataFrame:
    """Return the RAW and FINAL row counts and their difference, which is cumulative over all loads."""
    return (
        raw.selectExpr("true AS is_raw")
        .union(final.selectExpr("false AS is_raw"))
        .selectExpr(
            "count_if(is_raw) AS raw_total", "count_if(NOT is_raw) AS final_count"
        )
        .withColumn("row_removed", F.expr("raw_total - final_count"))
    )


def rows_per_day(table: Table) -> DataFrame:
    """Count the rows in each date partition of a table."""
    return (
        table.read()
        .groupBy(date_of(table.time).alias("partition_date"))
        .agg(F.count("*").alias("row_count"))
    )


def check_integrity(
    raw: DataFrame, intermediate: DataFrame, final: DataFrame | None = None
) -> DataFrame:
    """Run `INTEGRITY_CHECKS` in one shuffle and return a row per check, with the flagged key count as `found`.

    The FINAL checks are skipped if `final` is None.
    """
    layers = {
        "raw": typed(raw.withColumn("is_bad", has_bad_number())),
        "int": intermediate,
    }
    layers |= {} if final is None else {"final": final}
    combined = union_by_name(
        calls.withColumn(f"{name}_row", to_rank_struct())
        for name, calls in layers.items()
    )
    key_stats = combined.groupBy(*KEY).agg(
        F.bool_or("is_bad").alias("has_bad_number"),
        *(F.count(f"{name}_row").alias(f"{name}_rows") for name in layers),
        *(F.min(f"{name}_row").alias(f"{name}_row") for name in layers),
    )
    findings = ", ".join(
        f"struct('{name}' AS check_name, '{severity}' AS severity, count_if({condition}) AS found)"
        for name, (severity, condition) in INTEGRITY_CHECKS.items()
        if final is not None or "final" not in name
    )
    copy_times = {f"{name}_time": F.col(f"{name}_row.{COPY_TIME}") for name in layers}
    report = key_stats.withColumns(
        {"complete": all_not_null(), **copy_times}
    ).selectExpr(f"array({findings}) AS findings")
    return report.select(F.inline("findings"))
