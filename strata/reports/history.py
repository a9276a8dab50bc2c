"""Point-in-time and change reports over the raw history. Invalid numbers are treated as null."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.functions.keys import concat_matching_names
from strata.functions.numbers import typed
from strata.functions.times import (
    date_of,
    timestamp_literal,
    week_start,
    to_whole_seconds,
)
from strata.operators.dedup import first_per_group, latest_per_key, to_rank_struct
from strata.operators.multiset import union_by_name
from strata.operators.skew import join_null_safe, apply_with_skew_handling
from strata.reports.runs import with_loading_run
from strata.schemas import COPY_TIME, KEY, PAYLOAD
from strata.session import checkpoint

# The history of a hot key is partitioned into periods of this length.
PERIOD_SECONDS = 3_600


def get_snapshot_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest row per key among those copied at or before `as_of`."""
    return latest_per_key(
        typed(raw.filter(F.col(COPY_TIME) <= timestamp_literal(as_of)))
    )


def changed_columns() -> Column:
    """Return the names of the payload columns that differ between the `old` and `new` structs."""
    return concat_matching_names(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in PAYLOAD}
    )


def get_changes_between(
    raw: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the keys that were `added`, or whose payload `changed`, between two timestamps."""
    is_old = F.col(COPY_TIME) <= timestamp_literal(start_time)
    return (
        typed(raw.filter(F.col(COPY_TIME) <= timestamp_literal(end_time)))
        .select(*KEY, is_old.alias("is_old"), to_rank_struct().alias("row"))
        .groupBy(*KEY)
        .agg(
            F.expr("min(if(is_old, row, NULL)) AS old"),
            F.expr("min(if(is_old, NULL, row)) AS new"),
        )
        .filter("new IS NOT NULL")
        .select(
            *KEY,
            F.expr("if(old IS NULL, 'added', 'changed') AS change_type"),
            F.when(F.isnotnull("old"), changed_columns()).alias("changed_columns"),
            F.col(f"old.{COPY_TIME}").alias("old_time"),
            F.col(f"new.{COPY_TIME}").alias("new_time"),
        )
        .filter("NOT changed_columns <=> ''")
    )


def _payload_change_flag(window: WindowSpec) -> Column:
    return (~F.col("payload").eqNullSafe(F.lag("payload").over(window))).cast("int")


def _deduplicate_per_load(calls: DataFrame) -> DataFrame:
    """Deduplicate to one `payload` per key and copy time."""
    return first_per_group(
        calls, [*KEY, COPY_TIME], *map(F.asc_nulls_last, PAYLOAD)
    ).select(
        *KEY, F.col(COPY_TIME).alias("valid_from"), F.struct(*PAYLOAD).alias("payload")
    )


def _versions(loads: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Collapse consecutive identical payloads into versions. Expects one row per partition and `valid_from`."""
    window = Window.partitionBy(*partition_columns).orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_loads = (
        F.count("*").over(unbounded_window) - F.row_number().over(window) + 1
    )
    return (
        loads.withColumns(
            {"starts": _payload_change_flag(window), "remaining": remaining_loads}
        )
        .filter("starts = 1")
        .select(
            *partition_columns,
            F.row_number().over(window).cast("bigint").alias("version_no"),
            "payload",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            (F.col("remaining") - F.lead("remaining", 1, 0).over(window)).alias(
                "load_count"
            ),
        )
    )


def _build_hot_key_versions(loads: DataFrame) -> DataFrame:
    """Run `_versions` per period, then merge. Only each period's first and last versions enter the per-key window."""
    period_key = [*KEY, "period"]
    loads_with_period = loads.withColumn(
        "period", F.floor(to_whole_seconds("valid_from") / PERIOD_SECONDS)
    )
    period_versions = checkpoint(_versions(loads_with_period, period_key))
    is_boundary = F.expr("version_no = 1 OR valid_to IS NULL")

    window = Window.partitionBy(*KEY).orderBy("valid_from")
    increment = F.when(
        F.col("version_no") == 1, _payload_change_flag(window)
    ).otherwise(F.col("version_no") - 1)
    boundary_versions = period_versions.filter(is_boundary).withColumns(
        {
            "overall_no": F.sum(increment).over(window),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    merged_versions = boundary_versions.groupBy(
        *KEY, F.col("overall_no").alias("version_no")
    ).agg(
        F.min_by("payload", "valid_from").alias("payload"),
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("load_count").alias("load_count"),
    )
    offsets = boundary_versions.filter("version_no = 1").select(
        *period_key, "overall_no"
    )
    interior_versions = join_null_safe(
        period_versions.filter(~is_boundary), offsets, period_key
    )
    renumbered = interior_versions.withColumn(
        "version_no", F.expr("version_no + overall_no - 1")
    )
    return merged_versions.unionByName(renumbered.select(*merged_versions.columns))


def build_key_versions(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's payloads with their validity intervals.

    A load that repeats the current payload only increments `load_count`. Rows without a copy time are ignored.
    """
    # Repartition by key first so that all windows share one shuffle and one sort.
    versions = apply_with_skew_handling(
        typed(raw.filter(F.isnotnull(COPY_TIME))),
        KEY,
        usual=lambda calls: _versions(
            _deduplicate_per_load(calls.repartition(*KEY)), KEY
        ),
        hot=lambda calls, _: _build_hot_key_versions(_deduplicate_per_load(calls)),
    )
    return versions.select(
        *KEY, "version_no", "payload.*", "valid_from", "valid_to", "load_count"
    )


def compute_daily_growth(raw: DataFrame) -> DataFrame:
    """Compute load volumes and cumulative RAW and FINAL row counts per copy date.

    Rows without a copy time sort first. In both windows, a partition has at most one row per date.
    """
    date_window = Window.orderBy(F.asc_nulls_first("copy_date"))
    return (
        raw.groupBy(*KEY, date_of().alias("copy_date"))
        .count()
        .withColumn("is_new", F.row_number().over(date_window.partitionBy(*KEY)) == 1)
        .groupBy("copy_date")
        .agg(
            F.sum("count").alias("loaded_rows"),
            F.count("*").alias("loaded_keys"),
            F.count_if("is_new").alias("new_keys"),
        )
        .withColumns(
            {
                "raw_total": F.sum("loaded_rows").over(date_window),
                "final_count": F.sum("new_keys").over(date_window),
            }
        )
        .withColumn("row_removed", F.expr("raw_total - final_count"))
    )


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys that differ between two tables with one row per key, such as two versions of FINAL.

    A key is `added`, `removed`, `changed` if its payload differs, or `resent` if only its copy time differs.
    Lineage columns are ignored because every merge overwrites them.
    """
    change_type = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
        WHEN changed_columns != '' THEN 'changed' ELSE 'resent' END"""
    version = F.struct(*PAYLOAD, COPY_TIME)
    return (
        union_by_name(
            [
                old.select(*KEY, version.alias("old")),
                new.select(*KEY, version.alias("new")),
            ]
        )
        .groupBy(*KEY)
        .agg(
            F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new")
        )
        .filter("NOT old <=> new")
        .withColumn("changed_columns", changed_columns())
        .withColumn("change_type", F.expr(change_type))
        .selectExpr(
            *KEY,
            "change_type",
            "if(change_type = 'changed', changed_columns, NULL) AS changed_columns",
            f"old.{COPY_TIME} AS old_time",
            f"new.{COPY_TIME} AS new_time",
        )
    )


def find_delivery_gaps(raw: DataFrame, logs: DataFrame) -> DataFrame:
    """Find gaps during which a previously loaded site was missing from the loads.

    Only weeks with a logged load count towards `missed_weeks`, so a failed run does not create a gap, and
    backfilled or misdated rows neither start nor end one. `resumed_week` is null while a gap is still
    open. Each window partition has at most one row per week.
    """
    loaded = with_loading_run(raw.select("origen", COPY_TIME).distinct(), logs).filter(
        "loaded_by IS NOT NULL"
    )
    site_weeks = checkpoint(
        loaded.select(
            "origen", week_start(F.col(COPY_TIME)).cast("date").alias("week")
        ).distinct()
    )
    later_weeks = F.row_number().over(Window.orderBy(F.desc("week"))).cast("bigint") - 1
    site_window = Window.partitionBy("origen").orderBy("week")
    return (
        site_weeks.join(
            site_weeks.select("week").distinct().withColumn("later_weeks", later_weeks),
            "week",
        )
        .select(
            "origen",
            F.col("week").alias("last_week"),
            F.lead("week").over(site_window).alias("resumed_week"),
            (
                F.col("later_weeks")
                - F.lead("later_weeks", 1, -1).over(site_window)
                - 1
            ).alias("missed_weeks"),
        )
        .filter("missed_weeks > 0 AND origen IS NOT NULL")
    )
